"""Trips that can be passed on: vehicle and driver ids replaced under a secret."""

from __future__ import annotations

import hmac
import secrets

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.revenue import counted_trips
from farebox.schema import FARE_COLUMNS

MIN_SECRET_BYTES = 16


def share_safe_trips(trips: DataFrame, secret: bytes | None = None) -> DataFrame:
    """Counted trips whose ``medallion`` and ``hack_license`` are replaced by new ids.

    The delivered ids are plain digests, which anyone can reverse by trying all
    vehicle and driver numbers.  A new id is an HMAC-SHA256 of the old one, so that
    trying them takes the ``secret``.  The same secret gives the same ids again;
    without one, a random secret is used and forgotten.  Null and empty ids stay.

    The secret travels inside the pickled function only: plans, event logs and the
    released table do not show it.
    """
    key = secrets.token_bytes(32) if secret is None else secret
    if len(key) < MIN_SECRET_BYTES:
        raise ValueError(f"the secret needs at least {MIN_SECRET_BYTES} bytes")

    def renamed(column: str):
        @F.arrow_udf("string")
        def new_id(old: pa.Array) -> pa.Array:
            # Each different id of a batch is hashed once.
            known = pa.array(old, pa.string()).dictionary_encode()
            new = [hmac.digest(key, f"{column}={text}".encode(), "sha256").hex() if text else text for text in known.dictionary.to_pylist()]
            return pa.array(new, pa.string()).take(known.indices)

        return new_id(column).alias(column)

    return counted_trips(trips).select(*[renamed(c) if c in ("medallion", "hack_license") else c for c in FARE_COLUMNS])
