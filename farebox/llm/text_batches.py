"""Arrow text columns as NumPy arrays, and scratch tables for multi-step operators.

The operators that run in Python read text through :class:`Texts`: the UTF-8
bytes of a slice of rows in one array, with hashes of words and lines taken
over the whole slice at once instead of row by row.  Slices are bounded in
bytes, so memory does not depend on how many rows Arrow puts in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import shared_output_path

SLICE_BYTES = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# An odd base has an inverse modulo 2**64, which takes a substring's hash out of prefix sums.
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20130101).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps read the small table instead of repeating the work, also
    after an executor is lost.
    """
    path = shared_output_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def own_prefix(df: DataFrame) -> str:
    """Underscores that no column of ``df`` begins with, for columns that a step adds."""
    return "_" * (1 + max((len(c) - len(c.lstrip("_")) for c in df.columns), default=0))


def join_by_text(docs: DataFrame, found: DataFrame, how: str, name: str = "found") -> DataFrame:
    """``docs`` joined with what was ``found`` for each row's own text.

    ``found`` has a row for every ``doc_id`` and ``text_hash`` and comes back as one
    struct named ``name``; null ids match each other.
    """
    row = f"{name}_row"
    other = found.select(F.struct("doc_id", "text_hash").alias(row), F.struct("*").alias(name))
    same = docs["doc_id"].eqNullSafe(other[row]["doc_id"]) & (F.xxhash64(docs["text"]) == other[row]["text_hash"])
    joined = docs.join(other, same, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(row)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit integers over the whole word."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row ranges of ``batch`` with about ``max_bytes`` of ``column`` each; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(lengths, dtype=np.int64) - lengths) // max_bytes
    edges = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *edges], [*edges, batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with equal ``key``, also across batches; callers bound the size of groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            if held and held[-1].column(key)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


class Texts:
    """UTF-8 bytes of a string column; a null counts as empty.

    ``data`` holds all bytes and ``offsets[i]:offsets[i + 1]`` those of row i.
    """

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "")
        wide = pa.types.is_large_string(column.type)
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32) if offsets else np.zeros(1, np.int32)
        offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
        raw = np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, dtype=np.uint8)
        self.data = raw[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many set ``flags`` (one for each byte) every row has."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """Row numbers of byte positions."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of maximal runs of set ``inside`` bytes that do not cross rows."""
        n = len(inside)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        before, after = np.zeros(n, bool), np.zeros(n, bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        first = self.offsets[:-1]
        first = first[(first > 0) & (first < n)]
        before[first], after[first - 1] = False, False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of words: runs without ASCII white space."""
        return self.runs(~_IS_SPACE[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
        """64-bit hashes of byte ranges; equal strings have equal hashes wherever they stand."""
        n = len(self.data)
        powers = _powers(_BASE, n)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes[self.data] * powers[:n], dtype=np.uint64)])
        value = (total[ends] - total[starts]) * _powers(_BASE_INVERSE, n + 1)[starts]
        return mix(value + (ends - starts).astype(np.uint64) * _MULTIPLIER)


_BLOCK = 1 << 12


def _run_of_powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_FIRST_POWERS = {base: _run_of_powers(base, _BLOCK) for base in (_BASE, _BASE_INVERSE)}


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1 modulo 2**64; only the first ones stay in memory between calls."""
    blocks = _run_of_powers(pow(base, _BLOCK, 1 << 64), -(-n // _BLOCK))
    return np.multiply.outer(blocks, _FIRST_POWERS[base]).reshape(-1)[:n]


def ngrams(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive word hashes of one row, and the position of each one's first word."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = np.zeros(count, np.uint64)
    for k in range(size):
        value = value * np.uint64(_BASE) + words[k : k + count]
    first = np.flatnonzero(rows[:count] == rows[size - 1 :])
    return mix(value[first]), first
