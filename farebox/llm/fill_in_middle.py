"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut at two places between lines.  One full match of the repeated line
pattern keeps the end of every repetition, which gives the number of lines and
both cuts at once.  The parts are written behind markers, with the middle last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.text_batches import slices

LINE = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
_NAMES = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]


def draws(doc_id: int | None, seed: int) -> tuple[int, int, int, int]:
    """Four 32-bit numbers that depend on the id and the seed alone; a null id counts as empty."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[k : k + 4], "big") for k in (0, 4, 8, 12))


def rearrange(text: str, numbers: tuple[int, int, int, int], units: regex.Pattern, rate: int, spm_rate: int) -> tuple[int, str, int | None, int | None, str]:
    """The number of units, the form, the lengths of prefix and middle, and the rearranged text."""
    ends = [0, *units.fullmatch(text).ends(1)]
    first, second, chance, order = numbers
    if not text or PREFIX in text or SUFFIX in text or MIDDLE in text or chance % 100 >= rate:
        return len(ends) - 1, PLAIN, None, None, text
    low, high = sorted((ends[first % len(ends)], ends[second % len(ends)]))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if order % 100 < spm_rate:
        return len(ends) - 1, SPM, low, high - low, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return len(ends) - 1, PSM, low, high - low, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, unit: str = LINE, seed: int = 7, rate: int = 100, spm_rate: int = 50) -> DataFrame:
    """Every row of ``docs`` with its text cut into prefix, middle and suffix.

    ``unit`` is a pattern whose repetitions make up any text; cuts lie between units.
    ``rate`` percent of the texts are rearranged, ``spm_rate`` percent of those with
    the suffix first.

    Columns: ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars``
    and ``output``.  The form is ``psm`` or ``spm``, or ``plain`` for texts left as they
    are: empty and null ones, those not drawn, and those that hold a marker.  Rows
    with equal ids and texts get equal results.
    """
    units = f"({unit})*+"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = regex.compile(units)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = part.column("doc_id")
                rows = [rearrange(text or "", draws(i, seed), pattern, rate, spm_rate) for i, text in zip(ids.to_pylist(), part.column("text").to_pylist())]
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays([ids, *[pa.array(c, t) for c, t in zip(zip(*rows), kinds)]], _NAMES)

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    parts = F.split(F.substr(F.col(output), F.lit(len(PREFIX) + 1)), "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    first, second, middle = (F.get(parts, k) for k in range(3))
    return F.when(F.col(form) == PSM, F.concat(first, middle, second)).when(F.col(form) == SPM, F.concat(second, middle, first)).otherwise(F.col(output))
