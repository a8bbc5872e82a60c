"""Token counts of texts under a byte-pair vocabulary, without making the tokens.

Every word starts as its bytes.  The adjacent pair with the lowest merge rank is
taken from a heap and joined in a linked list until no pair can merge.  Each merge
makes one symbol less, so a word's tokens are its bytes less its merges.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.text_batches import slices

# The split pattern of the byte-level vocabulary.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_WORDS, KEPT_LENGTH = 200_000, 64


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file: itself if it is printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class MergeCounter(dict):
    """Token counts by word, worked out when first asked for; short words are kept."""

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
        self.letters = byte_letters()
        # The library finds special tokens in a text first, each of which is one token.
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.words = regex.compile(WORDS)

    def __missing__(self, word: str) -> int:
        letters = self.letters
        symbols = [letters[b] for b in word.encode()]
        count = len(symbols) - self.merges(symbols)
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = count
        return count

    def merges(self, symbols: list[str | None]) -> int:
        """How many pairs of ``symbols`` merge; equal ranks merge from the left."""
        ranks, end = self.ranks, len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        heap = [(ranks[pair], k, *pair) for k, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        done = 0
        while heap:
            _, left, first, second = heapq.heappop(heap)
            right = after[left]
            # A pair is out of date once either side has merged with another symbol.
            if right == end or symbols[left] != first or symbols[right] != second:
                continue
            symbols[left], symbols[right] = first + second, None
            after[left] = after[right]
            if after[left] < end:
                before[after[left]] = left
            done += 1
            for k in (before[left], left):
                pair = (symbols[k], symbols[after[k]]) if k >= 0 and after[k] < end else None
                if pair in ranks:
                    heapq.heappush(heap, (ranks[pair], k, *pair))
        return done

    def tokens(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.words.findall(part))) for part in parts)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more tokens than ``limit``) of every row of ``docs``.

    ``vocabulary_path`` is a byte-level byte-pair vocabulary (.json) that the driver can
    read; it is sent to the executors.  Counts are those of the ``tokenizers`` library
    without added tokens.  A null text counts as empty and has no tokens.
    """
    with open(vocabulary_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = MergeCounter(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                text = part.column("text")
                tokens = pa.array([counter.tokens(t) if t else 0 for t in text.to_pylist()], pa.int64())
                size = pc.fill_null(pc.binary_length(text), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), size, tokens, pc.greater(tokens, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
