"""A text quality classifier: logistic regression on hashed word n-grams.

Weights are learned with follow-the-regularised-leader updates, which adapt
the step of every weight and leave those of rare n-grams at exactly zero.  A
text's score is a sparse dot product: the sum of the weights of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.text_batches import Texts, mix, slices

BITS = 18
_SPACE, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_SPACE[:33] = True
_MARK[[c for c in range(33, 128) if not chr(c).isalnum()]] = True
_REPEAT = np.uint64(0x0123456789ABCDEF)


def hashed_ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of all single words and word pairs, and the rows they stand in.

    Runs of punctuation are words of their own.  A word that repeats the one
    before it counts as a fixed repeat word.
    """
    letters = texts.runs(~(_SPACE | _MARK)[texts.data])
    marks = texts.runs(_MARK[texts.data])
    starts, ends = np.concatenate([letters[0], marks[0]]), np.concatenate([letters[1], marks[1]])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    rows, words = texts.rows_of(starts), texts.hashes(starts, ends)
    together = rows[1:] == rows[:-1]
    repeats = np.append(False, (words[1:] == words[:-1]) & together)
    words = np.where(repeats, _REPEAT, words)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[together]
    index = np.concatenate([words, pairs]) >> np.uint64(64 - BITS)
    return index.astype(np.int64), np.concatenate([rows, rows[1:][together]])


def _margins(weights: np.ndarray, bias: float, texts: Texts) -> np.ndarray:
    index, rows = hashed_ngrams(texts)
    count = np.maximum(np.bincount(rows, minlength=len(texts)), 1)
    return bias + np.bincount(rows, weights[index], minlength=len(texts)) / np.sqrt(count)


def train_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    epochs: int = 3,
    alpha: float = 0.3,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.5,
) -> np.ndarray:
    """Weights from ``(indices, values, label)`` examples; the last weight is the bias."""
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    rng = np.random.default_rng(11)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[i]) <= l1, 0.0, -(z[i] - np.sign(z[i]) * l1) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for _ in range(epochs):
        for k in rng.permutation(len(examples)):
            i, x, y = examples[k]
            w = weights(i)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - y) * x
            z[i] += gradient - (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / alpha * w
            n[i] += gradient**2
    return weights(slice(None))


def fit_quality(labelled: DataFrame, max_rows: int = 12_000) -> np.ndarray:
    """Weights learned from at most ``max_rows`` rows of ``doc_id``, ``text`` and ``good`` (0 or 1), picked by a hash of the id.

    The bound lets one task make all updates in order.  Without rows all weights are zero.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            for part in slices(batch, "text"):
                index, rows = hashed_ngrams(Texts(part.column("text")))
                order = np.argsort(rows, kind="stable")
                edges = np.searchsorted(rows[order], np.arange(part.num_rows + 1))
                for k, good in enumerate(part.column("good").to_pylist()):
                    own, count = np.unique(index[order[edges[k] : edges[k + 1]]], return_counts=True)
                    values = np.append(count / np.sqrt(max(count.sum(), 1)), 1.0).astype(np.float32)
                    examples.append((np.append(own, 1 << BITS).astype(np.int32), values, good))
        weights = train_ftrl(examples).astype("<f4")
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()])], ["weights"])

    picked = labelled.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(max_rows).repartition(1)
    found = picked.select("text", "good").mapInArrow(train, "weights binary").collect()
    return np.frombuffer(found[0]["weights"], "<f4").astype(float) if found else np.zeros((1 << BITS) + 1)


def held_out(doc_id: Column) -> Column:
    """True for the third of the ids whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> DataFrame:
    """Quality score of every row of ``docs``, learned from ``labels`` (``doc_id``, ``quality``) outside the held-out third.

    Columns: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and
    ``predicted`` (1 from a score of 0.5).  Texts without words, null ones too,
    get the score of the bias alone; equal texts have equal scores; without
    labels every score is 0.5.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marks = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
    marks = marks.select(F.col("doc_id").cast("long").alias("doc_id"), (F.col("quality") == 1).cast("int").alias("good"))
    # The ids are picked before their texts are read, so only those texts are shuffled.
    chosen = marks.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(max_rows)
    fitted = fit_quality(texts.join(F.broadcast(chosen), "doc_id"), max_rows)
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                margin = _margins(weights[:-1], weights[-1], Texts(part.column("text")))
                value = 1 / (1 + np.exp(-np.clip(margin, -35, 35)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(value)], ["doc_id", "score"])

    return texts.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
