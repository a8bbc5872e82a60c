"""Quality rules and an isolation forest over their statistics.

:func:`rule_statistics` counts words, symbols, repeated lines and repeated
word windows of every text.  Fixed limits reject texts that are too short or
mostly repetition.  The rest is judged by an isolation forest: random splits
of the statistics isolate an unusual document after few steps, so a short
mean path marks it as an anomaly.  The forest grows from all rows labelled good
and the score above which a document goes is calibrated on all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.text_batches import Texts, join_by_text, mix, ngrams, saved, slices

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
TREES = 100
# A tree has at least this many points if there are as many, and splits them to the depth that isolates so many.
TREE_POINTS = 256
# Decimals of an anomaly score: few enough to count all rows by score.
SCORE_DECIMALS = 5
STATISTICS = "doc_id long, text_hash long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_marks long, n_capitals long"
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITALS = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_MARKS = np.array([33 <= c < 127 and not chr(c).isalnum() and chr(c) not in ".,;:'\"()-" for c in range(256)])


def _count(texts: Texts) -> dict[str, np.ndarray]:
    data, n = texts.data, len(texts)
    starts, ends = texts.words()
    rows = texts.rows_of(starts)
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[starts] += 1
    np.subtract.at(in_word, ends, 1)
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
    is_symbol = _SYMBOLS[data]

    # Words covered by an 8-word window that the same text holds twice or more.
    window, first = ngrams(texts.hashes(starts, ends), rows, WINDOW)
    _, group, count = np.unique(window ^ mix(rows[first].astype(np.uint64)), return_inverse=True, return_counts=True)
    twice = first[count[group] > 1]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.subtract.at(cover, np.minimum(twice + WINDOW, len(starts)), 1)
    repeated = np.cumsum(cover[:-1]) > 0

    # Lines with a word that equal an earlier line of the same text.
    line_start, line_end = texts.runs(data != ord("\n"))
    words_before = np.concatenate([[0], np.cumsum(in_word, dtype=np.int64)])
    full = words_before[line_end] > words_before[line_start]
    line_start, line_end = line_start[full], line_end[full]
    line_row = texts.rows_of(line_start)
    _, seen = np.unique(texts.hashes(line_start, line_end) ^ mix(line_row.astype(np.uint64)), return_index=True)
    lines = np.bincount(line_row, minlength=n)
    return {
        "n_words": np.bincount(rows, minlength=n),
        "word_chars": texts.per_row(in_word & ((data & 0xC0) != 0x80)),
        "n_symbols": texts.per_row(is_symbol),
        "n_dup_lines": lines - np.bincount(line_row[seen], minlength=n),
        "n_repeat_words": np.bincount(rows[repeated], minlength=n),
        "n_marks": texts.per_row(_MARKS[data]),
        "n_capitals": texts.per_row(_CAPITALS[data]),
    }


def rule_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of counts for every row of ``docs``; a null text has no words.

    Columns: ``doc_id``, ``text_hash``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines``, ``n_repeat_words`` (words in
    8-word windows found twice or more), ``n_marks`` (marks that prose seldom
    has) and ``n_capitals`` (A to Z).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                columns = _count(Texts(part.column("text")))
                arrays = [pa.array(v.astype(np.int64)) for v in columns.values()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_hash"), *arrays], ["doc_id", "text_hash", *columns])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text")).mapInArrow(count, STATISTICS)


def base_failed() -> F.Column:
    """True for texts under 20 words or with over 30% of their words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def features(rows: pd.DataFrame) -> np.ndarray:
    """Statistics as shares of the text's length, which the forest splits on."""
    words = np.maximum(rows["n_words"].to_numpy(float), 1)
    chars = np.maximum(rows["word_chars"].to_numpy(float), 1)
    return np.column_stack(
        [
            chars / words,
            rows["n_symbols"] / chars,
            rows["n_dup_lines"] / words,
            rows["n_repeat_words"] / words,
            rows["n_marks"] / chars,
            rows["n_capitals"] / chars,
        ]
    )


def _mean_path(n: np.ndarray | float) -> np.ndarray:
    """Mean steps to isolate one of ``n`` random points."""
    n = np.asarray(n, float)
    steps = 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1)
    return np.where(n > 2, steps, np.where(n == 2, 1.0, 0.0))


@dataclass
class IsolationForest:
    """Trees as arrays: split column, split value, and at the leaves the path length."""

    column: np.ndarray
    value: np.ndarray
    path: np.ndarray
    mean_path: float

    @staticmethod
    def grow(points: np.ndarray, trees: int = TREES, sample: int = TREE_POINTS, seed: int = 7, depth: int | None = None) -> IsolationForest:
        """Split random samples of ``points`` at random values until each point stands alone or ``depth`` is reached.

        The split range is a tenth wider than the points on either side, so
        values beyond everything seen are cut off early.
        """
        rng = np.random.default_rng(seed)
        sample = min(sample, len(points))
        depth = depth or max(1, int(np.ceil(np.log2(max(sample, 2)))))
        size = 2 ** (depth + 1) - 1
        column, value, path = np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size))
        for t in range(trees):
            todo = [(0, 0, points[rng.choice(len(points), sample, replace=False)])]
            while todo:
                node, level, own = todo.pop()
                low, high = (own.min(0), own.max(0)) if len(own) else (np.zeros(points.shape[1]),) * 2
                wide = np.flatnonzero(high > low)
                if level == depth or len(own) <= 1 or not len(wide):
                    path[t, node] = level + _mean_path(len(own))
                    continue
                k = rng.choice(wide)
                margin = (high[k] - low[k]) / 10
                column[t, node], value[t, node] = k, rng.uniform(low[k] - margin, high[k] + margin)
                left = own[:, k] < value[t, node]
                todo += [(2 * node + 1, level + 1, own[left]), (2 * node + 2, level + 1, own[~left])]
        return IsolationForest(column, value, path, max(float(_mean_path(sample)), 1e-9))

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Between 0 and 1; near 1 for points isolated after few splits."""
        total, every = np.zeros(len(points)), np.arange(len(points))
        for column, value, path in zip(self.column, self.value, self.path):
            node = np.zeros(len(points), np.int64)
            while True:
                k = column[node]
                if (k < 0).all():
                    break
                node = np.where(k < 0, node, 2 * node + 1 + (points[every, k] >= value[node]))
            total += path[node]
        return 2 ** (-total / len(self.column) / self.mean_path)


def calibrated_limit(scores: np.ndarray, good: np.ndarray, max_good_lost: float = 0.005, rows: np.ndarray | None = None) -> float:
    """The score limit that rejects the most bad rows, and the fewest good ones for it, at most ``max_good_lost`` of them.

    ``rows`` says how many rows each score stands for, one by default.
    Infinite when no limit separates bad rows from good ones.
    """
    rows = np.ones(len(scores), np.int64) if rows is None else rows
    order = np.argsort(-scores, kind="stable")
    lost, found = np.cumsum((rows * good)[order]), np.cumsum((rows * ~good)[order])
    last_of_tie = np.append(np.diff(scores[order]) != 0, True)
    fits = last_of_tie & (lost <= max_good_lost * max((rows * good).sum(), 1)) & (found > lost)
    if not fits.any():
        return float("inf")
    allowed = np.flatnonzero(fits)
    return float(scores[order][allowed[np.argmax(found[allowed])]])


def grow_forest(good: DataFrame, n_good: int) -> IsolationForest:
    """An isolation forest of all ``n_good`` rows of ``good``, its trees grown in parallel.

    Every row goes to equally many trees, picked by a hash of its id: to one if
    there are enough rows for all trees, else to as many as fill them.
    """
    copies = min(TREES, -(-TREES * TREE_POINTS // n_good))
    ranked = F.array_sort(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda tree: F.struct(F.xxhash64("doc_id", tree).alias("rank"), tree.alias("tree"))))
    dealt = good.withColumn("tree", F.explode(F.slice(ranked, 1, copies)["tree"]))

    def grow(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        points = features(rows)
        # The same tree in whatever order the rows come.
        points = points[np.lexsort(points.T)]
        tree = IsolationForest.grow(points, trees=1, sample=len(points), seed=int(key[0]), depth=int(np.log2(TREE_POINTS)))
        return pd.DataFrame({"tree": [key[0]], "column": [tree.column[0]], "value": [tree.value[0]], "path": [tree.path[0] / tree.mean_path]})

    grown = dealt.groupBy("tree").applyInPandas(grow, "tree int, column array<long>, value array<double>, path array<double>").toPandas().sort_values("tree")
    return IsolationForest(*(np.stack(grown[c].to_list()) for c in ("column", "value", "path")), mean_path=1.0)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good).  The forest and its
    limit come from all labelled rows that pass the fixed limits.  Without
    labelled rows of both kinds only the fixed limits apply.

    Adds to the statistics ``base_failed``, ``anomaly`` (0 to 1; null when there
    is no forest) and ``kept``.  Null texts have no words and are rejected;
    repeated rows get equal verdicts; an empty table gives an empty result.
    """
    counted = saved(rule_statistics(docs).withColumn("base_failed", base_failed()), "rule-statistics")
    marks = labels.where(F.col("quality").isNotNull()).select(F.col("doc_id").cast("long"), (F.col("quality") == 1).alias("good"))
    known = saved(counted.where(~F.col("base_failed")).join(marks, "doc_id"), "labelled-statistics")
    n_rows = {row["good"]: row["count"] for row in known.groupBy("good").count().collect()}
    if len(n_rows) < 2:
        return counted.withColumns({"anomaly": F.lit(None).cast("double"), "kept": ~F.col("base_failed")})
    forest = grow_forest(known.where("good"), n_rows[True])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(anomaly=forest.scores(features(rows)).round(SCORE_DECIMALS))

    scored = known.mapInPandas(score, f"{STATISTICS}, base_failed boolean, good boolean, anomaly double")
    by_score = scored.groupBy("anomaly", "good").count().orderBy("anomaly", "good").toPandas()
    limit = calibrated_limit(by_score["anomaly"].to_numpy(), by_score["good"].to_numpy(bool), rows=by_score["count"].to_numpy())
    judged = counted.mapInPandas(score, f"{STATISTICS}, base_failed boolean, anomaly double")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < limit))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that were not rejected, with their own columns.

    Every row goes by its own text, also where ids are null or repeated.
    """
    rejected = judge_quality(docs, labels).where(~F.col("kept")).select("doc_id", "text_hash")
    return join_by_text(docs, rejected, "left_anti")
