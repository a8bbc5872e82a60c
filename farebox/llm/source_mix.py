"""Mix sources to target weights with hash-threshold histograms.

Every document has a fixed hash.  A source contributes the documents whose
hash lies below its threshold.  The threshold comes from histograms of words by
hash bucket: the bucket in which the running total passes the budget is cut
into finer buckets, again and again, until it holds one document.  No step
sorts documents, and a larger budget only adds documents to the mix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from farebox.llm.text_batches import Texts, own_prefix, saved, slices

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
STEP_BITS, STEPS = 12, 5


def mix_targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Words wanted from every source; together as many as all sources hold.

    Sources in code point order, null last, take ``weights`` in turn.  None gets
    more than ``max_repeats`` times its size; the excess goes to the others by
    weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, rest = set(names), float(sum(sizes.values()))
    while left:
        whole = sum(weight[s] for s in left)
        over = {s for s in left if rest * weight[s] / whole > max_repeats * sizes[s]}
        if not over:
            return targets | {s: rest * weight[s] / whole for s in left}
        targets |= {s: float(max_repeats * sizes[s]) for s in over}
        left, rest = left - over, rest - sum(max_repeats * sizes[s] for s in over)
    return targets


def count_words(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words of the text) and ``key``, the document's 60-bit hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts(part.column("text"))
                words = np.bincount(texts.rows_of(texts.words()[0]), minlength=len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(words)], ["doc_id", "source", "key", "size"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", _key().alias("key"), "text")
    return columns.mapInArrow(count, "doc_id long, source string, key long, size long")


def hash_thresholds(sized: DataFrame, budgets: dict[str | None, float]) -> dict[str | None, int]:
    """For every source the hash below which its documents hold about ``budgets[source]`` words.

    The total is off by at most half of one document (or of one group of repeated ids).
    """
    spark, top = sized.sparkSession, 1 << (STEP_BITS * STEPS)
    found = {s: (0, budget, 0) for s, budget in budgets.items()}  # bucket start, words still wanted, documents inside
    limits: dict[str | None, int] = {}
    for step in range(1, STEPS + 1):
        width = STEP_BITS * (STEPS - step)
        rows = [(s, start, start + (top >> (STEP_BITS * (step - 1))), float(rest)) for s, (start, rest, _) in found.items()]
        if not rows:
            break
        cuts = spark.createDataFrame(rows, "cut_source string, low long, high long, rest double")
        inside = sized.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("key") >= F.col("low")) & (F.col("key") < F.col("high")))
        bucket = F.shiftleft(F.shiftright("key", width), width)
        sums = inside.groupBy("cut_source", "rest", bucket.alias("start")).agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs"))
        upto = F.sum("words").over(W.partitionBy("cut_source").orderBy("start"))
        passed = sums.withColumn("upto", upto).where(F.col("upto") > F.col("rest"))
        edge = passed.groupBy("cut_source").agg(F.min(F.struct("start", "upto", "words", "docs", "rest")).alias("edge")).collect()
        edges = {row["cut_source"]: row["edge"] for row in edge}
        for source in list(found):
            if source not in edges:  # the budget covers all that is left
                limits[source] = found.pop(source)[0] + (top >> (STEP_BITS * (step - 1)))
                continue
            e = edges[source]
            rest = e["rest"] - (e["upto"] - e["words"])
            found[source] = (e["start"], rest, e["docs"])
            if e["docs"] == 1 or step == STEPS:
                limits[source] = e["start"] + ((1 << width) if 2 * rest > e["words"] else 0)
                del found[source]
    return limits


def _key() -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col("doc_id").cast("long")), 64 - STEP_BITS * STEPS)


def mix_plan(sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """A row for every source of ``sized``: its size and target, how often all its documents are taken, and the hash below which they are taken once more.

    The number of sources is that of a mixing plan, so their totals are kept on Spark's driver.
    """
    totals = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = mix_targets(totals, weights, max_repeats)
    whole = {s: int(targets[s] // totals[s]) if totals[s] else 0 for s in totals}
    limits = hash_thresholds(sized, {s: targets[s] - whole[s] * totals[s] for s in totals if whole[s] < max_repeats})
    rows = [(s, totals[s], float(targets[s]), whole[s], limits.get(s, 0)) for s in totals]
    return sized.sparkSession.createDataFrame(rows, "plan_source string, source_size long, target double, whole long, below long")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How many words of every document the mix takes.

    Columns: ``doc_id``, ``size``, ``source_size``, ``target`` (words wanted from the
    source) and ``taken`` (0 to ``max_repeats`` times the size).  A null text has no
    words, a null source is a source of its own, rows with equal ids are taken
    together.
    """
    sized = saved(count_words(docs), "mix-sizes")
    plan = mix_plan(sized, weights, max_repeats)
    repeats = F.col("whole") + (F.col("key") < F.col("below")).cast("long")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * repeats).alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; documents without words stay out.

    A row's source and the hash of its id decide, so texts are not shuffled.
    """
    name = f"{own_prefix(docs)}plan"
    plan = mix_plan(saved(count_words(docs), "mix-sizes")).select(F.struct("*").alias(name))
    joined = docs.join(F.broadcast(plan), docs["source"].eqNullSafe(plan[name]["plan_source"])).where(docs["text"].rlike(r"[^\x20\x09-\x0D]"))
    copies = F.col(name)["whole"] + (_key() < F.col(name)["below"]).cast("long")
    # A sequence from 1 to 0 would count down.
    copy = F.explode(F.slice(F.sequence(F.lit(1), F.lit(MAX_REPEATS)), 1, copies.cast("int")))
    return joined.withColumn(f"{name}_copy", copy).select(docs.columns)
