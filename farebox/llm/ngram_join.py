"""Near duplicates: texts whose word n-grams have a Jaccard similarity of at least 0.8.

Candidates come from a chosen-path join.  Texts are sketched by the smallest
hashes of their n-grams.  Every run splits the texts by tokens sampled from the
sketch: those that share the token stay together, and a bucket is split on until
it is small enough to compare all its sketches.  How many runs are needed follows
from the chance that a pair of the least similarity survives one; sets in buckets that
have to be split further, such as those made from one template, get more runs.

Candidates form groups.  Within a group all texts are compared by their whole
n-gram sets, in blocks, so the links are exact; only their number and one path
through each group leave a task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import components
from farebox.llm.text_batches import Texts, groups, join_by_text, mix, ngrams, saved, slices

NGRAM = 5
SIMILARITY = 0.8
TOKENS = 64
FIRST_DEPTH, LAST_DEPTH = 3, 12
SMALL_BUCKET = 2000
BLOCK_SETS, BLOCK_NGRAMS = 1000, 400_000
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, TOKENS, dtype=np.uint64) | np.uint64(1)


def runs_needed(similarity: float, recall: float, depth: int = FIRST_DEPTH) -> int:
    """Runs after which a pair of this similarity was together at ``depth`` at least once with probability ``recall``.

    A bucket is split by one sampled token, or by two with the chance that makes a
    pair expect to stay together in exactly one part.
    """
    two, lost = 1 / similarity - 1, 0.0
    for _ in range(depth):
        parted = 1 - similarity + similarity * lost
        lost = (1 - two) * parted + two * parted**2
    return math.ceil(math.log(1 - recall) / math.log(lost))


def ngram_sets(texts: Texts, size: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Different n-gram hashes of every row, ordered by row, and their rows; a shorter text is one n-gram."""
    starts, ends = texts.words()
    rows, words = texts.rows_of(starts), texts.hashes(starts, ends)
    hashes, first = ngrams(words, rows, size)
    count = np.bincount(rows, minlength=len(texts))
    short = np.flatnonzero((count > 0) & (count < size))
    before = np.concatenate([[0], np.cumsum(count)])
    whole = [mix(np.array([hash(tuple(words[before[r] : before[r + 1]].tolist())) & (2**64 - 1)], np.uint64))[0] for r in short]
    hashes, owner = np.concatenate([hashes, np.array(whole, np.uint64)]), np.concatenate([rows[first], short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
    return hashes[new], owner[new]


def _set_keys(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of every set, and a key that equal sets share."""
    size = np.bincount(owner, minlength=n)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    ends = np.cumsum(size)
    return size, mix(total[ends] - total[ends - size] + size.astype(np.uint64)).view(np.int64)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_grams``, ``set_key`` and ``sketch`` (one byte for each of 64 smallest hashes) of every row."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n = part.num_rows
                hashes, owner = ngram_sets(Texts(part.column("text")))
                size, key = _set_keys(hashes, owner, n)
                tokens, full = np.zeros((n, TOKENS), np.uint8), np.flatnonzero(size)
                if len(full):
                    begin = (np.cumsum(size) - size)[full]
                    for t, factor in enumerate(_FACTORS):
                        tokens[full, t] = mix(np.minimum.reduceat(hashes * factor, begin)) & np.uint64(255)
                sketches = pa.array([row.tobytes() for row in tokens], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(size), pa.array(key), sketches], ["doc_id", "text_hash", "n_grams", "set_key", "sketch"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return columns.mapInArrow(sketch, "doc_id long, text_hash long, n_grams long, set_key long, sketch binary")


def _row_order() -> Column:
    """Orders rows by id, those without one last; tells rows with equal ids apart by their texts."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")


def _tokens(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, TOKENS)


def _split(rows: DataFrame, levels: int, runs: range | None = None) -> DataFrame:
    """``path``, ``set_key``, ``sketch``: rows in the buckets ``levels`` further down; ``runs`` numbers new paths to start."""
    two = 1 / SIMILARITY - 1

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            tokens = _tokens(batch.column("sketch"))
            if runs:
                path, row = np.repeat(mix(np.array(runs, np.uint64)), n), np.tile(np.arange(n), len(runs))
            else:
                path, row = batch.column("path").to_numpy().view(np.uint64), np.arange(n)
            for _ in range(levels):
                # What is sampled depends on the path alone, so all rows of a bucket split alike.
                both = np.flatnonzero(mix(path + np.uint64(7)) < np.uint64(int(two * 2**64)))
                parts = []
                for own, salt in ((np.arange(len(path)), 1), (both, 2)):
                    token = (mix(path[own] + np.uint64(salt << 8)) % np.uint64(TOKENS)).astype(np.int64)
                    shared = tokens[row[own], token].astype(np.uint64) + (token.astype(np.uint64) << np.uint64(8))
                    parts.append((mix(path[own] * np.uint64(0x9E3779B97F4A7C15) + shared * np.uint64(4) + np.uint64(salt)), row[own]))
                path, row = (np.concatenate(x) for x in zip(*parts))
            take = pa.array(row)
            yield pa.RecordBatch.from_arrays([pa.array(path.view(np.int64)), batch.column("set_key").take(take), batch.column("sketch").take(take)], ["path", "set_key", "sketch"])

    return rows.mapInArrow(split, "path long, set_key long, sketch binary")


def _least_linked(linked: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix of links, the first row of its component."""
    label, n = np.arange(len(linked)), len(linked)
    while True:
        least = np.minimum(label, np.where(linked, label, n).min(1, initial=n))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _compare_sketches(buckets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all sets of a bucket whose sketches could belong to similar sets."""
    enough = math.floor(TOKENS * SIMILARITY - 3.5 * math.sqrt(TOKENS * SIMILARITY * (1 - SIMILARITY)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for group in groups(batches, "path"):
            keys, tokens = group.column("set_key").to_numpy(), _tokens(group.column("sketch"))
            if len(keys) == 2:
                if (tokens[0] == tokens[1]).sum() >= enough:
                    a.append(keys[:1])
                    b.append(keys[1:])
            else:
                label = _least_linked(np.array([(tokens == own).sum(1) >= enough for own in tokens]))
                linked = np.flatnonzero(label != np.arange(len(keys)))
                a.append(keys[linked])
                b.append(keys[label[linked]])
            if len(a) > 5000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
                a, b = [], []
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return buckets.select("path", "set_key", "sketch").repartition("path").sortWithinPartitions("path").mapInArrow(compare, "a long, b long")


def candidate_links(sets: DataFrame, recall: float = 0.9999) -> DataFrame:
    """Links ``a``, ``b`` between sets that may be similar, by chosen-path runs over ``sets`` (``set_key``, ``sketch``)."""
    first_runs, all_runs = (runs_needed(SIMILARITY, recall, depth) for depth in (FIRST_DEPTH, LAST_DEPTH))
    frame = _split(sets.select("set_key", "sketch"), FIRST_DEPTH, range(1, first_runs + 1))
    links, depth, restarted = None, FIRST_DEPTH, False
    while True:
        shared = frame.groupBy("path").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
        buckets = saved(frame.join(shared, "path"), "path-buckets")
        found = _compare_sketches(buckets.where(F.col("sets") <= SMALL_BUCKET))
        large = buckets.where(F.col("sets") > SMALL_BUCKET)
        if depth >= LAST_DEPTH:
            # Sets that still agree go into one group, where they are compared in blocks.
            first = large.groupBy("path").agg(F.min("set_key").alias("b"))
            found = found.unionByName(large.join(first, "path").select(F.col("set_key").alias("a"), "b"))
        links = found if links is None else links.unionByName(found)
        if depth >= LAST_DEPTH or large.isEmpty():
            return links
        if not restarted:
            # A pair may part on the longer way down, so these sets get as many runs as the last depth needs.
            more = _split(large.select("set_key", "sketch").dropDuplicates(["set_key"]), FIRST_DEPTH + 1, range(first_runs + 1, all_runs + 1))
            frame, depth, restarted = _split(large.select("path", "set_key", "sketch"), 1).unionByName(more), depth + 1, True
        else:
            frame, depth = _split(large.select("path", "set_key", "sketch"), 1), depth + 1


def _compare_sets(blocks: DataFrame) -> DataFrame:
    """Exact comparison within blocks (``unit``, ``side``, ``set_key``, ``text``): ``a`` with its number of links, and ``b``, the first set it is linked to."""

    def similar(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        size = np.bincount(owner, minlength=n)
        _, gram, count = np.unique(hashes, return_inverse=True, return_counts=True)
        number = np.cumsum(count > 1) - 1
        shared = count[gram] > 1
        gram, owner = number[gram[shared]], owner[shared]
        order = np.argsort(gram, kind="stable")
        gram, owner = gram[order], owner[order]
        common, width = np.zeros((n, n), np.float32), max(256, 4_000_000 // n)
        for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, width):
            low, high = np.searchsorted(gram, [start, start + width])
            has = np.zeros((n, min(width, int(gram[-1]) + 1 - start)), np.float32)
            has[owner[low:high], gram[low:high] - start] = 1
            common += has @ has.T
        return common * (1 + SIMILARITY) >= SIMILARITY * (size[:, None] + size[None, :]) - 1e-3

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "unit"):
            group = group.combine_chunks()
            keys, side = group.column("set_key").to_numpy(), group.column("side").to_numpy()
            hashes, owner = ngram_sets(Texts(group.column("text").chunk(0)))
            linked = similar(hashes, owner, len(keys))
            np.fill_diagonal(linked, False)
            if side.any():  # two blocks: each is compared within itself elsewhere
                linked &= side[:, None] != side[None, :]
            count, label = linked.sum(1), _least_linked(linked)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(keys[label]), pa.array(count.astype(np.int64))], ["a", "b", "links"])

    return blocks.repartition("unit").sortWithinPartitions("unit").mapInArrow(compare, "a long, b long, links long")


def join_near_duplicates(docs: DataFrame, recall: float = 0.9999) -> DataFrame:
    """Class and number of links of every row of ``docs``.

    Columns: ``doc_id``, ``text_hash``, ``class_id`` (the smallest id of all texts that links
    connect), ``n_links`` (different n-gram sets with a similarity of at least 0.8 to
    this one), ``n_copies`` (rows with the same n-gram set, this one included) and
    ``keeper``, true for the row that stands for its class (and for its exact repeats).

    Texts of fewer than five words are one n-gram.  Texts without words, null ones
    too, are copies of one another.  Rows without an id belong to their text's class
    but never name it.
    """
    rows = saved(sketch_documents(docs), "sketches")
    sets = saved(
        rows.groupBy("set_key").agg(F.min(_row_order()).alias("first"), F.count(F.lit(1)).alias("n_copies"), F.max("n_grams").alias("n_grams"), F.max("sketch").alias("sketch")),
        "ngram-sets",
    )
    grouped = components(candidate_links(sets.where("n_grams > 0"), recall))
    member = saved(grouped.unionByName(grouped.select(F.col("root").alias("node"), "root").distinct()), "candidate-groups")

    # Large groups are cut into blocks, and every two blocks meet in one unit.
    known = member.join(sets, member["node"] == sets["set_key"]).select("root", "set_key", "first", "n_grams")
    totals = known.groupBy("root").agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n_grams") / BLOCK_NGRAMS)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    units = known.join(totals, "root").withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    units = units.select(
        F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("unit"), (F.col("own") > F.col("other")).cast("int").alias("side"), "set_key", "first"
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text").select(_row_order().alias("first"), "text")
    texts = texts.join(units.select("first").distinct(), "first").groupBy("first").agg(F.max("text").alias("text"))
    compared = saved(_compare_sets(units.join(texts, "first").select("unit", "side", "set_key", "text")), "set-links")

    classes = components(compared.select("a", "b"))
    counts = compared.groupBy(F.col("a").alias("set_key")).agg(F.sum("links").alias("n_links"))
    rooted = sets.select("set_key", "first", "n_copies").join(classes, F.col("node") == F.col("set_key"), "left").withColumn("root", F.coalesce("root", "set_key"))
    named = rooted.groupBy("root").agg(F.min("first").alias("class_first"))
    info = rooted.join(named, "root").join(counts, "set_key", "left").select("set_key", "class_first", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    return rows.join(info, "set_key").select(
        "doc_id", "text_hash", F.col("class_first.doc_id").alias("class_id"), "n_links", "n_copies", (_row_order() == F.col("class_first")).alias("keeper")
    )


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class: the one with the smallest id, or any if none has an id."""
    kept = join_near_duplicates(docs).where("keeper").select("doc_id", "text_hash")
    return join_by_text(docs, kept, "left_semi").dropDuplicates(["doc_id", "text"])
