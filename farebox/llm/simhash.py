"""SimHash fingerprints and a search for all fingerprints within a Hamming radius.

Every word pair of a text is hashed to 64 bits and votes for or against each
bit, weighted by the length of its first word; the majority of every bit makes
the fingerprint.  Similar texts share most votes and so most bits.

The search cuts fingerprints into blocks and keeps a table for each.  Two fingerprints
within the radius differ in few bits of at least one block: with 8 bits and three
blocks, in two at most.  So every query looks up each of its blocks with all changes
of that many bits, and finds every pair.  Most pairs of texts whose five-word sets have
a similarity of 0.8 or more lie within 8 bits.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from farebox.llm.text_batches import saved

BITS = 64
MAX_WORD_WEIGHT = 8
RADIUS = 8
_WORD_GAP = r"[\x20\x09-\x0D]+"
# Two 32-bit counters in one long: bit i of a hash adds to the low one, bit i + 32 to the high one.
_LANES = (1 << 32) + 1


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``keys`` and the 64-bit fingerprint (long) of every row's text.

    ``keys`` tell rows apart.  Texts without words have fingerprint 0.  Votes are
    counted while the rows pass by; if the input is already partitioned by some of
    the keys nothing is shuffled.
    """
    words = texts.select(*keys, F.filter(F.split(text_col, _WORD_GAP), lambda w: w != "").alias("_words"))
    terms = F.expr(
        f"transform(_words, (w, i) -> named_struct('h', xxhash64(w, get(_words, i + 1)), 'n', least(length(w), {MAX_WORD_WEIGHT})))"
    )
    votes = words.select(*keys, F.explode_outer(terms).alias("_term")).select(*keys, "_term.h", "_term.n")
    lanes = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(_LANES)) * F.col("n")).alias(f"_v{i}") for i in range(32)]
    counted = votes.groupBy(*keys).agg(F.sum("n").alias("_all"), *lanes)
    value = F.lit(0).cast("long")
    for i in range(32):
        low, high = F.col(f"_v{i}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"_v{i}", 32)
        for bit, count in ((i, low), (i + 32, high)):
            value = value.bitwiseOR(F.shiftleft((2 * count > F.col("_all")).cast("long"), bit))
    return counted.select(*keys, F.coalesce(value, F.lit(0).cast("long")).alias(name))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _probes(radius: int, blocks: int) -> list[tuple[int, int, list[int]]]:
    """For every block needed: its mask, how many of its bits may differ, and all such differences."""
    found = []
    for k in range(blocks):
        # The allowances and one more for each block add up to radius + 1, so no pair within the radius exceeds them all.
        allowed = (radius + 1 + k) // blocks - 1
        low, high = BITS * k // blocks, BITS * (k + 1) // blocks
        if allowed >= 0:
            flips = [sum(1 << bit for bit in chosen) for n in range(allowed + 1) for chosen in combinations(range(low, high), n)]
            found.append((_signed((1 << high) - (1 << low)), allowed, [_signed(flip) for flip in flips]))
    return found


def within_radius(queries: DataFrame, table: DataFrame, radius: int = RADIUS, blocks: int = 3, column: str = "fingerprint") -> DataFrame:
    """All pairs of a query fingerprint and a table fingerprint that differ in at most ``radius`` bits.

    Columns: ``fingerprint`` (of the queries), ``near`` (of the table) and
    ``distance``.  Repeated fingerprints count once; nulls match nothing.  More blocks
    mean fewer lookups for a query, but shorter blocks that more fingerprints share.
    """
    if not 0 <= radius < BITS or not 1 <= blocks <= BITS:
        raise ValueError(f"radius must be from 0 to {BITS - 1} and blocks from 1 to {BITS}")
    probes = _probes(radius, blocks)

    def longs(values: list[int]) -> Column:
        # One literal for all values: a call for each would take seconds.
        return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")

    own = queries.where(F.col(column).isNotNull()).select(column).distinct()
    flips = F.array(*[longs(flips) for _, _, flips in probes])
    masks = longs([mask for mask, _, _ in probes])
    asked = own.select(column, F.posexplode(flips).alias("_table", "_flips")).select(column, "_table", F.explode("_flips").alias("_flip"))
    asked = asked.select(column, "_table", F.col(column).bitwiseXOR(F.col("_flip")).bitwiseAND(F.get(masks, F.col("_table"))).alias("_block"))
    known = table.where(F.col(column).isNotNull()).select(F.col(column).alias("near")).distinct()
    known = known.select("near", F.posexplode(masks).alias("_table", "_mask")).select("near", "_table", F.col("near").bitwiseAND(F.col("_mask")).alias("_block"))

    differing = F.col(column).bitwiseXOR(F.col("near"))
    # A pair that several tables find is kept from the first of them.
    first = F.lit(len(probes) - 1)
    for k, (mask, allowed, _) in reversed(list(enumerate(probes[:-1]))):
        first = F.when(F.bit_count(differing.bitwiseAND(F.lit(mask).cast("long"))) <= allowed, k).otherwise(first)
    # Spark's size estimate misses how many lookups a query makes, so it must not choose to broadcast them.
    pairs = asked.join(known.hint("merge"), ["_table", "_block"]).where((F.bit_count(differing) <= radius) & (F.col("_table") == first))
    return pairs.select(column, "near", F.bit_count(differing).alias("distance"))


def with_next_text(docs: DataFrame, chunks: int) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with every row's place and the text that follows in order of id.

    Ids are cut at quantiles into ``chunks``.  A copy of each chunk's first row
    closes the chunk before it (``_closing``), so chunks are ordered on their own.
    """
    cuts = sorted({int(x) for x in docs.stat.approxQuantile("doc_id", [k / chunks for k in range(1, chunks)], 0.2 / chunks)}) if chunks > 1 else []
    chunk = F.size(F.filter(F.array(*[F.lit(c).cast("long") for c in cuts]), lambda c: c <= F.col("doc_id"))) if cuts else F.lit(0)
    cut = docs.withColumn("_chunk", F.when(F.col("doc_id").isNull(), F.lit(0)).otherwise(chunk))
    firsts = [r["first"] for r in cut.groupBy("_chunk").agg(F.min("doc_id").alias("first")).orderBy("_chunk").collect()]
    used = [r["_chunk"] for r in cut.select("_chunk").distinct().orderBy("_chunk").collect()]
    known = {first: used[k - 1] for k, first in enumerate(firsts) if first is not None}
    if not known:
        closing = cut.limit(0)
    else:
        before = F.create_map(*[F.lit(x).cast(t) for first, k in known.items() for x, t in ((first, "long"), (k, "int"))])
        heads = docs.where(F.col("doc_id").isin(list(known)))
        closing = heads.withColumn("_chunk", before[F.col("doc_id")])
    rows = cut.withColumn("_closing", F.lit(False)).unionByName(closing.withColumn("_closing", F.lit(True)))
    order = W.partitionBy("_chunk").orderBy("_closing", F.col("doc_id").asc_nulls_first(), "text")
    return rows.withColumns({"_place": F.row_number().over(order), "_next": F.lead("text").over(order)})


def fingerprint_documents(docs: DataFrame, query_every: int = 50, radius: int = RADIUS, chunks: int | None = None) -> DataFrame:
    """Fingerprints of every text, of an edited text, and how alike they are.

    The edited text has its last quarter replaced by the beginning of the next
    document in order of id (after the last: the first).

    Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` (16 hex digits), ``near_edited``, ``near_next`` (0 to 1),
    and ``n_near``: for ids divisible by ``query_every``, how many documents have a
    fingerprint within ``radius`` bits, itself included; null for the others.
    A null text counts as empty; rows with repeated ids follow one another in
    order of their texts.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = with_next_text(texts, chunks or int(spark.conf.get("spark.sql.shuffle.partitions")))
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 4) as int))"), F.substring(F.coalesce("_next", F.lit("")), F.lit(1), quarter))
    both = ordered.withColumn("_edited", edited).select(
        "_chunk", "_place", "_closing", "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("_edited", 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "_edited")).alias("_variant", "text"),
    )
    row = ["_chunk", "_place", "_closing", "doc_id", "n_chars", "edited_sha256"]
    pair = fingerprints(both, [*row, "_variant"]).groupBy(*row).agg(
        F.max(F.when(F.col("_variant") == 0, F.col("fingerprint"))).alias("own"),
        F.max(F.when(F.col("_variant") == 1, F.col("fingerprint"))).alias("edited"),
    )
    following = F.lead("own").over(W.partitionBy("_chunk").orderBy("_place"))
    marked = saved(pair.withColumn("following", F.coalesce(following, "own")).where(~F.col("_closing")).drop(*row[:3]), "fingerprints")

    counts = marked.groupBy(F.col("own").alias("near")).agg(F.count(F.lit(1)).alias("_docs"))
    asked = marked.where(F.col("doc_id") % query_every == 0).select(F.col("own").alias("fingerprint"))
    near = within_radius(asked, counts.select(F.col("near").alias("fingerprint")), radius).join(counts, "near")
    near = near.groupBy(F.col("fingerprint").alias("own")).agg(F.sum("_docs").alias("_near"))
    return marked.join(near, "own", "left").select(
        "doc_id", "n_chars", "edited_sha256",
        F.lower(F.lpad(F.hex("own"), 16, "0")).alias("fingerprint"),
        F.lower(F.lpad(F.hex("edited"), 16, "0")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
        F.when(F.col("doc_id") % query_every == 0, F.col("_near")).alias("n_near"),
    )
