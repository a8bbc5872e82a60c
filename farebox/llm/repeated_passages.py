"""Passages of 50 bytes or more that an earlier document already has.

A suffix array of the whole corpus would show every repeated string, but no task
can hold one.  Instead, each 50-byte string is anchored at its least-hashed 33-byte
piece, so that equal strings share an anchor wherever they stand.  A string also holds
the nine bytes before its anchor or the nine after it.  Strings whose anchor has these
42 bytes in one document only are unique.  The others are gathered by anchor into bins,
with the anchor written as 8 bytes: 25 bytes then tell what 50 did.

Shards of such strings are sorted on their own into Burrows-Wheeler transforms, and
the transforms are merged: starting from the shards one after the other, the
interleave is refined by five characters of context at a time.  The rounds in which
neighbours part give their common prefixes, so after 5 rounds the intervals of equal
strings are known without sorting all suffixes again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.text_batches import Texts, groups, mix, saved, slices

LENGTH = 50
GRAM = 33
# Every string that holds an anchor also holds this many bytes before it, or as many after it.
SIDE = (LENGTH - GRAM + 1) // 2
# Characters by which a round of merging refines the interleave; divides the lengths that are merged.
CONTEXT = 5
# A 50-byte string whose anchor is written as the 8 bytes of its hash.
SHORT = LENGTH - GRAM + 8
# Small enough for a processor's cache.
MERGED_BYTES = 1 << 19
SHARD_BYTES = 1 << 17
BIN_BYTES = 1 << 20
# One bit for each hash of an anchor; chance hits only add strings to compare.
FILTER_BITS = 27
BUCKET_BYTES = 1 << 24
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number, without copying."""
    return np.ndarray(max(0, len(data) - 7), "<u8", np.ascontiguousarray(data), 0, (1,))


def anchored_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of 50-byte strings with one anchor: its hash, the first start, the number of starts, and where the anchor stands."""
    n, window = len(texts.data), LENGTH - GRAM + 1
    if n < LENGTH:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    eight = _eight_bytes(np.append(texts.data, np.zeros(GRAM, np.uint8)))
    anchor = eight[:n].copy()
    for k in (*range(8, GRAM - 8, 8), GRAM - 8):
        anchor *= _MULTIPLIER
        anchor ^= anchor >> np.uint64(32)
        anchor += eight[k : n + k]
    anchor = mix(anchor)
    # The low bits hold the position, so of equal hashes the leftmost is the least.
    place = np.uint64(max(20, n.bit_length()))
    least = anchor >> place << place | np.arange(n, dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        least[: n - step] = np.minimum(least[: n - step], least[step:])
        width += step
    changed = np.append(True, least[1:] != least[:-1])
    changed[texts.offsets[:-1][texts.offsets[:-1] < n]] = True
    start = np.flatnonzero(changed)
    end = np.minimum(np.append(start[1:], n), texts.offsets[texts.rows_of(start) + 1] - LENGTH + 1)
    start, end = start[end > start], end[end > start]
    at = (least[start] & ((np.uint64(1) << place) - np.uint64(1))).astype(np.int64)
    return anchor[at], start, end - start, at


def sided_anchors(texts: Texts, anchor: np.ndarray, start: np.ndarray, count: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Every run's first start whose strings lack the bytes before the anchor, and hashes of the anchors with a side.

    The first of the two pairs has the runs with strings that hold the bytes before their
    anchor, and a hash of these bytes and the anchor; the second is for the bytes after it.
    """
    middle = np.clip(at - SIDE + 1, start, start + count)
    eight = _eight_bytes(np.append(texts.data, np.zeros(8, np.uint8)))
    found = []
    for run, shift, salt in ((np.flatnonzero(middle > start), -SIDE, 1), (np.flatnonzero(start + count > middle), GRAM, 2)):
        side = at[run] + shift
        found.append((run, mix((eight[side] * _MULTIPLIER + texts.data[side + SIDE - 1]) * _MULTIPLIER + anchor[run] + np.uint64(salt))))
    return middle, found


def _prepared(docs: DataFrame) -> DataFrame:
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    return keyed.withColumn("row_key", F.xxhash64("doc_id", "text_key"))


def bit_map(keys: DataFrame) -> np.ndarray:
    """A map of fixed size with a bit for every one of ``keys`` (one column of hashes); chance hits only add work."""
    bit = F.shiftrightunsigned(keys.columns[0], 64 - FILTER_BITS)
    words = keys.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"))
    table, rows = np.zeros(1 << (FILTER_BITS - 6), np.int64), words.toArrow()
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint64)


def _marked(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which of ``keys`` may be in a :func:`bit_map`."""
    bit = keys.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def first_copies(docs: DataFrame) -> np.ndarray:
    """A bit map of the ``row_key`` of every document that is the first with its text.

    Later copies lose their whole text, so their strings need no search.
    """
    first = docs.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    return bit_map(first.select(F.xxhash64("doc_id", "text_key").alias("row_key")))


def _kept(batch: pa.RecordBatch, firsts: np.ndarray) -> pa.RecordBatch:
    return batch.filter(pa.array(_marked(batch.column("row_key").to_numpy(), firsts)))


def later_copies(docs: DataFrame) -> DataFrame:
    """All strings of every document (``doc_id``, ``text_key``, ``begin``, ``count``) whose text an earlier one has."""
    rows = docs.select("doc_id", "text_key", F.octet_length("text").alias("size")).where(F.col("size") >= LENGTH)
    first = rows.groupBy("text_key").agg(F.min("doc_id").alias("owner"))
    return rows.join(first, "text_key").where("owner < doc_id").select("doc_id", "text_key", F.lit(0).cast("long").alias("begin"), (F.col("size") - LENGTH + 1).cast("long").alias("count"))


def _bits(bucket: np.ndarray, rest: np.ndarray, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two places of an anchor in its bucket's part of the map, from the high and the low bits of ``rest``."""
    width = FILTER_BITS - bucket_bits
    base = bucket.astype(np.int64) << width
    return base | (rest >> np.uint32(28 - width)), base | (rest & np.uint32((1 << width) - 1))


def _parts(anchor: np.ndarray, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of an anchor's hash and the next 28 bits."""
    return (anchor >> np.uint64(64 - bucket_bits)).astype(np.int64), (anchor << np.uint64(bucket_bits) >> np.uint64(36)).astype(np.uint32)


def _twice_at_most(values: np.ndarray) -> np.ndarray:
    """``values`` in order, each as often as it occurs but no more than twice."""
    values = np.sort(values)
    return values[np.append([True, True], values[2:] != values[:-2])[: len(values)]]


def shared_anchors(docs: DataFrame, firsts: Broadcast, total: int) -> tuple[np.ndarray, int]:
    """A map, with two bits each, of the anchors with a side that two or more documents have, and the bits that number its buckets.

    Anchors travel packed by bucket, a range of the bit map, as the next 28 bits of
    their hash, and each at most twice from a batch; so a frequent anchor stays small.
    They are in order, so the steps between them are kept, which have few high bits.
    The number of buckets grows with ``total``, the bytes of all texts.
    """
    bucket_bits = min(FILTER_BITS - 6, (total // BUCKET_BYTES).bit_length() + 1)
    width = FILTER_BITS - bucket_bits

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for part in slices(_kept(batch, firsts.value), "text", 1 << 19):
                texts = Texts(part.column("text"))
                runs = anchored_runs(texts)
                run, anchor = (np.concatenate(x) for x in zip(*sided_anchors(texts, *runs)[1]))
                # An anchor counts once for a document: runs that repeat it there are left out.
                row = texts.rows_of(runs[1][run])
                order = np.lexsort((row, anchor))
                anchor, row = anchor[order], row[order]
                found.append(anchor[np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))[: len(anchor)]])
            own = _twice_at_most(np.concatenate(found))
            bucket, rest = _parts(own, bucket_bits)
            edges = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(own)])
            steps = [np.diff(part, prepend=np.uint32(0)) for part in np.split(rest, edges[1:])] if len(own) else []
            packed = [pa.compress(step.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True) for step in steps]
            sizes = pa.array([len(step) for step in steps], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(bucket[edges]), sizes, pa.array(packed, pa.binary())], ["bucket", "size", "anchors"])

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "bucket"):
            packed = zip(group["size"].to_pylist(), group["anchors"].to_pylist())
            steps = [np.frombuffer(pa.decompress(data, 4 * size, "zstd", asbytes=True), np.uint8).reshape(4, -1).T for size, data in packed]
            own = np.sort(np.concatenate([np.cumsum(np.ascontiguousarray(step).view(np.uint32).reshape(-1), dtype=np.uint32) for step in steps]))
            again = own[1:][own[1:] == own[:-1]]
            flags = np.zeros(1 << width, bool)
            for places in _bits(np.zeros(len(again), np.int64), again, bucket_bits):
                flags[places] = True
            yield pa.RecordBatch.from_arrays([group["bucket"].combine_chunks().slice(0, 1), pa.array([np.packbits(flags).tobytes()], pa.binary())], ["bucket", "bits"])

    buckets = docs.select("row_key", "text").mapInArrow(anchors, "bucket long, size int, anchors binary").repartition("bucket").sortWithinPartitions("bucket")
    table = np.zeros((1 << bucket_bits, 1 << (width - 3)), np.uint8)
    for row in buckets.mapInArrow(bits, "bucket long, bits binary").toLocalIterator():
        table[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1), bucket_bits


def _shared(anchor: np.ndarray, table: np.ndarray, bucket_bits: int) -> np.ndarray:
    """Which anchors the map of :func:`shared_anchors` may have."""
    one, two = (table[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1 for bit in _bits(*_parts(anchor, bucket_bits), bucket_bits))
    return (one & two).astype(bool)


def _held(size: int, positions: np.ndarray) -> np.ndarray:
    flags = np.zeros(size, bool)
    flags[positions] = True
    return flags


def shared_runs(docs: DataFrame, firsts: Broadcast, shared: Broadcast, wanted: Broadcast | None = None) -> DataFrame:
    """The runs of ``docs`` whose anchor and a side of it may be shared, each with ``piece``, a key of its bytes.

    Without ``wanted``, the different pieces of a batch: their ``bytes`` with a short
    anchor, the ``anchor``, and the least and greatest id that has them.  With a bit map
    of ``wanted`` pieces, where every run with one of them is.  Finding the runs twice
    costs less than storing them.
    """
    names = ["piece", "doc_id", "text_key", "start"] if wanted else ["piece", "anchor", "first", "last", "bytes"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows leave in small batches, because shared runs take more room than the text.
        for batch in (some for batch in batches for some in slices(_kept(batch, firsts.value), "text", 2 << 20)):
            parts, before = [], 0
            for part in slices(batch, "text", 1 << 19):
                texts = Texts(part.column("text"))
                anchor, start, count, at = anchored_runs(texts)
                middle, sides = sided_anchors(texts, anchor, start, count, at)
                before_anchor, after_anchor = (_held(len(anchor), run[_shared(key, *shared.value)]) for run, key in sides)
                start, end = np.where(before_anchor, start, middle), np.where(after_anchor, start + count, middle) + LENGTH - 1
                known = np.flatnonzero(before_anchor | after_anchor)
                anchor, start, end, at = anchor[known], start[known], end[known], at[known]
                parts.append((anchor, texts.hashes(start, end), start + before, end + before, at + before))
                before += len(texts.data)
            anchor, piece, start, end, at = (np.concatenate(x) for x in zip(*parts))
            texts = Texts(batch.column("text"))
            if wanted:
                held = _marked(piece, wanted.value)
                piece, start = piece[held], start[held]
                row = texts.rows_of(start)
                columns = [piece.view(np.int64), batch.column("doc_id").to_numpy()[row], batch.column("text_key").to_numpy()[row], start - texts.offsets[row]]
            else:
                doc = batch.column("doc_id").to_numpy()[texts.rows_of(start)]
                order = np.lexsort((doc, piece))
                edges = np.flatnonzero(np.append(True, piece[order][1:] != piece[order][:-1])[: len(order)])
                own, last = order[edges], order[np.append(edges, len(order))[1:] - 1]
                raw, keys = texts.data.tobytes(), anchor[own].tobytes()
                places = zip(start[own].tolist(), at[own].tolist(), end[own].tolist(), range(0, len(keys), 8))
                cuts = pa.array([raw[a:p] + keys[k : k + 8] + raw[p + GRAM : b] for a, p, b, k in places], pa.binary())
                columns = [piece[own].view(np.int64), anchor[own].view(np.int64), doc[own], doc[last], cuts]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return docs.mapInArrow(cut, ", ".join(f"{name} {'binary' if name == 'bytes' else 'long'}" for name in names))


def _blocks(data: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` (at most 8) characters from every position on, around the end, as numbers in their order."""
    value = np.zeros(len(data), np.uint64)
    for k in range(size):
        value = value << np.uint64(8) | np.roll(data, -k)
    return value


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys``, and the rank of each among the different ones."""
    order = np.argsort(keys)
    rank, own = np.empty(len(keys), np.int64), keys[order]
    rank[order] = np.cumsum(np.append(False, own[1:] != own[:-1]), dtype=np.int32)
    return order, rank


def sorted_shard(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Starts of the rotations of ``data`` in order of their first ``length`` bytes, 8 or more."""
    order, rank = _ranked(_blocks(data, 8))
    known = 8
    while known < length:
        step = min(known, length - known)
        order, rank = _ranked(rank * len(data) + np.roll(rank, -step))
        known += step
    return order


def _stable_order(ranks: np.ndarray) -> np.ndarray:
    """Stable order of small numbers, 16 bits at a time, which are sorted by counting."""
    order = np.argsort(ranks.astype(np.uint16), kind="stable")
    high = (ranks >> 16).astype(np.uint16)
    return order[np.argsort(high[order], kind="stable")] if high.any() else order


def merged_intervals(shards: list[np.ndarray], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the joined shards in merged order, and the number of the interval of equal strings of ``length`` each is in."""
    orders = [sorted_shard(s, length) for s in shards]
    before = np.cumsum([0] + [len(s) for s in shards])
    # A transform holds the characters before every sorted rotation, as their rank in all shards.
    _, rank = _ranked(np.concatenate([np.roll(_blocks(s, CONTEXT), CONTEXT) for s in shards]))
    transforms = [rank[o + b].astype(np.int32) for o, b in zip(orders, before)]
    source = np.repeat(np.arange(len(shards), dtype=np.uint16), np.diff(before))
    interval, context = np.zeros(len(source), np.int32), np.empty(len(source), np.int32)
    for _ in range(length // CONTEXT):
        for k, transform in enumerate(transforms):
            context[source == k] = transform
        order = _stable_order(context)
        source, interval, own = source[order], interval[order], context[order]
        interval = np.cumsum(np.append(False, (own[1:] != own[:-1]) | (interval[1:] != interval[:-1])), dtype=np.int32)
    positions = np.empty(len(source), np.int64)
    for k, (order, begin) in enumerate(zip(orders, before)):
        positions[source == k] = order + begin
    return positions, interval


def _ranges(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after the other."""
    return np.repeat(begins - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def _least_owners(data: np.ndarray, lengths: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of short strings of the pieces joined in ``data``: the piece, the offset, the number of strings and the least owner of equal ones."""
    begins = np.cumsum(lengths) - lengths
    cuts = np.flatnonzero(np.diff(begins // SHARD_BYTES)) + 1
    positions, interval = merged_intervals(np.split(data, begins[cuts]), SHORT)
    owner_at = np.repeat(owners, lengths)
    inside = np.ones(len(data), bool)
    inside[_ranges(begins + lengths - SHORT + 1, np.full(len(lengths), SHORT - 1))] = False
    held = inside[positions]
    positions, interval = positions[held], interval[held]
    edges = np.flatnonzero(np.append(True, interval[1:] != interval[:-1]))
    least = np.zeros(len(data), np.int64)
    least[positions] = np.repeat(np.minimum.reduceat(owner_at[positions], edges), np.diff(np.append(edges, len(positions))))
    start = np.flatnonzero(inside)
    new = np.flatnonzero(np.append(True, (np.diff(start) > 1) | (least[start[1:]] != least[start[:-1]])))
    first = start[new]
    piece = np.searchsorted(begins, first, side="right") - 1
    return piece, first - begins[piece], np.diff(np.append(new, len(start))), least[first]


def _first_owners(data: np.ndarray, lengths: np.ndarray, anchors: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, ...]:
    """As :func:`_least_owners`, but only pieces whose anchor another piece has are merged."""
    begins, order = np.cumsum(lengths) - lengths, np.argsort(anchors, kind="stable")
    same = anchors[order][1:] == anchors[order][:-1]
    shared = np.append(same, False) | np.append(False, same)
    alone, order = order[~shared[: len(order)]], order[shared[: len(order)]]
    found = [(alone, np.zeros_like(alone), lengths[alone] - SHORT + 1, owners[alone])]
    if len(order):
        size, key = lengths[order], anchors[order]
        new = np.append(True, key[1:] != key[:-1])
        # Pieces with one anchor stay together.
        part = ((np.cumsum(size) - size)[new] // MERGED_BYTES)[np.cumsum(new) - 1]
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for a, b in zip(edges, edges[1:]):
            own, offset, strings, least = _least_owners(data[_ranges(begins[order[a:b]], size[a:b])], size[a:b], owners[order[a:b]])
            found.append((order[a:b][own], offset, strings, least))
    return tuple(np.concatenate(x) for x in zip(*found))


def first_documents(pieces: DataFrame, bins: int) -> DataFrame:
    """For every different ``piece``: ranges of its strings that a later document has, with the least id that has them (``owner``)."""
    names = ["piece", "offset", "count", "owner"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "bin"):
            piece, anchor, first, last = (group[c].to_numpy() for c in ("piece", "anchor", "first", "last"))
            order = np.argsort(piece)
            edges = np.flatnonzero(np.append(True, piece[order][1:] != piece[order][:-1]))
            own, first, last = order[edges], np.minimum.reduceat(first[order], edges), np.maximum.reduceat(last[order], edges)
            held = group["bytes"].take(pa.array(own)).to_pylist()
            lengths = np.fromiter(map(len, held), np.int64, len(held))
            row, offset, count, least = _first_owners(np.frombuffer(b"".join(held), np.uint8), lengths, anchor[own], first)
            later = least < last[row]
            row, offset, count, least = row[later], offset[later], count[later], least[later]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (piece[own][row], offset, count, least)], names)

    binned = pieces.withColumn("bin", F.pmod(F.xxhash64("anchor"), F.lit(bins)))
    return binned.repartition("bin").sortWithinPartitions("bin").mapInArrow(merge, ", ".join(f"{name} long" for name in names))


_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start: long, end: long>>"


def _without(ids: pa.Array, texts: list[bytes | None], sizes: list[int], found: list[list[int] | None]) -> pa.RecordBatch:
    """Results for texts less the spans ``found`` in them (start and end in 32 bits each); a missing text is removed whole."""
    rows = []
    for data, size, spans in zip(texts, sizes, found):
        cut = []
        for span in spans or []:
            start, end = span >> 32, span & 0xFFFFFFFF
            if cut and start <= cut[-1]["end"]:
                cut[-1]["end"] = max(cut[-1]["end"], end)
            else:
                cut.append({"start": start, "end": end})
        edges = [0, *[e for s in cut for e in (s["start"], s["end"])], size]
        kept = b"" if data is None else b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
        rows.append((size, size - len(kept), len(cut), hashlib.sha256(kept).hexdigest(), cut))
    columns = list(zip(*rows)) if rows else [[]] * 5
    kinds = [pa.int64()] * 3 + [pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
    return pa.RecordBatch.from_arrays([ids, *[pa.array(c, t) for c, t in zip(columns, kinds)]], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])


def _cut_out(texts: DataFrame, spans: DataFrame, firsts: Broadcast) -> DataFrame:
    """``texts`` without their ``spans``; only texts that may have some are shuffled, compressed, and later copies without their text."""
    marks = texts.sparkSession.sparkContext.broadcast(bit_map(spans.select(F.xxhash64("_id", "_key").alias("row_key"))))

    def encoded(batch: pa.RecordBatch) -> list[bytes]:
        return [(text.as_py() or "").encode() for text in batch.column("text")]

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(~_marked(batch.column("row_key").to_numpy(), marks.value)))
            data = encoded(batch)
            yield _without(batch.column("doc_id"), data, [len(d) for d in data], [None] * len(data))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(_marked(batch.column("row_key").to_numpy(), marks.value)))
            data, ids = encoded(batch), batch.column("doc_id")
            first = _marked(batch.column("row_key").to_numpy(), firsts.value) | np.asarray(ids.is_null()) | np.array([len(d) < LENGTH for d in data], bool)
            packed = [pa.compress(d, "zstd", asbytes=True) if own else None for d, own in zip(data, first)]
            yield pa.RecordBatch.from_arrays([ids, batch.column("text_key"), pa.array([len(d) for d in data], pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "text_key", "size", "packed"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_pylist()
            data = [p and (pa.decompress(p, n, "zstd", asbytes=True) if n else b"") for p, n in zip(batch.column("packed").to_pylist(), sizes)]
            yield _without(batch.column("doc_id"), data, sizes, batch.column("found").to_pylist())

    packed = texts.select("row_key", "doc_id", "text_key", "text").mapInArrow(pack, "doc_id long, text_key long, size long, packed binary")
    joined = packed.join(spans, (F.col("doc_id") == F.col("_id")) & (F.col("text_key") == F.col("_key")), "left").select("doc_id", "size", "packed", "found")
    return texts.select("row_key", "doc_id", "text").mapInArrow(whole, _RESULT).unionByName(joined.mapInArrow(remove, _RESULT))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of every document without the 50-byte strings that a document with a smaller id has.

    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` and ``spans`` (removed byte ranges).  Strings are judged on the input.
    Null texts count as empty; rows with equal ids do not remove from each other;
    rows without an id keep all their text and remove nothing.
    """
    texts = _prepared(docs)
    known = texts.where(F.col("doc_id").isNotNull())
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    context = docs.sparkSession.sparkContext
    firsts = context.broadcast(first_copies(known))
    shared = context.broadcast(shared_anchors(known, firsts, total))
    owners = saved(first_documents(shared_runs(known, firsts, shared), 1 + total // BIN_BYTES), "passage-owners")
    wanted = context.broadcast(bit_map(owners.select("piece")))
    found = shared_runs(known, firsts, shared, wanted).join(owners, "piece").where("owner < doc_id")
    found = found.select("doc_id", "text_key", (F.col("start") + F.col("offset")).alias("begin"), "count").unionByName(later_copies(known))
    span = F.shiftleft("begin", 32) + F.col("begin") + F.col("count") + LENGTH - 1
    spans = found.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.sort_array(F.collect_set(span)).alias("found"))
    return _cut_out(texts, saved(spans, "passage-spans"), firsts)
