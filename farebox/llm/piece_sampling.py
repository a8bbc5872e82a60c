"""Sampled SentencePiece segmentations without repeats, by Gumbel top-k search.

All ways to cut a text into vocabulary pieces form a lattice.  Giving each its
log-probability plus Gumbel noise and taking the k largest draws k different
segmentations without replacement.  The search never lists them: the noise of a
lattice node is the largest below it, so the best open node is always expanded
next (A* with an exact bound) and each arrival at the end of the text is the next
sample.  The noise is hashed from the row's key, so runs agree.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.text_batches import mix, slices

BLANK = "▁"
SLICE_BYTES = 1 << 18
_SPACE = 0x20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 19


class PieceModel:
    """Pieces of a SentencePiece model with log-probabilities, and a table of all their beginnings.

    The model holds merge ranks; Zipf's law turns them into probabilities, which
    ``temperature`` flattens.
    """

    def __init__(self, model: bytes, temperature: float = 1.0):
        sp = spm.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        byte_values = {i: int(sp.id_to_piece(i)[3:-1], 16) for i in range(size) if sp.is_byte(i)}
        self.byte_ids = np.zeros(256, np.int64)
        self.byte_ids[list(byte_values.values())] = list(byte_values)
        other = [i for i in range(size) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        texts = {i: sp.id_to_piece(i).replace(BLANK, " ") for i in other}
        ranks = np.log(np.arange(size) + 10.0) / temperature
        self.scores = -ranks - np.log(np.exp(-ranks).sum())
        self.byte_score = float(np.mean([self.scores[i] for i in byte_values]))

        known: dict[int, int] = {}
        for i, text in texts.items():
            value = np.zeros(1, np.uint64)
            for n, c in enumerate(text, 1):
                value = self.extend(value, np.array([ord(c)], np.uint64))
                if n == len(text):
                    known[int(value[0])] = i
                else:
                    known.setdefault(int(value[0]), -1)
        keys = np.array(sorted(known), np.uint64)
        self.keys, self.codes = np.append(keys, np.uint64(0)), np.array([known[k] for k in keys.tolist()] + [-1])
        # Keys are sorted, so those of one slot stand together from the slot's first.
        self.slots = np.searchsorted(keys >> np.uint64(64 - _SLOT_BITS), np.arange(1 << _SLOT_BITS)).astype(np.int32)

    @staticmethod
    def extend(value: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Hashes of strings with one more character."""
        value = (value + chars + np.uint64(1)) * _STEP
        return value ^ (value >> np.uint64(29))

    def find(self, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether a piece begins with the hashed string, and the id of the piece that equals it or -1."""
        slot = value >> np.uint64(64 - _SLOT_BITS)
        at = self.slots[slot.astype(np.int64)]
        todo = np.flatnonzero(self.keys[at] < value)
        while len(todo):
            todo = todo[at[todo] < len(self.keys) - 1]
            at[todo] += 1
            todo = todo[(self.keys[at[todo]] < value[todo]) & (at[todo] < len(self.keys) - 1)]
        found = self.keys[at] == value
        return found, np.where(found, self.codes[at], -1)

    def ids(self, codes: np.ndarray) -> np.ndarray:
        """Piece ids; characters outside the vocabulary become their bytes."""
        outside = codes < 0
        if not outside.any():
            return codes
        points = -1 - codes[outside]
        data = points.astype("<u4").tobytes().decode("utf-32-le").encode()
        count = np.ones(len(codes), np.int64)
        count[outside] += (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        ids = np.repeat(codes, count)
        ids[np.repeat(outside, count)] = self.byte_ids[np.frombuffer(data, np.uint8)]
        return ids


class PieceLattice:
    """Piece choices at every position of some texts, with their probabilities.

    No piece goes on from a word into the blanks after it, so a text's lattice is a
    chain of those of its chunks (blanks and a word), and equal chunks share one.
    ``chains[i]`` holds the first nodes of text i's chunks.  A blank goes in front of
    every text, as the model was trained.

    Edges are ordered by node.  ``sums`` are node numbers plus running probabilities,
    so that a draw is found by comparing; ``targets`` are -1 at a chunk's end.
    """

    def __init__(self, model: PieceModel, texts: list[str]):
        chars = np.frombuffer("".join(" " + t for t in texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        begins = np.cumsum([0] + [1 + len(t) for t in texts])
        blank = chars == _SPACE
        new = blank & ~np.append(False, blank[:-1])
        new[begins[:-1]] = True
        starts = np.flatnonzero(new)
        lengths = np.diff(np.append(starts, len(chars)))
        # Equal chunks have equal sums of position-wise hashes.
        place = np.arange(len(chars)) - np.repeat(starts, lengths)
        total = np.add.reduceat(mix(chars + (place.astype(np.uint64) << np.uint64(24))), starts)
        _, first, same = np.unique(total, return_index=True, return_inverse=True)
        starts, lengths = starts[first], lengths[first]

        # Characters of the different chunks, and how far each is from its chunk's end.
        offsets = np.cumsum(lengths) - lengths
        inner = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
        chars, left = chars[np.repeat(starts, lengths) + inner], np.repeat(lengths, lengths) - inner
        # Nodes are numbered from the chunks' ends, so the rest of a word is known before its beginning.
        order = np.argsort(left.astype(np.uint16) if lengths.max() < 1 << 16 else left, kind="stable")
        node = np.empty(len(chars), np.int64)
        node[order] = np.arange(len(chars))
        self.chains = np.split(node[offsets][same], np.searchsorted(np.flatnonzero(new), begins[1:-1]))

        found, at, value, size = [], np.arange(len(chars)), np.zeros(len(chars), np.uint64), 0
        while len(at):
            value = model.extend(value, chars[at + size])
            size += 1
            begun, code = model.find(value)
            if size == 1:
                own = np.where(code >= 0, code, -1 - chars.astype(np.int64))
                found.append((at, own, 1))
            else:
                whole = code >= 0
                found.append((at[whole], code[whole], size))
            more = begun & (left[at] > size)
            at, value = at[more], value[more]

        count = sum(np.bincount(a, minlength=len(chars)) for a, _, _ in found)[order]
        self.first = np.concatenate([[0], np.cumsum(count)])
        # A node's longest piece comes first: it is the likeliest by far, which keeps searches short.
        free = self.first[1:][node]
        edges = int(self.first[-1])
        self.codes, self.targets, source = np.empty(edges, np.int64), np.empty(edges, np.int64), np.repeat(np.arange(len(chars)), count)
        for at, code, size in found:
            free[at] -= 1
            edge = free[at]
            self.codes[edge] = code
            self.targets[edge] = np.where(left[at] > size, node[np.minimum(at + size, len(chars) - 1)], -1)
        width = 1 + (self.codes < -128) + (self.codes < -2048) + (self.codes < -65536)
        scores = np.where(self.codes >= 0, model.scores[self.codes], width * model.byte_score)

        # rest[n]: log of the summed probability of all ways from node n to its chunk's end; rest[-1] is the end.
        rest = np.zeros(len(chars) + 1)
        levels = np.searchsorted(left[order], np.arange(1, lengths.max() + 2))
        for low, high in zip(levels, levels[1:]):
            a, b = self.first[low], self.first[high]
            ways = scores[a:b] + rest[self.targets[a:b]]
            base = ways[self.first[low + 1 : high + 1] - 1 - a]  # the single character, which every node has
            total = np.add.reduceat(np.exp(ways - np.repeat(base, count[low:high])), self.first[low:high] - a)
            rest[low:high] = base + np.log(total)
        self.logs = scores + rest[self.targets] - rest[source]
        self.shares = np.exp(self.logs)
        running = np.cumsum(self.shares)
        self.sums = source + np.minimum(running - np.append(0, running)[self.first[:-1]][source], 1)
        self.sums[self.first[1:] - 1] = np.arange(1, len(chars) + 1)


def _descend(lattice: PieceLattice, chunks: np.ndarray, node: int, noise: np.random.Generator) -> np.ndarray:
    """Edges drawn from ``node`` (-1: none) to its chunk's end and through ``chunks``, in text order."""
    sums, first, targets = lattice.sums, lattice.first, lattice.targets
    at = np.append(node, chunks) if node >= 0 else chunks
    where, edges, order = np.arange(len(at)), [], []
    while len(at):
        draw, drawn = at + noise.random(len(at)), first[at]
        todo = np.flatnonzero(sums[drawn] <= draw)
        while len(todo):
            drawn[todo] += 1
            todo = todo[sums[drawn[todo]] <= draw[todo]]
        edges.append(drawn)
        order.append(where)
        at = targets[drawn]
        open_ = at >= 0
        at, where = at[open_], where[open_]
    if not edges:
        return np.zeros(0, np.int64)
    place = np.concatenate(order)
    # Small numbers are sorted by counting.
    return np.concatenate(edges)[np.argsort(place.astype(np.uint16) if len(chunks) < (1 << 16) - 1 else place, kind="stable")]


def sample_segmentations(lattice: PieceLattice, number: int, key: int, k: int) -> list[tuple[np.ndarray, float, float, float]]:
    """Up to ``k`` different segmentations of text ``number`` of the lattice: piece codes, log-probability, perturbed log-probability, inclusion probability.

    The first comes from the model's own distribution.  Inclusion is the chance that a
    sample of this size has the segmentation, given the noise of the best one left out.
    """
    chunks, noise = lattice.chains[number], np.random.Generator(np.random.SFC64(key & (2**64 - 1)))
    first, targets, shares, codes = lattice.first, lattice.targets, lattice.shares, lattice.codes
    # Open nodes: minus their noise, tie-break, path so far, position, edges already taken there.
    found, queue, made = [], [], 0

    def finish(path: np.ndarray, begin: int, value: float) -> None:
        """Record a path drawn from position ``begin`` on, and open the best of what it left aside at every position."""
        nonlocal made
        upto = np.append(0.0, np.cumsum(lattice.logs[path]))
        found.append((path, float(upto[-1]), value))
        left = 1 - shares[path[begin:]]
        open_ = np.flatnonzero(left > 1e-12)
        # Arrival times of exponential clocks: the least one has the largest Gumbel noise.
        clock = np.log(noise.standard_exponential(len(open_)) / left[open_]) - upto[begin:-1][open_]
        best = np.argpartition(clock, k)[: k + 1] if len(clock) > k + 1 else np.arange(len(clock))
        for position, time in zip((begin + open_[best]).tolist(), clock[best].tolist()):
            made += 1
            heapq.heappush(queue, (float(np.logaddexp(-value, time)), made, path, position, (int(path[position]),)))

    finish(_descend(lattice, chunks, -1, noise), 0, float(noise.gumbel()))
    while queue and len(found) < k:
        value, _, path, position, taken = heapq.heappop(queue)
        value = -value
        node = int(np.searchsorted(first, path[position], side="right")) - 1
        others = np.array([e for e in range(first[node], first[node + 1]) if e not in taken])
        weights = np.cumsum(shares[others])
        edge = int(others[min(np.searchsorted(weights, noise.random() * weights[-1]), len(others) - 1)])
        left = weights[-1] - shares[edge]
        if len(others) > 1 and left > 1e-12:
            time = math.log(noise.standard_exponential() / left) - lattice.logs[path[:position]].sum()
            made += 1
            heapq.heappush(queue, (float(np.logaddexp(-value, time)), made, path, position, (*taken, edge)))
        passed = int((targets[path[: position]] < 0).sum()) + 1
        rest = _descend(lattice, chunks[passed:], int(targets[edge]), noise)
        finish(np.concatenate([path[:position], [edge], rest]), position + 1, value)
    limit = -queue[0][0] if queue else -math.inf
    return [(codes[path], score, value, float(-np.expm1(-np.exp(min(score - limit, 700.0))))) for path, score, value in found]


def sample_pieces(docs: DataFrame, model_path: str, k: int = 2, temperature: float = 1.0) -> DataFrame:
    """``k`` different sampled segmentations of every text, fewer if it has fewer.

    ``model_path`` is a SentencePiece model file that the driver can read; it is sent to the executors.

    Columns: ``doc_id``, ``sample`` (1 to k), ``pieces`` (ids), ``n_pieces``, ``log_prob``,
    ``perturbed`` and ``inclusion``.  :func:`decode_pieces` gives the text back exactly.  A null
    text counts as empty and has one segmentation, the leading blank.  Rows with equal ids and
    texts get equal samples.
    """
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc_id", "sample", "pieces", "n_pieces", "log_prob", "perturbed", "inclusion"]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(shared.value, temperature)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids, rows = part.column("doc_id"), []
                lattice = PieceLattice(model, [text or "" for text in part.column("text").to_pylist()])
                for i, key in enumerate(ids.to_pylist()):
                    for n, (codes, *scores) in enumerate(sample_segmentations(lattice, i, -1 if key is None else key, k), 1):
                        rows.append((i, n, model.ids(codes).astype(np.int32), *scores))
                lengths = np.array([len(r[2]) for r in rows])
                offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
                pieces = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([r[2] for r in rows])))
                scores = [pa.array([float(r[c]) for r in rows]) for c in (3, 4, 5)]
                columns = [ids.take(pa.array([r[0] for r in rows])), pa.array([r[1] for r in rows], pa.int32()), pieces, pa.array(lengths, pa.int32()), *scores]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, sample int, pieces array<int>, n_pieces int, log_prob double, perturbed double, inclusion double"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sample, schema)


def piece_bytes(model: bytes) -> dict[int, bytes]:
    """The bytes that every piece id stands for; control, unknown and unused ids stand for none and are left out."""
    sp, found = spm.SentencePieceProcessor(model_proto=model), {}
    for i in range(sp.get_piece_size()):
        piece = sp.id_to_piece(i)
        if sp.is_byte(i):
            found[i] = bytes([int(piece[3:-1], 16)])
        elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
            found[i] = piece.replace(BLANK, " ").encode()
    return found


def decode_pieces(encoded: DataFrame, model_path: str, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """``encoded`` with the text that each list of piece ids in column ``pieces`` stands for, in column ``text``.

    The blank that the model puts in front of a text is taken off.  Ids that stand for no
    text (null, control, unknown, or not in the model) are passed over, bytes that are not
    UTF-8 become U+FFFD, an empty list gives an empty text and a null list a null.  A column
    that is already named ``text`` is replaced.
    """
    with open(model_path, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(piece_bytes(file.read()))

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        known = shared.value
        joined = (None if ids.values is None else b"".join(known.get(i, b"") for i in ids.values.to_pylist()) for ids in lists)
        return pa.array([data if data is None else data.decode(errors="replace").removeprefix(" ") for data in joined], pa.string())

    return encoded.withColumn(text, decode(pieces))
