"""Personal data in texts, and the terms nearby that would still give it away.

Mail addresses, IP addresses, card numbers and phone numbers are found by their
form.  Each value found is a protected entity.  Removing it is not enough when a
term next to it, such as a name, occurs hardly anywhere else: pointwise mutual
information over the whole corpus measures how much of the entity a term
reveals, as a share of the entity's own information.  Terms over the disclosure
threshold are removed along with the value, wherever they stand in its texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.text_batches import Texts, join_by_text, own_prefix, saved, slices

KINDS = ("email", "ip", "card", "phone", "term")
CONTEXT_WORDS = 6
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number's first digit has no digit before it: a match never begins inside a run of digits.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Letters are ASCII ones and everything from U+00C0 on but the two blocks of punctuation, so that they can be told by their bytes.
_WORD = re.compile("[A-Za-z\u00c0-\u1fff\u2080-\u2fff\u3040-\U0010ffff]{3,}")
_SENTENCE_ENDS = ".!?:\n"
_SIGNS = np.isin(np.arange(256), np.frombuffer(b"@0123456789", np.uint8))
Span = tuple[int, int, int]  # start, kind, end


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Looks around every @, so that a long run of letters is read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def personal_spans(text: str) -> list[Span]:
    """Spans of the four kinds, leftmost and not overlapping within a kind, in order of start and kind."""
    spans = [(s, 0, e) for s, e in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m.group().split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m.group()) if m.end() - m.start() < 64 else ""
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m.group())) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def _term(word: str) -> str:
    """A word with A to Z made small, as it is counted over the corpus."""
    return word.encode().lower().decode()


def _is_name(text: str, start: int) -> bool:
    """Whether a word is capitalised within a sentence."""
    before = text[max(0, start - 40) : start].rstrip(" \t\"'(")
    return text[start].isupper() and bool(before) and before[-1] not in _SENTENCE_ENDS


def _nearby(text: str, spans: list[Span]) -> tuple[list[dict], list[dict]]:
    """The words around every entity, outside all spans, and every place where they stand in the text."""
    found, covered = [], [(s, e) for s, _, e in spans]
    for start, kind, end in spans:
        value = f"{KINDS[kind]} {text[start:end].lower()}"
        low, high = max(0, start - 40 * CONTEXT_WORDS), end + 40 * CONTEXT_WORDS
        before = [m for m in _WORD.finditer(text, low, start)][-CONTEXT_WORDS:]
        after = [m for m in _WORD.finditer(text, end, high)][:CONTEXT_WORDS]
        context = hash_of(" ".join(_term(m.group()) for m in before + after))
        found += [{"entity": value, "context": context, "term": _term(m.group()), "name": _is_name(text, m.start())} for m in before + after]
    terms = {f["term"] for f in found}
    places, at = [], 0
    for m in _WORD.finditer(text) if terms else ():
        while at < len(covered) and covered[at][1] <= m.start():
            at += 1
        inside = any(s < m.end() and m.start() < e for s, e in covered[at : at + 4])
        if not inside and _term(m.group()) in terms:
            places.append({"term": _term(m.group()), "start": m.start(), "end": m.end()})
    outside = {p["term"] for p in places}
    return [f for f in found if f["term"] in outside], places


def hash_of(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


_NEARBY = "array<struct<entity: string, context: long, term: string, name: boolean>>"
_PLACES = "array<struct<term: string, start: long, end: long>>"
_FOUND = f"doc_id long, text_hash long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, base string, nearby {_NEARBY}, places {_PLACES}"


def find_by_form(docs: DataFrame) -> DataFrame:
    """Counts, spans and neighbouring words of the values found by their form, one row for every row of ``docs``."""
    nearby_type = pa.list_(pa.struct([("entity", pa.string()), ("context", pa.int64()), ("term", pa.string()), ("name", pa.bool_())]))
    places_type = pa.list_(pa.struct([("term", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                column = part.column("text")
                texts = Texts(column)
                signs = texts.per_row(_SIGNS[texts.data])
                spans, nearby, places = [], [], []
                for k in range(part.num_rows):
                    text = column[k].as_py() if signs[k] else ""
                    spans.append(personal_spans(text))
                    around, where = _nearby(text, spans[-1]) if spans[-1] else ([], [])
                    nearby.append(around)
                    places.append(where)
                base = [_joined(s) for s in spans]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("text_hash"),
                        *[pa.array([sum(s[1] == kind for s in own) for own in spans], pa.int64()) for kind in range(4)],
                        pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base]),
                        pa.array(base),
                        pa.array(nearby, nearby_type),
                        pa.array(places, places_type),
                    ],
                    ["doc_id", "text_hash", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "base", "nearby", "places"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(find, _FOUND)


def different_texts(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """Every different ``text`` of ``docs`` once; ``hashes`` has the ``text_hash`` of every row.

    Only texts that may have copies are shuffled.  A bitmap of fixed size, marked with
    the hashes that occur more than once, tells them from the others.
    """
    place = F.pmod("text_hash", F.lit(1 << 25))
    repeated = hashes.groupBy("text_hash").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select(place.alias("place"))
    bitmap = repeated.groupBy(F.shiftright("place", 15).alias("part")).agg(F.bitmap_construct_agg(F.col("place").bitwiseAND(32767)).alias("bits"))
    texts = docs.select("text", F.xxhash64("text").alias("text_hash")).withColumn("place", place)
    marked = texts.join(F.broadcast(bitmap), F.shiftright("place", 15) == F.col("part"), "left")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(F.col("place").bitwiseAND(32767), 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    copied = F.coalesce(F.call_function("getbit", byte, F.col("place").bitwiseAND(7).cast("int")) == 1, F.lit(False))
    once = marked.where(~copied).select("text")
    return once.unionByName(marked.where(copied).groupBy("text_hash").agg(F.first("text").alias("text")).select("text"))


def document_counts(docs: DataFrame) -> DataFrame:
    """``term_hash`` and ``docs``: in how many texts every word occurs.

    Tasks add up their own counts before the shuffle, and pass them on whenever
    they hold ``most`` words.
    """
    most = 1_000_000
    letters = np.zeros(256, bool)
    letters[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

    def in_word(data: np.ndarray) -> np.ndarray:
        """Bytes of letters, without the punctuation between U+0080 and U+00BF, U+2000 and U+207F, U+3000 and U+303F."""
        found, after = letters[data], np.append(data[1:], np.uint8(0))
        for first, seconds, size in ((0xC2, range(0x80, 0xC0), 2), (0xE2, (0x80, 0x81), 3), (0xE3, (0x80,), 3)):
            at = np.flatnonzero(data == first)
            at = at[np.isin(after[at], list(seconds))]
            for k in range(size):
                found[at + k] = False
        return found

    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32

    def batch_of(terms: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts.astype(np.int64))], ["term_hash", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts(part.column("text"))
                texts.data = lower[texts.data]
                starts, ends = texts.runs(in_word(texts.data))
                long = ends - starts >= 3
                starts, ends = starts[long], ends[long]
                words, rows = texts.hashes(starts, ends), texts.rows_of(starts)
                order = np.lexsort((rows, words))
                words, rows = words[order], rows[order]
                once = np.append(True, (words[1:] != words[:-1]) | (rows[1:] != rows[:-1]))[: len(words)]
                terms, place = np.unique(np.concatenate([terms, words[once]]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, np.ones(once.sum(), np.int64)]), len(terms)).astype(np.int64)
                if len(terms) > most:
                    yield batch_of(terms, counts)
                    terms, counts = terms[:0], counts[:0]
        yield batch_of(terms, counts)

    return docs.select("text").mapInArrow(count, "term_hash long, docs long").groupBy("term_hash").agg(F.sum("docs").alias("docs"))


def _term_hashes(terms: DataFrame) -> DataFrame:
    """``terms`` (one column ``term``) with the hash that :func:`document_counts` uses."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = Texts(batch.column("term"))
            hashes = texts.hashes(texts.offsets[:-1], texts.offsets[1:])
            yield pa.RecordBatch.from_arrays([batch.column("term"), pa.array(hashes.view(np.int64))], ["term", "term_hash"])

    return terms.mapInArrow(add, "term string, term_hash long")


def revealing_terms(nearby: DataFrame, counts: DataFrame, n_texts: int, threshold: float = 0.8, min_contexts: int = 2) -> DataFrame:
    """``entity`` and ``term`` of every pair that discloses at least ``threshold`` of the entity.

    ``nearby`` has one row for every word next to an entity.  Disclosure is
    ln(N * both / (term * entity)) / ln(N / entity), with the numbers of different texts
    that hold both, the term and the entity: copies of a text change none of them.  A
    pair also needs ``min_contexts`` different contexts, or a word that is written as a name.
    """
    seen = nearby.groupBy("entity", "term", "text_hash", "context").agg(F.max("name").alias("name"))
    pairs = seen.groupBy("entity", "term").agg(F.count_distinct("text_hash").alias("both"), F.count_distinct("context").alias("contexts"), F.max("name").alias("name"))
    pairs = pairs.where((F.col("contexts") >= min_contexts) | F.col("name"))
    entities = nearby.select("entity", "text_hash").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    terms = _term_hashes(pairs.select("term").distinct()).join(counts, "term_hash").select("term", F.col("docs").alias("n_term"))
    n = F.lit(float(max(n_texts, 1)))
    information = F.log(n / F.col("n_entity"))
    mutual = F.log(n * F.col("both") / (F.greatest("n_term", "both") * F.col("n_entity")))
    return pairs.join(entities, "entity").join(terms, "term").where((information > 0) & (mutual >= threshold * information)).select("entity", "term")


def find_personal_data(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Personal data of every row of ``docs``.

    Columns: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256``
    (of the spans found by form), ``spans``: all spans as ``kind:start:end`` in code
    points, by start and kind, comma-joined, and ``text_hash``.  The kind ``term`` marks
    words that disclose an entity they stand next to, everywhere in a text that holds
    both.  Null and empty texts have none; repeated rows get equal results.
    """
    found = saved(find_by_form(docs).withColumn("row", F.monotonically_increasing_id()), "personal-data")
    nearby = found.where(F.size("nearby") > 0).select("row", "text_hash", F.inline("nearby"))
    hashes = found.select("text_hash")
    terms = revealing_terms(nearby, document_counts(different_texts(docs, hashes)), hashes.distinct().count(), threshold)
    revealed = nearby.join(terms, ["entity", "term"]).select("row", "term").distinct()
    places = found.where(F.size("nearby") > 0).select("row", F.inline("places"))
    extra = places.join(revealed, ["row", "term"]).groupBy(F.col("row").alias("_row")).agg(F.collect_set(F.struct("start", "end")).alias("_terms"))
    order = F.array(*[F.lit(k) for k in KINDS])
    base = F.transform(F.filter(F.split("base", ","), lambda s: s != ""), lambda s: F.struct(
        F.split(s, ":")[1].cast("long").alias("start"), (F.array_position(order, F.split(s, ":")[0]) - 1).cast("int").alias("kind"), F.split(s, ":")[2].cast("long").alias("end")))
    added = F.transform(F.coalesce("_terms", F.array().cast("array<struct<start: long, end: long>>")), lambda t: F.struct(t["start"].alias("start"), F.lit(4).alias("kind"), t["end"].alias("end")))
    spans = F.transform(F.array_sort(F.concat(base, added)), lambda s: F.concat_ws(":", F.get(order, s["kind"]), s["start"].cast("string"), s["end"].cast("string")))
    return found.join(extra, F.col("row") == F.col("_row"), "left").select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", F.when(F.col("_terms").isNull(), F.col("base")).otherwise(F.array_join(spans, ",")).alias("spans"), "text_hash"
    )


def redact(text: str | None, spans: str | None) -> str | None:
    """``text`` with every span generalised to its kind in brackets; overlapping spans become one."""
    if not text or not spans:
        return text
    done, parts = 0, []
    for kind, start, end in (s.split(":") for s in spans.split(",")):
        if int(start) >= done:
            parts += [text[done : int(start)], f"[{kind}]"]
        done = max(done, int(end))
    return "".join([*parts, text[done:]])


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` generalised, and ``n_chars``, where there is one, set anew.

    Every row gets the spans of its own text, also where ids are null or repeated.
    """
    found = find_personal_data(docs).where("spans != ''").groupBy("doc_id", "text_hash").agg(F.first("spans").alias("spans"))
    name = f"{own_prefix(docs)}found"

    @F.arrow_udf("string")
    def cleaned(text: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([redact(t, s) for t, s in zip(text.to_pylist(), spans.to_pylist())], pa.string())

    spans = F.col(name)["spans"]
    result = join_by_text(docs, found, "left", name).withColumn("text", F.when(spans.isNull(), F.col("text")).otherwise(cleaned("text", spans)))
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result.select(docs.columns)
