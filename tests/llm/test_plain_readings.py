"""Operators on made-up texts against plain Python readings of what they return."""

import hashlib
import random
import re
import zlib

import pytest

from farebox.llm import hash_tree, license_scan, personal_data, source_mix

# Made-up pieces of text; the addresses and numbers belong to nobody.
PIECES = [
    "a.b@c.example.org", "x@y", "10.0.0.255", "1.2.3.4.5.6.7.8", "300.1.1.1", "0" * 5000 + ".1.1.1", "007.08.9.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 555-1234",
    "+49", "99999999999999999999999", "MIT License", "the Apache  License,", "gnu general public-license", "general public", "license mit license", "é€\U0001f600", "\n\t", "word", "@", "+", "a@b.c@d.e", "٣.٣.٣.٣",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return {k: "".join(rng.choice(PIECES) + rng.choice([" ", "", "\n", ". "]) for _ in range(rng.randrange(0, 14))) for k in range(400)} | {400: None, 401: ""}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 9 == 0 else f"s{min(k % 7, 3)}") for k, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def _luhn(digits):
    total = 0
    for place, d in enumerate(reversed(digits)):
        d = int(d) * (1 + place % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _spans(text):
    digits = lambda m: re.sub(r"[^0-9]", "", m.group())
    for kind, (pattern, fits) in enumerate([
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(len(p.lstrip("0")) < 4 and int(p[-4:]) <= 255 for p in m.group().split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]):
        yield from ((m.start(), kind, m.end()) for m in re.finditer(pattern, text) if fits(m))


def test_personal_data_by_form(docs, texts):
    for r in personal_data.find_personal_data(docs).collect():
        found = sorted(_spans(texts[r.doc_id] or ""))
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == kind for _, k, _ in found) for kind in range(4)), texts[r.doc_id]
        joined = ",".join(f"{('email', 'ip', 'card', 'phone')[k]}:{s}:{e}" for s, k, e in found)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest() and [s for s in r.spans.split(",") if not s.startswith("term")] == joined.split(",")


def test_base_license_phrases(docs, texts):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for r in license_scan.scan_licenses(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").translate(lower))
        found = [(i, label) for i in range(len(words)) for phrase, label in phrases.items() if tuple(words[i : i + len(phrase)]) == phrase]
        starts = [i for i, _ in found] or [None]
        labels = {label for _, label in found}
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (len(words), len(found), starts[0], starts[-1], ",".join(sorted(labels)))
        assert labels <= set(r.labels.split(","))


def test_shards_sizes_and_slots(docs, texts):
    rows = hash_tree.shard_documents(docs).collect()
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 8, zlib.crc32(data))
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 0 <= shard < 24


def test_mix_sizes_and_targets(docs, texts):
    rows = source_mix.mix_sources(docs).collect()
    size = {k: len(re.findall("[^\x20\x09-\x0D]+", t or "")) for k, t in texts.items()}
    source = {r.doc_id: r.source for r in docs.collect()}
    for r in rows:
        own = [k for k in size if source[k] == source[r.doc_id]]
        assert (r["size"], r.source_size) == (size[r.doc_id], sum(size[k] for k in own))
        assert abs(sum(t.taken for t in rows if t.doc_id in own) - r.target) <= max(size.values()) and r.taken <= 3 * r["size"]
    assert abs(sum({source[r.doc_id]: r.target for r in rows}.values()) - sum(size.values())) < 1e-6
    taken = {r.doc_id: r.taken // r["size"] for r in rows if r.taken}
    copies = [r.doc_id for r in source_mix.mixed_documents(docs).collect()]
    assert {k: copies.count(k) for k in set(copies)} == taken
