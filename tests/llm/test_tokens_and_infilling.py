"""Token counts against the tokenizer library, and infilling texts against a plain reading."""

import hashlib
import os
import re

import pytest
from tokenizers import Tokenizer

from farebox.llm import fill_in_middle, token_counts

# Made-up odd texts: markers, special tokens, lone controls, unbroken runs, repeated rows.
TEXTS = [
    None, "", "\n", "a\n\nb", "\n\n\n", "one line", "Don't we'll I'D\t 12³ é€\U0001f600  x  y\x1c\x85z ", "<|endoftext|> a<|endoftext|><|endoftext", "has <S> inside\nit",
    "x" * 20_000, " " * 3000 + "end", "ab\r\ncd\r", "line\n" * 5000, "lower\nUPPER\n" * 40 + "tail", "same", "same",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, 1, "s", "p") for k, t in enumerate(TEXTS)] + [(None, "a\nb", 1, "s", "p"), (14, "same", 1, "s", "p")]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, form string, output string")


def test_token_counts_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(docs, path, limit=100).collect()
    texts = {(r.doc_id, (r.text or "")) for r in docs.collect()}
    expected = sorted((-1 if k is None else k, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for k, t in texts)
    assert sorted({(-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_tokens) for r in rows}) == expected
    assert len(rows) == docs.count() and all(r.over_limit == (r.n_tokens > 100) for r in rows)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_counter_forgets_words_but_not_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "KEPT_WORDS", 3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        counter = token_counts.MergeCounter(file.read())
    text = " ".join(f"word{k} unbelievable{k % 7}" for k in range(200))
    assert counter.tokens(text) == len(Tokenizer.from_file(path).encode(text).ids) and len(counter) <= 3


def _plain_reading(doc_id, text, rate, spm_rate):
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    parts = ["".join(u) for u in (units[:a], units[a:b], units[b:])]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    marked = (f"<S>{parts[2]}<P>{parts[0]}<M>{parts[1]}", "spm") if h[3] % 100 < spm_rate else (f"<P>{parts[0]}<S>{parts[2]}<M>{parts[1]}", "psm")
    return len(units), marked[1], len(parts[0]), len(parts[1]), marked[0]


@pytest.mark.parametrize("rate, spm_rate", [(100, 50), (40, 100)])
def test_infilling_matches_a_plain_reading_and_restores(docs, rate, spm_rate):
    made = fill_in_middle.fill_in_middle(docs, rate=rate, spm_rate=spm_rate)
    rows = made.select("*", fill_in_middle.restored().alias("again")).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == docs.count()
    for r in rows:
        assert r.again == texts[r.doc_id]
        assert tuple(r)[1:6] == _plain_reading(r.doc_id, texts[r.doc_id], rate, spm_rate), r.doc_id
    assert len({r.form for r in rows}) >= 2 and fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_cuts_between_other_units(spark):
    docs = spark.createDataFrame([(k, "abcdef") for k in range(30)], "doc_id long, text string")
    rows = fill_in_middle.fill_in_middle(docs, unit="[^\n]{2}|[^\n]|\n").collect()
    assert {r.n for r in rows} == {3} and {r.prefix_chars % 2 for r in rows} == {r.middle_chars % 2 for r in rows} == {0}
