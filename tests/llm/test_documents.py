"""Operators on small made-up documents, against plain readings of what they compute."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece

from farebox.llm import hash_tree, license_scan, ngram_join, personal_data, piece_sampling, quality_classifier
from farebox.llm import quality_rules, repeated_passages, simhash, source_mix

WORDS = "river stone apple cloud green window table music paper light garden silver bridge candle forest market".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bin int, path string, root long"


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Copies, a near copy, shared passages, empty, null, very long and odd texts."""
    base = prose(1)
    near = base.replace(base.split()[30], "changed")
    return {
        0: base, 1: base, 2: near, 3: prose(2), 4: prose(3) + "\n" + prose(2)[40:200], 5: "", 6: None, 7: " \t\n", 8: "one two",
        9: "é€\U0001f600 " * 30, 10: prose(4, 5000), 11: "x" * 3000, 12: "same line here\n" * 12, 13: "MIT License and the gnu General  Public-License v3, mit license",
        14: "mail a.b@c.example.org or +1 (555) 555-1234, 10.0.0.255, 999.1.1.1, 4111 1111 1111 1111",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves; the sources are null and uneven."""
    rows = [(k, t, "en", None if k % 3 == 0 else f"s{k % 3}", len(t or ""), 1, "p", 2) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(k, k % 2, 0) for k in range(10)], "doc_id long, quality int, toxic int")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_every_operator_accepts_an_empty_table(spark, docs, labels):
    none = docs.limit(0)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    results = [
        quality_rules.judge_quality(none, labels), ngram_join.join_near_duplicates(none), repeated_passages.remove_repeated_passages(none),
        hash_tree.shard_documents(none), personal_data.find_personal_data(none), quality_classifier.score_quality(none, labels.limit(0)),
        source_mix.mix_sources(none), simhash.fingerprint_documents(none), piece_sampling.sample_pieces(none, model), license_scan.scan_licenses(none),
    ]
    assert [r.count() for r in results] == [0] * 10


def test_rule_statistics(docs, texts):
    found = by_id(quality_rules.rule_statistics(docs))
    for k, text in texts.items():
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} if len(words) < 1000 else set()
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)), k


def test_forest_isolates_outliers():
    rng = np.random.default_rng(0)
    good = rng.normal(0, 1, (500, 3))
    points = np.vstack([good, np.full((20, 3), 9.0)])
    scores = quality_rules.IsolationForest.grow(good).scores(points)
    limit = quality_rules.calibrated_limit(scores, np.arange(520) < 500)
    assert (scores[500:] >= limit).all() and (scores[:500] >= limit).mean() <= 0.002


def test_near_duplicates_match_brute_force(docs, texts):
    def grams(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {k: grams(t) for k, t in texts.items()}
    different = {frozenset(s) for s in sets.values()}
    for k, r in by_id(ngram_join.join_near_duplicates(docs)).items():
        links = [s for s in different if s and s != sets[k] and len(s & sets[k]) >= 0.8 * len(s | sets[k])]
        assert r.n_links == len(links) and r.n_copies == list(sets.values()).count(sets[k]), k
        assert r.class_id == min(j for j, s in sets.items() if s == sets[k] or frozenset(s) in links), k


def test_repeated_passages_match_brute_force(docs, texts):
    seen = {}
    for k, r in sorted(by_id(repeated_passages.remove_repeated_passages(docs)).items()):
        data = (texts[k] or "").encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        removed = {i + j for i, s in enumerate(strings) if s in seen for j in range(50)}
        seen |= dict.fromkeys(strings)
        kept = bytes(c for i, c in enumerate(data) if i not in removed)
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(data), len(removed), hashlib.sha256(kept).hexdigest()), k
        assert r.n_spans == sum(i - 1 not in removed for i in removed), k


def test_merged_transforms_group_equal_strings_of_all_shards():
    rng = np.random.default_rng(3)
    shared = rng.integers(97, 99, 200).astype(np.uint8)
    shards = [np.concatenate([rng.integers(97, 99, n).astype(np.uint8), shared]) for n in (300, 10, 77)]
    positions, interval = repeated_passages.merged_intervals(shards)
    whole = [np.concatenate([s, s]).tobytes() for s in shards]
    begins = np.cumsum([0] + [len(s) for s in shards])
    strings = []
    for p in positions:
        k = int(np.searchsorted(begins, p, side="right")) - 1
        strings.append(whole[k][p - begins[k] :][:50])
    assert strings == sorted(strings) and len(set(strings)) == interval[-1] + 1
    assert all((a == b) == (i == j) for a, b, i, j in zip(strings, strings[1:], interval, interval[1:]))


def test_shards_only_give_rows_to_a_new_one(spark):
    ids = spark.range(5000).selectExpr("id as doc_id", "'t' as text")
    rows = hash_tree.shard_documents(ids).collect()
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {24}
    for shard in range(24):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 120 < len(slots) < 300


def test_personal_data_by_form_and_revealing_names(spark, docs):
    r = by_id(personal_data.find_personal_data(docs))
    assert (r[14].n_email, r[14].n_ip, r[14].n_card, r[14].n_phone) == (1, 1, 1, 1)
    assert all(r[k].spans == "" for k in r if k != 14)
    # Made up for the test: a name that only ever stands next to one address.
    rows = [(k, f"{prose(k, 20)} quibblethwaite zz@example.org {prose(k + 500, 20)}" if k < 4 else prose(k, 40)) for k in range(200)]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    for k, text in rows:
        start = text.find("quibblethwaite")
        assert (f"term:{start}:{start + 14}" in found[k].spans) == (k < 4)
    assert personal_data.redact("to zz@example.org!", "email:3:17") == "to [email]!"


def test_copies_of_a_text_do_not_hide_a_revealing_name(spark):
    # Made up for the test: a name next to an address in two texts, one of which has many copies.
    named = [f"{prose(k, 20)} quibblethwaite zz@example.org {prose(k + 500, 20)}" for k in range(2)]
    rows = list(enumerate([*named, *[named[0]] * 300, *[prose(k, 40) for k in range(1000, 1200)], None, None]))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(personal_data.find_personal_data(frame))
    assert all(("term:" in found[k].spans) == ("quibblethwaite" in (text or "")) for k, text in rows)
    different = personal_data.different_texts(frame, frame.selectExpr("xxhash64(text) AS text_hash")).collect()
    assert sorted(r.text or "" for r in different) == sorted({text or "" for _, text in rows})


def test_classifier_learns_without_the_held_out_rows(spark):
    rows = [(k, prose(k, 30) if k % 2 else re.sub(" ", "%%% ", prose(k, 30)), k % 2) for k in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = by_id(quality_classifier.score_quality(frame.select("doc_id", "text"), frame.select("doc_id", "quality")))
    held = [r for r in scored.values() if r.held_out]
    assert 50 < len(held) < 150 and np.mean([r.predicted == r.doc_id % 2 for r in held]) > 0.95


def test_mix_reaches_targets(spark):
    rows = [(k, prose(k, 5 + k % 40), None if k % 10 == 0 else "big" if k % 3 else "small") for k in range(3000)]
    found = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert source_mix.mix_targets({"a": 10, "b": 70, None: 20}) == {"a": 30.0, "b": 2 / 3 * 70, None: 1 / 3 * 70}
    for target in {r.target for r in found}:
        taken = sum(r.taken for r in found if r.target == target)
        assert abs(taken - target) <= 45
    assert all(r.taken % r["size"] == 0 and r.taken <= 3 * r["size"] for r in found)


def test_fingerprints_and_radius_search(spark, docs, texts):
    found = by_id(simhash.fingerprint_documents(docs, chunks=4))
    ids = sorted(texts)
    for k, after in zip(ids, ids[1:] + ids[:1]):
        text, quarter = texts[k] or "", len(texts[k] or "") // 4
        edited = text[: len(text) - quarter] + (texts[after] or "")[:quarter]
        assert found[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest(), k
    assert found[0].fingerprint == found[1].fingerprint and found[0].near_next == 1.0
    values = np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 40).tolist()
    values += [v ^ (1 << b) ^ (1 << 2 * b) for b, v in enumerate(values[:30])] + [v ^ 0b1111 for v in values[:9]]
    values += [v ^ sum(1 << (b * step + 1) % 62 for b in range(step + 3)) for step in range(1, 9) for v in values[:12]]
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    distances = {(a, b): bin((a ^ b) & (2**64 - 1)).count("1") for a in values for b in values}
    for radius, blocks in ((simhash.RADIUS, 3), (3, 6), (4, 3), (0, 2)):
        found = simhash.within_radius(table, table, radius, blocks).collect()
        assert len(found) == len({(r.fingerprint, r.near) for r in found})
        assert {(r.fingerprint, r.near): r.distance for r in found} == {pair: d for pair, d in distances.items() if d <= radius}


def test_sampled_pieces_decode_and_differ(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = piece_sampling.PieceModel(file.read())
    rows = piece_sampling.decode_pieces(piece_sampling.sample_pieces(docs, path, k=3), path).collect()
    assert all(r.text == (texts[r.doc_id] or "") and 0 < r.inclusion <= 1 for r in rows)
    assert len({(r.doc_id, tuple(r.pieces)) for r in rows}) == len(rows) and {r.doc_id for r in rows} == set(texts)
    lattice = piece_sampling.PieceLattice(model, ["other"])
    first = [piece_sampling.sample_segmentations(lattice, 0, key, 2) for key in range(3000)]
    share = np.mean([len(s[0][0]) == 1 for s in first])
    best = max(score for s in first for _, score, *_ in s)
    assert abs(share - np.exp(best)) < 0.01


def test_pieces_decode_as_the_library_does(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    given = ["plain words", "two  blanks", "\u00e9\u20ac\U0001f600", ""]
    ids = [library.encode(text) for text in given]
    euro = [library.piece_to_id(f"<0x{b:02X}>") for b in "\u20ac".encode()]
    ids += [[library.bos_id(), *ids[0], None, 10**6, library.eos_id()], euro, euro[:1], None]
    table = spark.createDataFrame(list(enumerate(ids)), "n int, pieces array<int>")
    found = {r.n: r.text for r in piece_sampling.decode_pieces(table, path).collect()}
    assert [found[n] for n in range(8)] == [*(library.decode(i) for i in ids[:4]), "plain words", "\u20ac", "\ufffd", None]


def test_licenses(docs):
    r = by_id(license_scan.scan_licenses(docs))[13]
    assert (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) == (3, 0, 9, "gpl,mit", "gpl,gpl-3.0,mit")
    assert 200 <= len(license_scan.signature_rules()) and all(re.compile(x) for _, _, x, _ in license_scan.signature_rules())


def test_licenses_by_identifier_short_form_and_own_text(spark):
    bsd = (
        "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions are met:\n"
        " * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n * 2. Redistributions in"
        " binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials"
        " provided with the distribution.\n"
    )
    expected = {
        "// SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: ISC": "isc",
        "SPDX-License-Identifier: Zlib": "zlib",
        "SPDX-License-Identifier: MPL-2.0": "mpl-2.0",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1",
        "SPDX-License-Identifier: AGPL-3.0-only": "agpl-3.0",
        "SPDX-License-Identifier: (MIT OR Apache-2.0)": "apache-2.0,mit",
        "SPDX-License-Identifier: ((GPL-2.0 WITH Linux-syscall-note) OR BSD-3-Clause)": "bsd-3-clause,gpl-2.0",
        "SPDX-License-Identifier: MIT-0": "mit-0",
        "SPDX-License-Identifier: CC-BY-NC-SA-3.0": "cc-by-nc-sa-3.0",
        "It is licensed under the LGPL.": "lgpl",
        "Released under MIT": "mit",
        "under the BSD license": "bsd",
        "This file uses LGPL v2.1": "lgpl-2.1",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": "cc-by-sa-3.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software": "ofl-1.1",
        "Redistribution and use in source and binary forms are permitted": "bsd",
        bsd + "THIS SOFTWARE IS PROVIDED": "bsd-2-clause",
        bsd + " * 3. Neither the name of the holder nor the names of its contributors may be used to endorse or promote products": "bsd-3-clause",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "either version 2 under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of": "gpl,lgpl-2.1",
        "Published under MIT Press, with license plates, an isc and a curl.": "",
        "According to MIT, licenses are subject to Apache and covered by BSD.": "",
        "Komm mit nach Hause. The license office, the MIT Press and zlib are near.": "",
    }
    rows = list(enumerate(expected))
    found = by_id(license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {text: found[k].labels for k, text in rows} == expected
