"""Stages that return documents: every row goes by its own text, also where ids are null or repeated."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farebox.llm import ngram_join, personal_data, quality_rules, source_mix
from farebox.sources.tables import read_table

SCHEMA = "doc_id long, text string, source string, n_chars long, _id long"
WORDS = "river stone apple cloud green window table music paper light garden silver bridge candle forest market".split()


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words))


def frame(spark, rows):
    return spark.createDataFrame([(k, t, "s", len(t or ""), 1) for k, t in rows], SCHEMA)


def kept(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_quality_rules_keep_clean_rows_without_an_id(spark):
    good, bad = prose(1), "too short"
    rows = [(1, good), (1, bad), (None, prose(2)), (None, bad), (None, None), (3, good)]
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert kept(quality_rules.keep_good_documents(frame(spark, rows), labels)) == Counter([(1, good), (None, prose(2)), (3, good)])


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    base = prose(1)
    near, other, third = base + " more", prose(2), prose(3)
    rows = [(1, base), (1, near), (1, other), (None, third), (None, third), (None, other), (7, prose(4)), (None, prose(4)), (None, prose(5) + " x"), (None, prose(5))]
    found = kept(ngram_join.keep_one_of_each_class(frame(spark, rows)))
    assert sum(found.values()) == 5 and {(1, other), (None, third), (7, prose(4))} < set(found)


def test_personal_data_goes_from_rows_without_an_id(spark):
    # Made-up addresses.
    rows = [(None, "write to a@b.example now"), (5, "call +1 555 555 1234 now"), (5, "nothing here at all"), (5, "or ring c@d.example now"), (None, None)]
    found = kept(personal_data.redact_documents(frame(spark, rows)))
    assert found == Counter([(None, "write to [email] now"), (5, "call [phone] now"), (5, "nothing here at all"), (5, "or ring [email] now"), (None, None)])
    assert all(r.n_chars == len(r.text) for r in personal_data.redact_documents(frame(spark, rows)).collect() if r.text)


@pytest.mark.parametrize("name", ["quibblethwaite", "Иванченко", "Émileborne", "Quibblethwaite’s"])
def test_names_are_found_everywhere_in_a_text_with_the_value(spark, name):
    # Made up: a name that only ever stands next to one address, once more far from it, in two texts.
    rows = [(k, f"{name} {prose(k, 40)} so {name}, zz@example.org {prose(k + 500, 20)}" if k < 2 else prose(k, 40)) for k in range(200)]
    bare = name.removesuffix("’s")
    for r in personal_data.find_personal_data(frame(spark, rows)).collect():
        text = dict(rows)[r.doc_id]
        places = [k for k in range(len(text)) if text.startswith(bare, k)]
        assert [f"term:{k}:{k + len(bare)}" in r.spans for k in places] == [True] * (2 * (r.doc_id < 2))


def test_a_name_next_to_a_value_seen_once(spark):
    rows = [(k, f"{prose(k, 20)} ask Quibblethwaite at zz@example.org {prose(k + 500, 20)}" if k == 0 else prose(k, 40)) for k in range(300)]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(frame(spark, rows)).collect()}
    assert found[0].count("term:") == 1 and not any(found[k] for k in found if k)


def test_mix_takes_rows_without_an_id(spark):
    found = source_mix.mixed_documents(frame(spark, [(None, "a b"), (None, "a b"), (4, " \n"), (5, None)]))
    assert kept(found) == Counter([(None, "a b"), (None, "a b")]) and found.columns == ["doc_id", "text", "source", "n_chars", "_id"]


def test_forest_catches_bad_documents_that_the_limits_pass(spark, data_dir):
    """The limit is set on half of the labelled rows and measured on the other half."""
    tables = os.path.join(data_dir, "sf0.1")
    labels = read_table(spark, tables, "labels")
    known = labels.where("doc_id % 2 = 0").select("doc_id", "quality")
    judged = quality_rules.judge_quality(read_table(spark, tables, "documents"), known).where("not base_failed")
    other = judged.join(labels.where("doc_id % 2 = 1"), "doc_id").groupBy("quality").agg({"kept": "count"}).collect()
    passed = judged.where("kept").join(labels.where("doc_id % 2 = 1"), "doc_id").groupBy("quality").agg({"kept": "count"}).collect()
    total, left = ({r.quality: r[1] for r in rows} for rows in (other, passed))
    assert left.get(0, 0) <= 0.15 * total[0] and left[1] >= 0.99 * total[1]


def test_no_labelled_row_is_left_out(spark):
    """The only bad row among 20,001 labelled ones comes last in the order of hashed ids."""
    ids = spark.range(20_001).withColumnRenamed("id", "doc_id")
    last = ids.orderBy(F.xxhash64("doc_id").desc()).first()[0]
    # Made-up texts: 24 random words, and for the bad row marks only.
    words = F.expr("concat_ws(' ', transform(sequence(1, 24), k -> if(doc_id = %d, concat('#$%%', k), hex(abs(hash(doc_id, k))))))" % last)
    labels = ids.withColumn("quality", F.when(F.col("doc_id") == last, 0).otherwise(1))
    judged = quality_rules.judge_quality(ids.withColumn("text", words), labels)
    rejected = [r.doc_id for r in judged.where("not kept and not base_failed").collect()]
    assert last in rejected and len(rejected) <= 101
