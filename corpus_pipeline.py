"""From raw documents to sampled token ids, in stages that are each written and read again.

``run(spark, folder)`` takes ``documents`` through all of :data:`STAGES`.  Every
stage is a function of the session, the documents so far and the folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.llm.ngram_join import keep_one_of_each_class
from farebox.llm.personal_data import redact_documents
from farebox.llm.piece_sampling import sample_pieces
from farebox.llm.quality_rules import keep_good_documents
from farebox.llm.queries import piece_model
from farebox.llm.source_mix import mixed_documents
from farebox.llm.text_batches import saved
from farebox.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and the isolation forest."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return keep_one_of_each_class(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data generalised to its kind."""
    return redact_documents(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled segmentations of every document into vocabulary pieces."""
    return sample_pieces(docs, piece_model())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", remove_personal_data),
    ("source mix", mix_to_targets),
    ("piece sampling", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's result over the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
