"""Named queries over the tables of a folder: ``documents`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.fill_in_middle import fill_in_middle, restored
from farebox.llm.hash_tree import shard_documents
from farebox.llm.license_scan import scan_licenses
from farebox.llm.ngram_join import join_near_duplicates
from farebox.llm.personal_data import find_personal_data
from farebox.llm.piece_sampling import sample_pieces
from farebox.llm.quality_classifier import score_quality
from farebox.llm.quality_rules import judge_quality
from farebox.llm.repeated_passages import remove_repeated_passages
from farebox.llm.simhash import fingerprint_documents
from farebox.llm.source_mix import mix_sources
from farebox.llm.token_counts import count_tokens
from farebox.sources.tables import read_table


def piece_model() -> str:
    """The SentencePiece model in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return join_near_duplicates(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once passages of earlier documents are removed."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with 24 shards and with 25."""
    return shard_documents(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return find_personal_data(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A learned quality score of every document."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of sources takes."""
    return mix_sources(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of every document and of an edited copy."""
    return fingerprint_documents(read_table(spark, folder, "documents"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled SentencePiece segmentations of every document."""
    return sample_pieces(read_table(spark, folder, "documents"), piece_model())


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in every document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle, as digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))
