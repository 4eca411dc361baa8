"""Corpus preprocessing pipeline: language ID, quality filtering, near-deduplication, source mixing and packing.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last return rows of ``docs`` unmodified, including extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstrata.llm import language, mixing, packing, presets, quality, simhash
from tickstrata.llm.queries import read_table
from tickstrata.sources.scratch import materialize

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower Spark's 64 MB Arrow batch limit unless explicitly set, as a task holds several copies of each batch."""
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "8m")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on labelled documents; drop texts that are null, have no letters or score too low."""
    _limit_arrow_batch_size(spark)
    return language.filter_by_language(
        docs, language.fit_languages(docs, presets.load_multilingual_vocabulary())
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any rule of the standard quality policy, including null and empty texts."""
    _limit_arrow_batch_size(spark)
    return quality.filter_by_policy(docs, quality.STANDARD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per cluster."""
    _limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (at most 3x) each source, including the null source, to match its target weight."""
    return mixing.sample_documents(docs, presets.DEFAULT_MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents, including upsampled copies, into 2048-token sequences; return the segments with token ids."""
    _limit_arrow_batch_size(spark)
    segments_df = packing.pack_documents(docs, presets.byte_encoding(), capacity=2048)
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
