"""Batch queries that run the corpus operators with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstrata.llm import archive_reader, bit_packing, language, presets, quality
from tickstrata.llm.archive_writer import write_archives
from tickstrata.llm.embedding_dedup import find_near_duplicate_vectors
from tickstrata.llm.mixing import mix_sources
from tickstrata.llm.packing import pack_documents
from tickstrata.llm.simhash import find_near_duplicates
from tickstrata.sources.scratch import materialize, scratch_folder


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at a cosine similarity of at least 0.9, its duplicate group and its keep flag."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a source mix the same size as the corpus."""
    sampled_df = mix_sources(
        read_table(spark, data_dir), presets.DEFAULT_MIX_CONFIG
    ).taken()
    return sampled_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def bit_packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files, read them back and return a checksum for each document."""
    output_path = scratch_folder(spark).path
    bit_packing.write_tokens(
        read_table(spark, data_dir), output_path, presets.word_encoding()
    )
    tokens_df = bit_packing.with_token_ids(bit_packing.read_index(spark, output_path))
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and token id checksum."""
    chunks_df = pack_documents(
        read_table(spark, data_dir), presets.byte_encoding(), capacity=2048
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as web archives, read them back and return each record's metadata."""
    output_path = scratch_folder(spark).path
    write_archives(
        read_table(spark, data_dir, "pages"), output_path, min_revisit_bytes=0
    )
    metadata_cols = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    records_df = archive_reader.read_archives(spark, output_path).select(
        *metadata_cols, "url", "record_id", "original_id"
    )
    return archive_reader.resolve_revisits(records_df).select(
        *metadata_cols, "refers_to", "url"
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each document's quality metrics and failure bitmask, then apply the default policy to them."""
    ledger_df = materialize(quality.build_ledger(read_table(spark, data_dir)))
    evaluated_df = quality.apply_policy(ledger_df).withColumn(
        "base_failed", ~quality.BASE.keeps(F.col("failures"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated_df.select(
        *leading_cols,
        *[name for name in evaluated_df.columns if name not in leading_cols],
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words that each quality rule filters out under each policy."""
    return quality.compute_ablations(quality.build_ledger(read_table(spark, data_dir)))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir)
    is_holdout = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    model = language.fit_languages(
        documents.filter(~is_holdout), presets.load_multilingual_vocabulary()
    )
    predictions_df = language.identify_languages(documents, model)
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its duplicate group at a Hamming distance of at most 3."""
    components_df = find_near_duplicates(
        read_table(spark, data_dir), shingle_words=3, max_distance=3
    )
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
