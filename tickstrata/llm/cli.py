"""One command per corpus job. Each reads an input and writes a new output folder; tables are Parquet."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickstrata.llm import (
    archive_reader,
    bit_packing,
    language,
    licenses,
    mixing,
    packing,
    quality,
    simhash,
)
from tickstrata.llm.archive_writer import write_archives
from tickstrata.llm.embedding_dedup import IndexSettings, find_near_duplicate_vectors
from tickstrata.llm.lattice import Vocabulary
from tickstrata.llm.license_templates import TEMPLATES, load_templates
from tickstrata.llm.token_counts import read_document_lengths
from tickstrata.llm.tokenizer import Encoding
from tickstrata.llm.vector_recall import QUERY_SAMPLE_INTERVAL, measure_recall
from tickstrata.session import get_spark

ARGUMENTS = {
    "--master": {
        "help": "Spark master, such as local[8]; leave out under spark-submit"
    },
    "--vocabulary": {
        "required": True,
        "help": ".tiktoken file whose pieces the languages are modelled over",
    },
    "--model": {
        "required": True,
        "help": "output of learn-languages with the same vocabulary",
    },
    "--languages": {
        "nargs": "+",
        "help": "the languages to keep; default all that the model knows",
    },
    "--min-score": {"type": float, "default": language.MIN_SCORE},
    "--policy": {
        "type": int,
        "choices": quality.POLICIES,
        "default": quality.STANDARD.version,
    },
    "--shingle-words": {"type": int, "default": simhash.SHINGLE_WORDS},
    "--max-distance": {"type": int, "default": simhash.MAX_DISTANCE, "help": "in bits"},
    "--threshold": {"type": float, "default": 0.9, "help": "least cosine of a link"},
    "--recall": {"type": float, "default": IndexSettings.recall},
    "--found": {
        "required": True,
        "help": "output of dedup-vectors with the same threshold",
    },
    "--query-every": {
        "type": int,
        "default": QUERY_SAMPLE_INTERVAL,
        "help": "the ids divisible by this are the queries",
    },
    "--weights": {
        "type": json.loads,
        "required": True,
        "help": 'JSON, such as {"web": 3, "books": 1}',
    },
    "--share": {
        "type": float,
        "default": mixing.MixConfig.share,
        "help": "size of the mix over that of the input",
    },
    "--max-epochs": {"type": int, "default": mixing.MixConfig.max_epochs},
    "--seed": {"type": int, "default": mixing.MixConfig.seed},
    "--tokenizer": {"required": True, "help": "JSON file of the tokenizers library"},
    "--end-id": {"type": int, "required": True, "help": "id that ends a document"},
    "--capacity": {"type": int, "default": packing.CAPACITY},
    "--id-type": {"default": "<u2", "help": "numpy type of an id"},
    "--pattern": {"default": "*.bin", "help": "names of the token files"},
    "--templates": {
        "help": "local folder of <SPDX id>.txt files, to match beside the built-in wordings"
    },
    "--min-revisit-bytes": {"type": int, "default": 0},
    "--packages": {"default": "*.wacz", "help": "names of the ZIP files"},
    "--scan-unindexed": {
        "action": "store_true",
        "help": "find the records of packages that have no index",
    },
    "--keep-damaged": {
        "action": "store_true",
        "help": "report damaged records as rows instead of failing",
    },
    "--where": {
        "default": "true",
        "help": "SQL condition on the index; only what meets it is read",
    },
}


def _learn_languages(spark: SparkSession, args: Namespace) -> DataFrame:
    """learn a language model from documents with a lang"""
    model = language.fit_languages(
        spark.read.parquet(args.input), Vocabulary.from_ranks(args.vocabulary)
    )
    return model.to_frame(spark)


def _filter_languages(spark: SparkSession, args: Namespace) -> DataFrame:
    """keep the documents that are clearly in a wanted language"""
    model = language.LanguageModel.from_frame(
        spark.read.parquet(args.model), Vocabulary.from_ranks(args.vocabulary)
    )
    return language.filter_by_language(
        spark.read.parquet(args.input), model, args.min_score, args.languages
    )


def _build_quality_ledger(spark: SparkSession, args: Namespace) -> DataFrame:
    """measure documents and note which quality rules each fails"""
    return quality.build_ledger(spark.read.parquet(args.input))


def _ablate(spark: SparkSession, args: Namespace) -> DataFrame:
    """tell from a ledger what each rule costs under each policy"""
    return quality.compute_ablations(spark.read.parquet(args.input))


def _filter_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """keep the documents that pass a quality policy"""
    return quality.filter_by_policy(
        spark.read.parquet(args.input), quality.POLICIES[args.policy]
    )


def _dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """keep one document of each group of near duplicates"""
    return simhash.drop_near_duplicates(
        spark.read.parquet(args.input), args.shingle_words, args.max_distance
    )


def _dedup_vectors(spark: SparkSession, args: Namespace) -> DataFrame:
    """group embeddings that are near duplicates"""
    return find_near_duplicate_vectors(
        spark.read.parquet(args.input), args.threshold, IndexSettings(args.recall)
    )


def _measure_vector_recall(spark: SparkSession, args: Namespace) -> DataFrame:
    """measure by brute force how many links dedup-vectors found"""
    embeddings = spark.read.parquet(args.input)
    dedup_results = spark.read.parquet(args.found)
    return measure_recall(embeddings, dedup_results, args.threshold, args.query_every)


def _mix(spark: SparkSession, args: Namespace) -> DataFrame:
    """repeat or leave out documents so that the sources meet their weights"""
    config = mixing.MixConfig(args.weights, args.share, args.max_epochs, seed=args.seed)
    return mixing.sample_documents(spark.read.parquet(args.input), config)


def _pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """pack documents into training sequences, padded with the end id"""
    encoding = Encoding.from_file(args.tokenizer, args.end_id)
    chunks = packing.pack_documents(
        spark.read.parquet(args.input), encoding, args.capacity
    )
    return packing.build_sequences(chunks, args.end_id, args.capacity)


def _write_tokens(spark: SparkSession, args: Namespace) -> None:
    """write documents as bit-packed token files with an index"""
    encoding = Encoding.from_file(args.tokenizer, args.end_id)
    bit_packing.write_tokens(spark.read.parquet(args.input), args.output, encoding)


def _read_tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """read documents' ids back from bit-packed token files"""
    return bit_packing.with_token_ids(
        bit_packing.read_index(spark, args.input).filter(args.where)
    )


def _count_tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """find the documents in flat token files that have no index"""
    return read_document_lengths(
        spark, args.input, args.end_id, args.id_type, args.pattern
    )


def _detect_licenses(spark: SparkSession, args: Namespace) -> DataFrame:
    """find the licence of each file (doc_id, repository, path, text)"""
    extra_templates = load_templates(args.templates) if args.templates else []
    return licenses.scan_licenses(
        spark.read.parquet(args.input), [*TEMPLATES, *extra_templates]
    )


def _write_archives(spark: SparkSession, args: Namespace) -> None:
    """write pages (page_id, url, html) as ZIP-packaged web archives"""
    write_archives(spark.read.parquet(args.input), args.output, args.min_revisit_bytes)


def _read_archives(spark: SparkSession, args: Namespace) -> DataFrame:
    """read the records of ZIP-packaged web archives"""
    members = archive_reader.list_members(spark, args.input, args.packages)
    record_locations = archive_reader.locate_records(members, args.scan_unindexed)
    return archive_reader.read_records(
        record_locations.filter(args.where), args.keep_damaged
    )


JOBS = {
    "learn-languages": (_learn_languages, "--vocabulary"),
    "keep-languages": (
        _filter_languages,
        "--model",
        "--vocabulary",
        "--languages",
        "--min-score",
    ),
    "ledger": (_build_quality_ledger,),
    "ablate": (_ablate,),
    "keep-quality": (_filter_quality, "--policy"),
    "dedup": (_dedup, "--shingle-words", "--max-distance"),
    "dedup-vectors": (_dedup_vectors, "--threshold", "--recall"),
    "vector-recall": (
        _measure_vector_recall,
        "--found",
        "--threshold",
        "--query-every",
    ),
    "mix": (_mix, "--weights", "--share", "--max-epochs", "--seed"),
    "pack": (_pack, "--tokenizer", "--end-id", "--capacity"),
    "write-tokens": (_write_tokens, "--tokenizer", "--end-id"),
    "read-tokens": (_read_tokens, "--where"),
    "count-tokens": (_count_tokens, "--end-id", "--id-type", "--pattern"),
    "licenses": (_detect_licenses, "--templates"),
    "write-archives": (_write_archives, "--min-revisit-bytes"),
    "read-archives": (
        _read_archives,
        "--packages",
        "--scan-unindexed",
        "--keep-damaged",
        "--where",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = ArgumentParser(prog="tickstrata.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (run, *options) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for argument in ("input", "output", *options, "--master"):
            subparser.add_argument(argument, **ARGUMENTS.get(argument, {}))
    args = parser.parse_args(argv)
    result = args.run(get_spark(args.master), args)
    if result is not None:
        result.write.parquet(args.output)
