"""End-to-end CLI tests that chain corpus jobs through their output files."""

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    unpack_token_ids,
    make_reference_encoder,
    generate_text,
)
from tests.support import to_sorted_tuples
from tickstrata.llm import cli
from tickstrata.llm.tokenizer import get_tokenizer_path
from tickstrata.sources.literal import literal_table


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_spark", lambda master: spark)

    def run_command(name, source, *options):
        cli.main([name, str(tmp_path / source), str(tmp_path / name), *options])

    return run_command


@pytest.fixture
def given(spark, tmp_path):
    return lambda rows, schema: literal_table(spark, rows, schema).write.parquet(
        str(tmp_path / "given")
    )


@pytest.fixture
def output(spark, tmp_path):
    return lambda name, *columns: to_sorted_tuples(
        spark.read.parquet(str(tmp_path / name)).select(*columns)
    )


def test_raw_documents_to_token_files_end_to_end(
    run, given, output, byte_encoding, tmp_path
):
    rows = [
        (1, generate_text(1, 60), "xx", "web"),
        (2, generate_text(1, 60), None, "web"),
        (3, generate_text(3, 5), "xx", "web"),
    ]
    given(
        [
            *rows,
            (4, "Слова на другом языке", "ru", "web"),
            (5, generate_text(5, 60), "xx", "spam"),
        ],
        DOCUMENTS_SCHEMA,
    )
    vocabulary_args = "--vocabulary", get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    encoding_args = (
        "--tokenizer",
        get_tokenizer_path("byte_bpe_50k.json"),
        "--end-id",
        "1",
    )
    run("learn-languages", "given", *vocabulary_args)
    run(
        "keep-languages",
        "given",
        *vocabulary_args,
        "--model",
        str(tmp_path / "learn-languages"),
        "--languages",
        "xx"
    )
    run("ledger", "keep-languages")
    run("ablate", "ledger")
    assert output("ledger", "doc_id") == [(1,), (2,), (3,), (5,)]
    assert ("too_few_words", 1) in output("ablate", "rule", "documents_failing")

    run("keep-quality", "keep-languages")
    run("dedup", "keep-quality")
    run("mix", "dedup", "--weights", '{"web": 1}')
    run("pack", "mix", *encoding_args)
    run("write-tokens", "dedup", *encoding_args)
    run("read-tokens", "write-tokens", "--where", "doc_id = 5")
    assert output("pack", "doc_ids") == [([1, 1],)]
    assert [unpack_token_ids(ids) for (ids,) in output("read-tokens", "ids")] == [
        make_reference_encoder(byte_encoding)(generate_text(5, 60))
    ]


def test_pages_round_trip_through_archives(run, given, output):
    given(
        [(1, "http://a.example/", "one"), (2, "http://b.example/", "two")],
        "page_id long, url string, html string",
    )
    run("write-archives", "given")
    run("read-archives", "write-archives", "--where", "url LIKE '%//b.%'")
    assert output("read-archives", "page_id", "payload") == [(2, b"two")]


def test_vector_license_and_token_count_commands(run, given, output, tmp_path):
    rows = [
        (1, 1, [1.0, 0.0], "r", "LICENSE", "The MIT License"),
        (2, 2, [1.0, 0.1], "r", "a.c", ""),
    ]
    given(
        rows,
        "doc_id long, vec_id long, embedding array<float>, repository string, path string, text string",
    )
    np.array([7, 0, 7, 7, 0], "<u2").tofile(tmp_path / "tokens.bin")
    run("dedup-vectors", "given")
    run(
        "vector-recall",
        "given",
        "--found",
        str(tmp_path / "dedup-vectors"),
        "--query-every",
        "2",
    )
    run("licenses", "given")
    run("count-tokens", "tokens.bin", "--end-id", "0")
    assert output("dedup-vectors", "vec_id", "kept") == [(1, True), (2, False)]
    assert output("vector-recall", "queries", "true_links", "recall") == [(1, 1, 1)]
    assert output("licenses", "license", "basis") == [
        ("MIT", "inherited"),
        ("MIT", "own"),
    ]
    assert output("count-tokens", "n_tokens") == [(2,), (3,)]
