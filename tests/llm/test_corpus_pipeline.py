"""Tests for the corpus pipeline, checking each stage's output against its input."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    documents,
    make_reference_encoder,
    generate_text,
    split_words,
)
from tests.support import records, to_sorted_tuples
from tickstrata.sources.scratch import materialize

CLEAN_ROWS = [
    (
        100 + seed,
        generate_text(seed + 100, 600, 5000),
        "xx",
        ["a", "a", "a", "b", None][seed % 5],
    )
    for seed in range(40)
]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[0][1], None, "b"),
    (201, CLEAN_ROWS[1][1].replace("\n", "  "), "xx", "a"),
    CLEAN_ROWS[2],
]
LOW_QUALITY_ROWS = [
    (300, "1 2 3 " * 50, "xx", "a"),
    (301, generate_text(1, 200).replace(" ", " ### "), "xx", "a"),
]


def run_stages(spark, rows):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    docs = documents(spark, rows, DOCUMENTS_SCHEMA)
    outputs = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, "unused"))
        outputs[name] = records(docs)
    return outputs


def ids(rows):
    return sorted(row["doc_id"] for row in rows)


def test_every_stage_applies_and_filters_keep_clean_documents(spark, byte_encoding):
    outputs = run_stages(spark, [*CLEAN_ROWS, *DUPLICATE_ROWS, *LOW_QUALITY_ROWS])
    clean_ids = [row[0] for row in CLEAN_ROWS]
    assert ids(outputs["language_id"]) == sorted([*clean_ids, 102, 200, 201, 301])
    assert ids(outputs["quality_rules"]) == sorted([*clean_ids, 102, 200, 201])
    assert ids(outputs["simhash_near_dedup"]) == clean_ids

    word_counts = Counter()
    token_counts = Counter()
    encode = make_reference_encoder(byte_encoding)
    for row in outputs["source_mixing"]:
        word_counts[row["source"]] += len(split_words(row["text"]))
        token_counts[row["doc_id"]] += len(encode(row["text"]))
    assert word_counts == pytest.approx({"a": 4000, "b": 8000, None: 12_000}, abs=300)
    for segment in outputs["packing"]:
        token_counts[segment["doc_id"]] -= segment["length"]
    assert set(token_counts.values()) == {0}


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None)]], ids=["no rows", "no text"]
)
def test_empty_or_null_input_returns_no_rows(spark, rows):
    assert run_stages(spark, rows)["packing"] == []


def test_handles_edge_case_rows_end_to_end(spark):
    rows = [
        (*row, ["xx", None][i % 2], ["a", None][i % 3 > 0])
        for i, row in enumerate(make_edge_case_rows())
    ]
    outputs = run_stages(spark, rows)
    deduplicated = [
        (row["doc_id"], row["text"]) for row in outputs["simhash_near_dedup"]
    ]
    assert Counter(deduplicated) == Counter(
        {row for row in make_edge_case_rows() if len(split_words(row[1])) >= 20}
    )
    assert {row["doc_id"] for row in outputs["packing"]} == {
        row["doc_id"] for row in outputs["source_mixing"]
    }


def test_pipeline_is_deterministic_on_sample_corpus(spark, sample_dir):
    first, second = (
        to_sorted_tuples(corpus_pipeline.run(spark, sample_dir)) for _ in range(2)
    )
    assert first == second and len(first) > 100
