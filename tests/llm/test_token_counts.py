"""Tests for the document separator scan against a sequential scan of each file."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import records, to_sorted_tuples
from tickstrata.llm.token_counts import read_document_lengths, summarize_by_file

END = 0x0107
FILES = {
    "empty.bin": [],
    "only_ends.bin": [END] * 9,
    "never_ends.bin": [3] * 50,
    "ends_on_block_edges.bin": [1, 1, 1, 1, 1, 1, END, END, *[1] * 40, END],
    "separator_bytes_across_ids.bin": [0x0700, 0x0001, 0x0700, 0x0001, END, 5],
    "sub folder/random.bin": np.random.default_rng(1)
    .integers(END - 8, END + 8, 3000)
    .tolist(),
}


def walk(ids):
    start = 0
    for position, token in enumerate(ids, 1):
        if token == END or position == len(ids):
            yield start, position - start, token == END
            start = position


def write(folder, id_type):
    (folder / "sub folder").mkdir()
    (folder / "notes.txt").write_text("not tokens")
    for name, ids in FILES.items():
        np.array(ids, id_type).tofile(folder / name)
    return str(folder)


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<i4", 1 << 20)]
)
def test_document_lengths_are_independent_of_block_size(
    spark, tmp_path, id_type, block_tokens
):
    lengths_df = read_document_lengths(
        spark, write(tmp_path, id_type), END, id_type, block_tokens=block_tokens
    )
    assert sorted(
        to_sorted_tuples(
            lengths_df.withColumn(
                "file", F.substring_index("file", f"{tmp_path.name}/", -1)
            )
        )
    ) == sorted(
        (name, i, *document)
        for name, ids in FILES.items()
        for i, document in enumerate(walk(ids))
    )


def test_totals_account_for_every_token(spark, tmp_path):
    totals_df = summarize_by_file(
        read_document_lengths(spark, write(tmp_path, "<u2"), END)
    )
    (grand_total,) = records(totals_df.filter("file IS NULL"))
    assert (grand_total["tokens"], grand_total["shortest"]) == (
        sum(map(len, FILES.values())),
        1,
    )
    assert grand_total["documents"] - grand_total["unterminated"] == sum(
        ids.count(END) for ids in FILES.values()
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert read_document_lengths(spark, str(tmp_path), END).collect() == []


def test_rejects_mismatched_id_type(spark, tmp_path):
    (tmp_path / "odd.bin").write_bytes(b"123")
    with pytest.raises(Exception, match="whole number of 2-byte ids"):
        read_document_lengths(spark, str(tmp_path), END)
    with pytest.raises(ValueError, match="not an id"):
        read_document_lengths(spark, str(tmp_path), 70_000)
