"""Tests for the array, row and file helpers used by the corpus operators."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import documents, reference_component_ids
from tests.support import records
from tickstrata.llm import arrays, storage
from tickstrata.llm.clusters import reduce_to_star_edges
from tickstrata.llm.rows import row_key, replicate_rows, with_prefix_sum


def test_slice_by_size_covers_all_items_and_exceeds_limit_by_at_most_one_item():
    sizes = np.array([0, 3, 9, 50, 0, 1, 1, 8, 2])
    chunks = [sizes[span] for span in arrays.slice_by_size(sizes, 10)]
    assert np.concatenate(chunks).tolist() == sizes.tolist() and all(
        chunk[:-1].sum() < 10 for chunk in chunks
    )
    assert list(arrays.slice_by_size(sizes[:0], 10)) == []


def test_sliced_array_bytes_round_trip():
    values = pa.array(["skipped", "é", None, "", "last"])[1:]
    assert arrays.to_binary_array(*arrays.flatten_bytes(values)).to_pylist() == [
        "é".encode(),
        b"",
        b"",
        b"last",
    ]


@pytest.mark.parametrize(("limit", "computed"), [(1000, 3), (0, 5)])
def test_word_cache_computes_each_word_once_within_size_limit(
    monkeypatch, limit, computed
):
    monkeypatch.setattr(arrays, "MEMO_BYTES", limit)
    cache_misses = []
    cache = arrays.WordCache(
        lambda words: cache_misses.extend(words) or pc.utf8_upper(words)
    )
    for words in (["a", "b", "a"], ["c", "b", "a", "c"], []):
        table, positions = cache.look_up(pa.array(words, pa.string()))
        assert table.take(positions).to_pylist() == [word.upper() for word in words]
    assert len(cache_misses) == computed


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_star_edges_map_each_node_to_its_component_minimum(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    adjacency = np.zeros((30, 30), bool)
    adjacency[src, dst] = adjacency[dst, src] = True
    expected = {
        node: root
        for node, root in enumerate(reference_component_ids(range(30), adjacency))
        if node != root
    }
    assert dict(zip(*reduce_to_star_edges(src, dst))) == expected


def test_prefix_sum_carries_across_buckets_of_skewed_key(spark, as_if_huge):
    df = spark.range(3000).withColumns(
        {"name": F.least(F.col("id") % 9, F.lit(3)), "draw": F.xxhash64("id")}
    )
    actual = records(
        with_prefix_sum(df, "name", ["draw"], F.col("id"), "before").orderBy("draw")
    )
    for key in range(4):
        group_rows = [row for row in actual if row["name"] == key]
        assert [row["before"] for row in group_rows] == [
            0,
            *accumulate(row["id"] for row in group_rows),
        ][:-1]


def test_replicate_rows_emits_requested_copies_and_preserves_columns(spark):
    df = documents(
        spark, [(1, "a"), (1, "a"), (1, "bb"), (None, "ccc"), (2, ""), (3, None)]
    )
    df = df.withColumn("odd.name", F.create_map(F.lit(1), F.lit(2)))
    counts_df = df.select(
        row_key("text").alias("key"), F.length("text").alias("times")
    ).distinct()
    replicated_df = replicate_rows(df, row_key("text"), counts_df)
    assert replicated_df.columns == df.columns and {
        row["times"] for row in records(replicated_df)
    } == {"theirs"}
    assert Counter(row["text"] for row in records(replicated_df)) == {
        "a": 1,
        "bb": 2,
        "ccc": 3,
    }


def test_file_write_is_atomic_and_retry_overwrites(spark, tmp_path):
    output_dir = tmp_path / "100% odd #name"
    uri = f"{storage.create_output_folder(spark, str(output_dir))}/data.bin"
    with pytest.raises(RuntimeError), storage.create_file(uri) as stream:
        stream.write(b"half")
        raise RuntimeError("lost")
    assert storage.list_files(spark, str(output_dir), "*").isEmpty()
    for _ in range(2):
        with storage.create_file(uri) as stream:
            stream.write(b"0123456789")
    (entry,) = records(storage.list_files(spark, str(output_dir), "*"))
    with storage.open_file(entry["file"]) as file:
        assert list(
            storage.read_ranges(file, np.array([1, 3, 8]), np.array([2, 1, 2]))
        ) == [b"12", b"3", b"89"]
        with pytest.raises(EOFError):
            storage.read_range(file, 8, 3)
    with pytest.raises(FileExistsError):
        storage.create_output_folder(spark, str(output_dir))
