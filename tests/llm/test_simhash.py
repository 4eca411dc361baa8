"""Tests for SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from unittest import mock

import numpy as np
import pytest
import xxhash
from pyspark.sql import DataFrameWriter

from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    reference_component_ids,
    split_words,
)
from tests.support import records, to_sorted_tuples
from tickstrata import tuning
from tickstrata.llm import queries, simhash
from tickstrata.llm.clusters import with_component_id
from tickstrata.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicates,
)
from tickstrata.sources.literal import literal_table
from tickstrata.sources.scratch import materialize


def reference_fingerprint(text, width=3):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[start : start + width]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def build_adjacency_matrix(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def reference_groups(rows, width=3):
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1], width) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            reference_component_ids(ids, build_adjacency_matrix(fingerprints, 3)),
        )
    )


@pytest.fixture(scope="module")
def with_copies():
    original = generate_text(99, 1500)
    near_duplicates = [
        (100 + i, f"{original} {generate_text(i, i % 12)}") for i in range(60)
    ]
    return [
        *make_edge_case_rows(),
        *near_duplicates,
        *[(200 + i, original.upper()) for i in range(40)],
        (None, original),
    ]


@pytest.mark.parametrize("width", [1, 3])
def test_groups_match_reference_for_edge_cases_and_duplicates(
    spark, with_copies, width
):
    actual = to_sorted_tuples(
        find_near_duplicates(documents(spark, with_copies), width)
    )
    assert Counter((row[0], row[1] % 2**64, row[2]) for row in actual) == Counter(
        reference_groups(with_copies, width)
    )


def test_splitting_skewed_groups_preserves_results(spark, with_copies, as_if_huge):
    actual = to_sorted_tuples(
        find_near_duplicates(documents(spark, with_copies), tile_side=3)
    )
    assert Counter((row[0], row[1] % 2**64, row[2]) for row in actual) == Counter(
        reference_groups(with_copies)
    )


def assert_components_match(spark, fingerprints, max_distance, tile_side):
    values = np.unique(np.array(fingerprints, np.uint64))
    node_index = {node: i for i, node in enumerate(values.view(np.int64).tolist())}
    adjacency = np.zeros((len(values), len(values)), bool)
    nodes_df = literal_table(spark, [[node] for node in node_index], "node long")
    for node, centre in to_sorted_tuples(
        build_fingerprint_edges(nodes_df, max_distance, tile_side)
    ):
        adjacency[node_index[node], node_index[centre]] = adjacency[
            node_index[centre], node_index[node]
        ] = True
    assert reference_component_ids(node_index, adjacency) == reference_component_ids(
        node_index, build_adjacency_matrix(values, max_distance)
    )


def flip_random_bits(rng, value, count, bits=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(bits, count))


@pytest.mark.parametrize(
    ("distance", "tile_side"), [(0, 512), (1, 512), (2, 5), (3, 512), (3, 5), (5, 40)]
)
def test_components_match_reference_for_random_bit_flips(spark, distance, tile_side):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(400))]
    neighbours = [
        flip_random_bits(rng, centre, distance + rng.choice([0, 0, 1]))
        for centre in centres
    ]
    dense_cluster = [
        flip_random_bits(rng, centres[5], rng.randrange(7), range(28, 64))
        for _ in range(300)
    ]
    assert_components_match(
        spark, [*centres, *neighbours, *dense_cluster], distance, tile_side
    )


@pytest.mark.parametrize(
    "free_bits", [range(32), range(32, 64), range(8, 32)], ids=["low", "high", "fewer"]
)
def test_recursively_splitting_hot_segments_preserves_components(spark, free_bits):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    skewed_values = [
        base_fingerprint ^ rng.getrandbits(len(free_bits)) << free_bits[0]
        for _ in range(400)
    ]
    skewed_values += [base_fingerprint ^ rng.getrandbits(16) << 16 for _ in range(80)]
    neighbours = [
        flip_random_bits(rng, value, rng.choice([3, 3, 4])) for value in skewed_values
    ]
    with mock.patch.object(
        simhash, "_search", side_effect=simhash._search
    ) as search_spy:
        assert_components_match(spark, [*skewed_values, *neighbours], 3, tile_side=2)
    assert [call.args[1] for call in search_spy.call_args_list] == [64, 32, 16]


def test_dense_group_produces_far_fewer_edges_than_pairs(spark):
    values = sorted({1 << i | 1 << j for i in range(30) for j in range(30)})
    edges_df = build_fingerprint_edges(
        literal_table(spark, [[value] for value in values], "node long"), max_distance=4
    )
    assert (
        edges_df.count()
        < 10 * len(values)
        < build_adjacency_matrix(values, 4).sum() / 40
    )


def test_deduplication_keeps_one_row_per_group(spark, with_copies):
    df = documents(spark, with_copies)
    deduped_df = drop_near_duplicates(df)
    fingerprints = [reference_fingerprint(text) for _, text in with_copies]
    groups = reference_component_ids(
        range(len(with_copies)), build_adjacency_matrix(fingerprints, 3)
    )
    group_by_row = dict(zip(with_copies, groups))
    reference_by_row = dict(zip(with_copies, reference_groups(with_copies)))
    actual = [(row["doc_id"], row["text"]) for row in records(deduped_df)]
    assert deduped_df.columns == df.columns and sorted(
        group_by_row[row] for row in actual
    ) == sorted(set(groups))
    assert all(row[0] == reference_by_row[row][2] for row in actual)


@pytest.fixture
def broadcasts_of(capsys):
    """Return a function that runs a job and collects the columns of each planned broadcast across all its steps."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    def get_broadcast_columns(job):
        with mock.patch.object(DataFrameWriter, "parquet", explain_and_write):
            materialize(job())
        exchanges = re.findall(
            r"\) BroadcastExchange\nInput.*", capsys.readouterr().out
        )
        return {tuple(re.findall(r"(\w+)#", exchange)) for exchange in exchanges}

    return get_broadcast_columns


def test_deduplication_broadcasts_only_hot_segments(spark, with_copies, broadcasts_of):
    assert broadcasts_of(
        lambda: drop_near_duplicates(documents(spark, with_copies))
    ) == {("segment", "blocks")}


def test_grouping_broadcasts_only_hot_segments(spark, with_copies, broadcasts_of):
    assert broadcasts_of(
        lambda: find_near_duplicates(documents(spark, with_copies))
    ) == {("segment", "blocks")}


def test_connected_components_on_path_graph_broadcasts_nothing(spark, broadcasts_of):
    nodes_df = spark.range(4).selectExpr("id AS node", "id AS least_id")
    edges_df = spark.range(3).selectExpr("id + 1 AS node", "id AS centre")
    assert broadcasts_of(lambda: with_component_id(nodes_df, edges_df)) == set()


@pytest.fixture
def salted_broadcasts_of(spark, broadcasts_of):
    """Like ``broadcasts_of``, but treat small groups as hot keys and include broadcasts that AQE adds at runtime."""
    dataframe_cls = type(spark.range(0))
    original_explain = dataframe_cls.explain

    def run_and_explain(df, mode):
        df.collect()
        original_explain(df, mode)

    spark.conf.set(tuning.BLOCK_ROWS, 7)
    with mock.patch.object(dataframe_cls, "explain", run_and_explain):
        yield broadcasts_of
    spark.conf.unset(tuning.BLOCK_ROWS)


def test_large_duplicate_group_adds_only_hot_key_broadcast(spark, salted_broadcasts_of):
    df = documents(
        spark, [(doc_id, generate_text(min(doc_id, 10), 50)) for doc_id in range(30)]
    )
    assert salted_broadcasts_of(lambda: find_near_duplicates(df)) == {
        ("segment", "blocks"),
        ("_other_node", "_salts"),
    }


def test_connected_components_on_star_graph_broadcasts_only_hot_keys(
    spark, salted_broadcasts_of
):
    nodes_df = spark.range(30).selectExpr("id AS node", "id AS least_id")
    edges_df = (
        spark.range(2, 30)
        .selectExpr("id AS node", "1L AS centre")
        .union(spark.sql("SELECT 1L, 0L"))
    )
    hot_key_columns = {("_other_lesser", "_salts"), ("_other_component", "_salts")}
    assert (
        salted_broadcasts_of(lambda: with_component_id(nodes_df, edges_df))
        == hot_key_columns
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicates(documents(spark, [])).collect()
        == drop_near_duplicates(documents(spark, [])).collect()
        == []
    )


def test_sample_corpus_matches_reference(spark, sample_dir, sample_documents):
    expected = reference_groups(
        [(doc_id, row["text"]) for doc_id, row in sample_documents.items()]
    )
    assert sorted(
        to_sorted_tuples(queries.simhash_groups(spark, sample_dir))
    ) == sorted(
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    )
