"""Tests for source mixing: per-source targets, the interleaving schedule and sampled word counts."""

from collections import Counter, defaultdict
from itertools import accumulate
from unittest import mock

import pytest

from tests.llm.corpus import make_edge_case_rows, documents, generate_text, split_words
from tests.llm.sql_support import run_corpus_sql
from tests.support import assert_tables_equal, records, to_sorted_tuples
from tickstrata.llm import mixing, queries, sql
from tickstrata.llm.mixing import (
    MixConfig,
    mix_sources,
    sample_documents,
    interleave_sources,
)
from tickstrata.sources.literal import literal_table

SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig(weights=(1, 2, 3), block_words=50)


@pytest.fixture(scope="module")
def corpus():
    edge_cases = [
        (*row, ["hot", None, "é"][i % 3]) for i, row in enumerate(make_edge_case_rows())
    ]
    hot = [(100 + i, generate_text(i, 300), "hot") for i in range(150)]
    small = [
        (300, "a b c", "Tiny"),
        (301, None, "wordless"),
        (302, generate_text(1, 900), ""),
        (303, "a b", "\U0001f600"),
    ]
    return [*edge_cases, *hot, hot[0], *small, (304, generate_text(2, 4000), "￿")]


def reference_targets(corpus, weights, share=1.0, max_epochs=3):
    sizes = Counter()
    for _, text, source in corpus:
        sizes[source] += len(split_words(text))
    if not isinstance(weights, dict):
        names = sorted(sizes, key=lambda name: (name is None, name))
        weights = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    capped = {name: 0 for name in sizes if not weights.get(name)}
    while True:
        remaining, uncapped = (
            share * sizes.total() - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        targets = {
            name: remaining * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        newly_capped = {
            name: max_epochs * sizes[name]
            for name in targets
            if targets[name] > max_epochs * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.mark.parametrize(
    "recipe",
    [
        RECIPE,
        MixConfig({"hot": 0.5, None: 2, "Tiny": 9, "absent": 4}, share=0.3),
        MixConfig(share=5, max_epochs=2),
    ],
    ids=["in turn", "by name", "more than there is"],
)
def test_sources_meet_targets_within_max_epochs(spark, corpus, recipe):
    sampled = records(mix_sources(documents(spark, corpus, SCHEMA), recipe).taken())
    assert Counter((row["doc_id"], row["size"]) for row in sampled) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in corpus
    )
    assert all(0 <= row["taken"] <= recipe.max_epochs * row["size"] for row in sampled)
    for source, target in reference_targets(
        corpus, recipe.weights, recipe.share, recipe.max_epochs
    ).items():
        source_rows = [row for row in sampled if row["source"] == source]
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 0.5 + 1e-6
        epochs = [row["taken"] / row["size"] for row in source_rows if row["size"]]
        assert max(epochs, default=0) - min(epochs, default=0) <= 1


def test_blocks_are_fixed_size_contiguous_and_single_source(spark, corpus):
    blocks = defaultdict(list)
    for piece in records(
        mix_sources(documents(spark, corpus, SCHEMA), RECIPE).pieces.orderBy("offset")
    ):
        blocks[piece["position"]].append(piece)
    assert sorted(blocks) == list(range(len(blocks)))
    partial_blocks = Counter()
    for pieces in blocks.values():
        *offsets, size = [0, *accumulate(piece["length"] for piece in pieces)]
        (source,) = {piece["source"] for piece in pieces}
        assert [
            piece["offset"] for piece in pieces
        ] == offsets and size <= RECIPE.block_words
        partial_blocks[source] += size < RECIPE.block_words
    assert max(partial_blocks.values()) == 1


def test_schedule_follows_van_der_corput_and_prefixes_approximate_weights(spark):
    sizes = [700, 0, 1, 45, 300, 254]
    starts = [0, *accumulate(sizes)][:-1]
    block_sources = [start for start, size in zip(starts, sizes) for _ in range(size)]
    expected, counts = [], Counter()
    for point in (int(f"{slot:011b}"[::-1], 2) for slot in range(2**11)):
        if point < len(block_sources):
            expected.append(
                (len(expected), block_sources[point], counts[block_sources[point]])
            )
            counts[block_sources[point]] += 1
            shares = {
                start: size / len(block_sources)
                for start, size in zip(starts, sizes)
                if size
            }
            assert all(
                abs(counts[start] - len(expected) * share) < 4
                for start, share in shares.items()
            )
    sources_df = literal_table(
        spark, list(zip(starts, sizes)), "first_block long, blocks long"
    )
    assert sorted(to_sorted_tuples(interleave_sources(sources_df))) == expected


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(
    spark, corpus, as_if_huge
):
    def collect_pieces(df, seed):
        return to_sorted_tuples(
            mix_sources(df, MixConfig((1, 2, 3), seed=seed)).pieces.drop("row")
        )

    df = documents(spark, corpus, SCHEMA)
    assert (
        collect_pieces(df, 0)
        == collect_pieces(documents(spark, corpus[::-1], SCHEMA).coalesce(1), 0)
        != collect_pieces(df, 1)
    )


def test_samples_whole_documents_without_python_udfs(spark, corpus, capsys):
    df = documents(spark, corpus, SCHEMA)
    with mock.patch.object(
        mixing, "materialize", side_effect=mixing.materialize
    ) as materialize_spy:
        sampled_df = sample_documents(df, RECIPE)
    actual = [
        (row["doc_id"], row["text"], row["source"]) for row in records(sampled_df)
    ]
    assert sampled_df.columns == df.columns and Counter(actual) <= Counter(corpus * 3)
    assert actual.count((300, "a b c", "Tiny")) == 3
    for source, target in reference_targets(corpus, RECIPE.weights).items():
        max_words = max(
            len(split_words(text))
            for _, text, doc_source in corpus
            if doc_source == source
        )
        assert (
            abs(
                sum(
                    len(split_words(text))
                    for _, text, doc_source in actual
                    if doc_source == source
                )
                - target
            )
            <= max_words / 2 + 1
        )
    for step_df in (
        sampled_df,
        *(call.args[0] for call in materialize_spy.call_args_list),
    ):
        step_df.explain()
        plan = capsys.readouterr().out
        assert not any(
            operator in plan
            for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", "a")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_produces_no_pieces(spark, rows):
    mix = mix_sources(documents(spark, rows, SCHEMA), RECIPE)
    assert mix.pieces.isEmpty() and to_sorted_tuples(
        mix.taken().select("target", "taken")
    ) == [(0, 0)] * len(rows)


def test_rejects_invalid_config():
    for settings in (
        {"weights": ()},
        {"weights": {"a": -1}},
        {"max_epochs": 0},
        {"block_words": 0},
    ):
        with pytest.raises(ValueError):
            MixConfig(**settings)


def test_sample_corpus_matches_sql_reference(spark, sample_dir):
    mixed_df = queries.source_mix(spark, sample_dir).select(
        "doc_id", "size", "source_size", "target"
    )
    assert_tables_equal(mixed_df, run_corpus_sql(sql.SOURCE_TARGETS, sample_dir))
