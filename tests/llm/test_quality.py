"""Tests for quality ledger metrics against reference counts, and for the policies and ablations derived from them."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_edge_case_rows, documents, generate_text, split_words
from tests.llm.sql_support import run_corpus_sql
from tests.support import assert_tables_equal, records, to_sorted_tuples
from tickstrata.llm import quality, queries, sql
from tickstrata.llm.quality import BASE, RULES, STANDARD, STRICT, Policy, Rule

CLEAN_TEXT = generate_text(7, 120, vocabulary=5000)
# Synthetic texts that each violate one rule of the standard policy.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 19),
    "repeated_passages": f"{CLEAN_TEXT} {' '.join(split_words(CLEAN_TEXT)[:30])}",
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": "\n".join(
        f"Yes.\nNo.\nMaybe.\n{word}" for word in split_words(CLEAN_TEXT)
    ),
    "odd_word_length": " ".join(word * 3 for word in split_words(CLEAN_TEXT)),
    "few_letters": " ".join(map(str, range(1000, 1100))),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "one_word_dominates": " buy ".join(split_words(CLEAN_TEXT)),
    "stuttering": " ".join(f"{word} {word}" for word in split_words(CLEAN_TEXT)),
}


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    repetitive = [
        "".join(rng.choices(["a ", "a ", "b\n", "é\r\n", " \n"], k=size))
        for size in range(0, 400, 5)
    ]
    return [
        *make_edge_case_rows(),
        *enumerate(
            [*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT, "a " * 8, "a " * 9, *repetitive],
            100,
        ),
    ]


@pytest.fixture(scope="module")
def ledger(spark, corpus, tmp_path_factory):
    """Return a ledger read back from Parquet, which contains no document text."""
    path = str(tmp_path_factory.mktemp("quality") / "ledger")
    quality.build_ledger(documents(spark, corpus)).write.parquet(path)
    return spark.read.parquet(path)


def test_metrics_match_reference(corpus, ledger):
    actual = to_sorted_tuples(
        ledger.select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    )
    assert Counter(actual) == Counter(
        (doc_id, *reference_metrics(text)) for doc_id, text in corpus
    )


def test_each_violation_sets_its_rule_bit_and_clean_text_sets_none(ledger):
    failures = dict(
        to_sorted_tuples(
            ledger.select("doc_id", F.col("failures").bitwiseAND(STANDARD.mask))
        )
    )
    rule_flags = {rule.name: 1 << rule.bit for rule in RULES}
    assert [
        failures[doc_id] for doc_id in range(100, 101 + len(LOW_QUALITY_TEXTS))
    ] == [*map(rule_flags.get, LOW_QUALITY_TEXTS), 0]
    assert failures[0] == failures[1] == rule_flags["too_few_words"]


def test_ablations_match_applying_each_modified_policy(ledger):
    entries = records(ledger)
    ablations = records(quality.compute_ablations(ledger))
    masks = {policy.version: policy.mask for policy in (BASE, STANDARD, STRICT)}
    rule_bits = {rule.name: rule.bit for rule in RULES}
    assert len(ablations) == len(masks) * len(rule_bits)
    for row in ablations:
        mask, flag = masks[row["policy_version"]], 1 << rule_bits[row["rule"]]
        assert row["enforced"] == bool(mask & flag)
        assert row["documents_failing"] == sum(
            bool(entry["failures"] & flag) for entry in entries
        )
        for name, variant_mask in {
            "kept": mask,
            "kept_with": mask | flag,
            "kept_without": mask & ~flag,
        }.items():
            word_counts = [
                entry["n_words"]
                for entry in entries
                if not entry["failures"] & variant_mask
            ]
            assert (row[f"documents_{name}"], row[f"words_{name}"]) == (
                len(word_counts),
                sum(word_counts),
            )


@pytest.mark.parametrize("policy", [BASE, STANDARD, STRICT])
def test_filter_matches_ledger_and_computes_metrics_once(
    spark, corpus, ledger, policy, capsys
):
    df = documents(spark, corpus)
    filtered_df = quality.filter_by_policy(df, policy)
    assert filtered_df.columns == df.columns
    assert to_sorted_tuples(filtered_df.select("doc_id")) == to_sorted_tuples(
        quality.apply_policy(ledger, policy).filter("kept").select("doc_id")
    )
    filtered_df.explain()
    assert capsys.readouterr().out.count("measure_all(") == 1


def test_rejects_incompatible_rules_and_policies(spark):
    old_ledger_df = quality.build_ledger(documents(spark, [(1, CLEAN_TEXT)]), RULES[:2])
    assert quality.apply_policy(old_ledger_df, BASE).first().kept
    with pytest.raises(Exception, match="without a rule of policy 2"):
        quality.apply_policy(old_ledger_df, STANDARD).collect()
    with pytest.raises(ValueError, match="unknown rules"):
        Policy.enforcing(4, ["no_such_rule"])
    with pytest.raises(ValueError, match="bit of its own"):
        quality.build_ledger(
            documents(spark, []), [*RULES, Rule(0, "again", lambda m: m.n_words > 5)]
        )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF2062' AS string) AS text")
    assert to_sorted_tuples(
        quality.build_ledger(df).select("n_words", "word_chars")
    ) == [(2, 3)]


def test_empty_input_returns_no_rows(spark):
    ledger_df = quality.build_ledger(documents(spark, []))
    assert (
        quality.apply_policy(ledger_df).collect()
        == quality.compute_ablations(ledger_df).collect()
        == []
    )


def test_sample_corpus_matches_sql_reference_and_labels(spark, sample_dir):
    ledger_df = queries.quality_ledger(spark, sample_dir)
    expected = run_corpus_sql(sql.BASE_QUALITY_MEASURES, sample_dir)
    assert_tables_equal(ledger_df.select(*expected.column_names), expected)
    labelled = records(
        ledger_df.join(queries.read_table(spark, sample_dir, "labels"), "doc_id")
    )
    assert all(
        row["kept"] == (row["quality"] == 1 and not row["base_failed"])
        for row in labelled
    )
    standard_df = queries.quality_ablations(spark, sample_dir).filter(
        F.col("policy_version") == STANDARD.version
    )
    assert to_sorted_tuples(standard_df.select("documents_kept").distinct()) == [
        (ledger_df.filter("kept").count(),)
    ]
