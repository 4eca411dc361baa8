"""Tests for language identification: lattice results against brute-force segmentation, and held-out accuracy."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_edge_case_rows, documents
from tests.support import assert_tables_equal, records, to_sorted_tuples
from tickstrata.llm import presets, queries
from tickstrata.llm.language import (
    fit_languages,
    identify_languages,
    filter_by_language,
)
from tickstrata.llm.lattice import MAX_WORD_BYTES, Lattice, Vocabulary

SCHEMA = "doc_id long, text string, lang string"
PIECES = [b"a", b"b", b"ab", b"ba", b"abab", b"bbb", b"\xc3", b"\xa9", b"a\xc3"]
WORDS = ["a", "abab", "bbbbab", "aéa", "babababa"]
# Synthetic sentences written for these tests.
EXAMPLES = {
    "en": "The weather was cold and the children stayed inside the house with their books.",
    "de": "Das Wetter war kalt und die Kinder blieben mit ihren Büchern im Haus.",
    "ru": "Погода была холодной, и дети остались дома со своими книгами.",
    "ja": "天気が寒かったので、子供たちは本を持って家の中にいました。",
}


@pytest.fixture(scope="module")
def vocabulary():
    return presets.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    invalid_rows = [(None, None, "xx"), (None, "123", "yy"), (None, "no label", None)]
    examples = [(1, text, lang) for lang, text in EXAMPLES.items()]
    return fit_languages(
        documents(spark, [*examples, *invalid_rows], SCHEMA), vocabulary
    )


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def test_forward_pass_sums_over_all_segmentations():
    small_vocab = Vocabulary(PIECES)
    probabilities = np.random.default_rng(1).dirichlet(np.ones(small_vocab.size), 3).T
    actual = Lattice(small_vocab, pa.array(WORDS)).log_likelihoods(
        np.log(probabilities)
    )
    expected = [
        sum(
            probabilities[segmentation].prod(axis=0)
            for segmentation in enumerate_segmentations(word.encode())
        )
        for word in WORDS
    ]
    assert actual == pytest.approx(np.log(expected))


def test_expected_counts_weight_segmentations_by_posterior():
    small_vocab = Vocabulary(PIECES)
    word_counts = np.array([5, 1, 2, 3, 7])
    probabilities = np.random.default_rng(2).dirichlet(np.ones(small_vocab.size))
    expected = np.zeros(small_vocab.size)
    for word, count in zip(WORDS, word_counts):
        segmentations = list(enumerate_segmentations(word.encode()))
        likelihoods = np.array(
            [probabilities[segmentation].prod() for segmentation in segmentations]
        )
        for segmentation, posterior in zip(
            segmentations, likelihoods / likelihoods.sum()
        ):
            np.add.at(expected, segmentation, count * posterior)
    actual = Lattice(small_vocab, pa.array(WORDS)).expected_counts(
        np.log(probabilities), word_counts
    )
    assert actual == pytest.approx(expected)


def test_long_words_are_scored_without_truncation():
    byte_vocab = Vocabulary([])
    word_length = 40 * MAX_WORD_BYTES + 3
    actual = Lattice(byte_vocab, pa.array(["x" * word_length, "y"])).log_likelihoods(
        np.full((256, 1), -math.log(256))
    )
    assert actual.ravel() == pytest.approx(
        [-word_length * math.log(256), -math.log(256)]
    )


def test_unseen_documents_are_classified_on_full_text(spark, model):
    texts = {
        "THEY READ THE BOOKS WITH THE OTHERS": "en",
        "Die Bücher sind im Garten und bleiben kalt": "de",
        "Мы читали книги": "ru",
        "本を読みました": "ja",
        f"{EXAMPLES['en']} " * 300 + f"{EXAMPLES['de']} " * 900: "de",
    }
    actual = to_sorted_tuples(
        identify_languages(documents(spark, list(enumerate(texts))), model)
    )
    assert [(lang, score > 0.9) for _, lang, score in actual] == [
        (lang, True) for lang in texts.values()
    ]
    assert model.languages == sorted(EXAMPLES)
    assert np.exp(model.log_probabilities.astype(float)).sum(axis=0) == pytest.approx(
        1, abs=1e-4
    )


def test_edge_case_rows_get_predictions_and_only_texts_without_letters_are_undetermined(
    spark, model
):
    rows = [*make_edge_case_rows(), (500, "́́")]
    actual = to_sorted_tuples(identify_languages(documents(spark, rows), model))
    assert Counter((doc_id, lang == "und") for doc_id, lang, _ in actual) == Counter(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert all(
        score == 0 if lang == "und" else 0 <= score <= 1 for _, lang, score in actual
    )


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    df = documents(spark, list(enumerate([*EXAMPLES.values(), None, "1 2 3"])))
    assert filter_by_language(df, model).columns == df.columns
    assert to_sorted_tuples(filter_by_language(df, model).select("doc_id")) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert to_sorted_tuples(
        filter_by_language(df, model, languages=["de", "und"], min_score=0).select(
            "doc_id"
        )
    ) == [(1,)]


def test_unknown_language_scores_near_zero_and_is_rejected(
    spark, sample_dir, vocabulary
):
    sample_df = queries.read_table(spark, sample_dir)
    model = fit_languages(sample_df, vocabulary, iterations=2)
    unknown_df = documents(
        spark,
        list(
            enumerate(
                [EXAMPLES["ru"], EXAMPLES["ja"], "Wczoraj kupiłam żółty płaszcz."]
            )
        ),
    )
    actual = to_sorted_tuples(identify_languages(unknown_df, model))
    assert all(lang in model.languages and score < 0.01 for _, lang, score in actual)
    assert (
        filter_by_language(unknown_df, model).isEmpty()
        and filter_by_language(sample_df, model).count() == sample_df.count()
    )


def test_language_ties_break_alphabetically(spark, vocabulary):
    df = documents(spark, [(1, "same words", "b"), (2, "same words", "a")], SCHEMA)
    actual = identify_languages(df, fit_languages(df, vocabulary, iterations=1))
    assert to_sorted_tuples(actual) == [
        (1, "a", pytest.approx(0.5)),
        (2, "a", pytest.approx(0.5)),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, "words", None), (2, None, "en")]], ids=["no rows", "no examples"]
)
def test_model_without_training_examples_predicts_undetermined(spark, vocabulary, rows):
    unlabelled_df = documents(spark, rows, SCHEMA)
    empty_model = fit_languages(unlabelled_df, vocabulary)
    assert to_sorted_tuples(identify_languages(unlabelled_df, empty_model)) == [
        (doc_id, "und", 0) for doc_id, *_ in rows
    ]
    assert filter_by_language(unlabelled_df, empty_model).count() == len(rows) // 2


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, sample_documents, tmp_path
):
    predictions = queries.language_predictions(spark, sample_dir).toArrow()
    actual = records(predictions)
    held_out_ids = {
        doc_id
        for doc_id in sample_documents
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        len(actual) == len(sample_documents)
        and {row["doc_id"] for row in actual if row["held_out"]} == held_out_ids
    )
    is_correct = [
        row["lang_pred"] == sample_documents[row["doc_id"]]["lang"]
        for row in actual
        if row["held_out"]
    ]
    assert np.mean(is_correct) >= 0.97

    wrong_label = F.when(F.col("doc_id").isin(*held_out_ids), "xx").otherwise(
        F.col("lang")
    )
    relabelled_df = queries.read_table(spark, sample_dir).withColumns(
        {"lang": wrong_label, "source": F.lit("one")}
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_tables_equal(
        queries.language_predictions(spark, str(tmp_path)), predictions, absolute=1e-5
    )
