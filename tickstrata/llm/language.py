"""Language identification using unigram models over a shared, fixed subword vocabulary.

Each language has its own token probabilities. The forward algorithm sums a word's likelihood over all
possible segmentations, so no language is constrained by another's tokenization. Words are lowercased
runs of letters with a leading space. The probabilities are fitted by expectation-maximisation (EM),
with each iteration running as a Spark job over distinct words and their counts.

Predictions also include an unknown-language class that uses the vocabulary's background probabilities.
It is never returned as the label, but when it fits a text best, the predicted language scores near 0.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstrata.llm.arrays import WordCache, slice_by_bytes
from tickstrata.llm.lattice import Lattice, Vocabulary
from tickstrata.llm.rows import (
    document_id,
    document_text,
    filter_by_computed_value,
    hash_to_uniform,
)
from tickstrata.operators.parallelism import repartition_small_scan
from tickstrata.sources.literal import literal_table
from tickstrata.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512
TEXTS_PER_LANGUAGE = 2000
ITERATIONS = 4
MIN_SCORE = 0.5

# Interpolation weight of the token distribution pooled across all languages.
_POOLED_WEIGHT = 0.01
_UNKNOWN_PRIOR = 0.01
_LATTICE_BYTES = 256 << 10
_LATTICE_CELLS = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the ``languages``, their log priors, and log P(token | language) with one row per token."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame for storage, with one row per language."""
        rows = list(zip(self.languages, self.log_priors, self.log_probabilities.T))
        return literal_table(
            spark, rows, "lang string, log_prior double, log_probabilities array<float>"
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame, vocabulary: Vocabulary) -> LanguageModel:
        """Load a model from :meth:`to_frame` output. ``vocabulary`` must be the one used for training."""
        table = model_df.orderBy("lang").toArrow()
        log_probabilities = (
            pc.list_flatten(table["log_probabilities"])
            .to_numpy()
            .reshape(len(table), vocabulary.size)
        )
        return cls(
            vocabulary,
            table["lang"].to_pylist(),
            table["log_prior"].to_numpy(),
            log_probabilities.T.copy(),
        )


def fit_languages(
    training_df: DataFrame,
    vocabulary: Vocabulary,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    iterations: int = ITERATIONS,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, hash-sampling up to about ``texts_per_language`` full texts per label.

    Duplicate texts count once. Rows with a null label or no letters are ignored; if no rows remain, the
    model has no languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    examples = training_df.select(
        F.col("lang").cast("string").alias("lang"), document_text()
    )
    examples = examples.filter(F.isnotnull("lang") & _has_letter())
    counts_df = examples.groupBy("lang").agg(F.approx_count_distinct("text"))
    text_counts = dict(counts_df.orderBy("lang").limit(MAX_LANGUAGES + 1).collect())
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    log_probabilities = np.full(
        (vocabulary.size, len(text_counts)), -np.log(vocabulary.size), np.float32
    )
    if text_counts:
        word_counts = _sample_word_counts(examples, text_counts, texts_per_language)
        for _ in range(iterations):
            log_probabilities = _run_em_step(word_counts, vocabulary, log_probabilities)
    class_counts = np.array(list(text_counts.values()), float)
    return LanguageModel(
        vocabulary,
        list(text_counts),
        np.log(class_counts / class_counts.sum()),
        log_probabilities,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its full text.

    Returns ``doc_id``, the most likely language as ``lang_pred``, and its probability as ``score``.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has no
    languages. Ties are broken alphabetically. Every row is scored, including duplicate rows and those with
    null or duplicate IDs. Extra columns are ignored, and empty input produces empty output.
    """
    texts = repartition_small_scan(documents.select(document_id(), "text"))
    return texts.select("doc_id", _predict_language(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` (default: any) with a score of at least ``min_score``.

    All columns are preserved. If the model has no languages and ``languages`` is ``None``, every row whose
    text contains a letter is kept.
    """
    if not model.languages and languages is None:
        return documents.filter(_has_letter())
    allowed = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    return filter_by_computed_value(
        documents,
        _predict_language(model),
        lambda pred: pred.lang_pred.isin(allowed) & (pred.score >= min_score),
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_word_counts(
    examples: DataFrame, text_counts: dict[str, int], texts_per_language: int
) -> DataFrame:
    """Sample the texts and count ``occurrences`` per ``language`` index and ``word``."""
    language_index = (
        F.array_position(F.lit(list(text_counts)), F.col("lang")) - 1
    ).cast("int")
    fraction = F.get(
        F.lit([texts_per_language / total for total in text_counts.values()]),
        F.col("language"),
    )
    sample = (
        examples.select(language_index.alias("language"), "text")
        .filter(hash_to_uniform("text") < fraction)
        .distinct()
    )
    partial_counts = sample.mapInArrow(
        _count_words, "language int, word string, occurrences long"
    )
    return materialize(
        partial_counts.groupBy("language", "word").agg(
            F.sum("occurrences").alias("occurrences")
        )
    )


def _run_em_step(
    words: DataFrame, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration, collecting at most one count per token and language to the driver."""
    e_step = partial(
        _compute_expected_counts,
        vocabulary=vocabulary,
        log_probabilities=log_probabilities,
    )
    partial_counts = words.mapInArrow(e_step, "piece long, language long, uses double")
    totals = (
        partial_counts.groupBy("piece", "language")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros(log_probabilities.shape)
    counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    n_tokens = counts.sum(axis=0)
    n_distinct = np.minimum(counts, 1).sum(axis=0)
    frequencies = counts / np.maximum(n_tokens, 1)
    interpolated = (
        1 - _POOLED_WEIGHT
    ) * frequencies + _POOLED_WEIGHT * frequencies.mean(axis=1, keepdims=True)
    # Witten-Bell smoothing: estimate the probability of unseen tokens from the observed rate of new tokens.
    unseen_mass = (n_distinct + 1) / (n_tokens + n_distinct + 1)
    return np.log(
        (1 - unseen_mass) * interpolated + unseen_mass * vocabulary.background[:, None]
    ).astype(np.float32)


def _predict_language(model: LanguageModel) -> Column:
    """Predict the language of ``text``. The UDF is marked nondeterministic so Spark does not duplicate the call."""

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extended_model = _with_unknown_language(model)
        cache = WordCache(partial(_score_words, model=extended_model))
        for texts in batches:
            yield from (
                _predict_batch(texts[span], extended_model, cache)
                for span in slice_by_bytes(texts)
            )

    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    return F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()(
        document_text()
    )


def _with_unknown_language(model: LanguageModel) -> LanguageModel:
    log_background = np.log(model.vocabulary.background, dtype=np.float32)[:, None]
    languages = [*model.languages, UNDETERMINED]
    log_priors = np.append(model.log_priors, np.log(_UNKNOWN_PRIOR))
    return LanguageModel(
        model.vocabulary,
        languages,
        log_priors,
        np.hstack([model.log_probabilities, log_background]),
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split the texts into lowercase words, returning the words and the index of each word's source text."""
    splits = pc.split_pattern_regex(
        pc.utf8_lower(texts.cast(pa.string())), r"[^\pL\pM]+"
    )
    is_word = pc.not_equal(splits.flatten(), "")
    return (
        splits.flatten().filter(is_word),
        splits.value_parent_indices().filter(is_word).to_numpy(),
    )


def _build_lattices(
    words: pa.Array, vocabulary: Vocabulary, languages: int = 1
) -> Iterator[tuple[slice, Lattice]]:
    prefixed_words = pc.utf8_replace_slice(words, 0, 0, " ")
    for span in slice_by_bytes(
        prefixed_words, min(_LATTICE_BYTES, _LATTICE_CELLS // languages)
    ):
        yield span, Lattice(vocabulary, prefixed_words[span])


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for span in slice_by_bytes(batch["text"]):
            words, occurrences = _words(batch["text"][span])[0].value_counts().flatten()
            languages = np.full(len(words), language, np.int32)
            yield pa.record_batch(
                {"language": languages, "word": words, "occurrences": occurrences}
            )


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    log_probabilities: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        language_log_probs = log_probabilities[:, language].astype(float)
        occurrences = batch["occurrences"].to_numpy()
        for span, lattice in _build_lattices(batch["word"], vocabulary):
            counts = lattice.expected_counts(language_log_probs, occurrences[span])
            token_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "piece": token_ids,
                    "language": np.full(len(token_ids), language),
                    "uses": counts[token_ids],
                }
            )


def _score_words(words: pa.Array, model: LanguageModel) -> pa.Array:
    scores = np.empty((len(words), len(model.languages)), np.float32)
    for span, lattice in _build_lattices(words, model.vocabulary, len(model.languages)):
        scores[span] = lattice.log_likelihoods(model.log_probabilities)
    return pa.FixedSizeListArray.from_arrays(scores.ravel(), len(model.languages))


def _predict_batch(texts: pa.Array, model: LanguageModel, cache: WordCache) -> pa.Array:
    """Predict a language and score for each text. The model's last language must be the unknown class."""
    words, text_indices = _words(texts)
    cached_scores, positions = cache.look_up(words)
    scores_by_language = (
        cached_scores.flatten().to_numpy().reshape(-1, len(model.languages)).T
    )
    logits = np.stack(
        [
            np.bincount(text_indices, scores[positions], len(texts))
            for scores in scores_by_language
        ],
        axis=1,
    )
    logits = logits + model.log_priors
    labels = pa.array(model.languages).take(logits[:, :-1].argmax(axis=1))
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    score = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
    has_letter = pc.match_substring_regex(texts, r"\pL")
    fields = [
        pc.if_else(has_letter, labels, UNDETERMINED),
        pc.if_else(has_letter, score, 0.0),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])
