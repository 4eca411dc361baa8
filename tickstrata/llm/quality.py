"""Compute text quality metrics once per document and record rule failures as a bitmask in a ledger.

The ledger is much smaller than the corpus. Once it is stored, policies can be changed, compared and ablated
with bitwise operations, without rescanning the text. The metrics apply to any language that separates
words with spaces.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstrata.llm.rows import document_id, document_text, filter_by_computed_value
from tickstrata.operators.parallelism import repartition_small_scan

SYMBOLS = "#*$%&|<>"
SENTENCE_TERMINATORS = ".!?\"'”»)。！？"
WINDOW_WORDS = 8


class TextMetrics(NamedTuple):
    """Document-level counts. Characters are counted as code points, and blank lines are excluded."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_letters: int
    n_capitals: int
    n_lines: int
    n_dup_lines: int
    n_unfinished_lines: int
    n_repeat_words: int
    n_stutters: int
    top_word_count: int


@dataclass(frozen=True)
class Rule:
    """A quality rule with a ``fails`` predicate over text metrics. Stored ledgers depend on a stable ``bit``."""

    bit: int
    name: str
    fails: Callable[[Column], Column]


RULES = (
    Rule(0, "too_few_words", lambda m: m.n_words < 20),
    Rule(1, "repeated_passages", lambda m: 100 * m.n_repeat_words > 30 * m.n_words),
    Rule(2, "many_symbols", lambda m: 100 * m.n_symbols > 20 * m.n_words),
    Rule(3, "repeated_lines", lambda m: 100 * m.n_dup_lines > 50 * m.n_lines),
    Rule(
        4,
        "odd_word_length",
        lambda m: ~m.word_chars.between(2 * m.n_words, 15 * m.n_words),
    ),
    Rule(5, "few_letters", lambda m: 100 * m.n_letters < 40 * m.word_chars),
    Rule(6, "mostly_capitals", lambda m: 100 * m.n_capitals > 60 * m.n_letters),
    Rule(7, "one_word_dominates", lambda m: 100 * m.top_word_count > 35 * m.n_words),
    Rule(8, "stuttering", lambda m: 100 * m.n_stutters > 30 * m.n_words),
    Rule(9, "short", lambda m: m.n_words < 50),
    Rule(10, "unfinished_lines", lambda m: 100 * m.n_unfinished_lines > 50 * m.n_lines),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules, stored as a bitmask in ``mask``. A document is kept if it passes all of them."""

    version: int
    mask: int

    @classmethod
    def enforcing(
        cls, version: int, rule_names: Sequence[str], rules: Sequence[Rule] = RULES
    ) -> Policy:
        """Create a policy that enforces the named rules."""
        bits_by_name = {rule.name: rule.bit for rule in rules}
        if unknown_names := set(rule_names) - set(bits_by_name):
            raise ValueError(f"unknown rules: {sorted(unknown_names)}")
        return cls(version, sum(1 << bits_by_name[name] for name in set(rule_names)))

    def keeps(self, failure_mask: Column) -> Column:
        """Return whether a document with the given failure bitmask passes this policy."""
        return failure_mask.bitwiseAND(self.mask) == 0


_BASE_RULES = ("too_few_words", "repeated_passages")
_JUNK_RULES = (
    "many_symbols",
    "repeated_lines",
    "odd_word_length",
    "few_letters",
    "mostly_capitals",
    "one_word_dominates",
    "stuttering",
)
BASE = Policy.enforcing(1, _BASE_RULES)
STANDARD = Policy.enforcing(2, [*_BASE_RULES, *_JUNK_RULES])
STRICT = Policy.enforcing(3, [*_BASE_RULES, *_JUNK_RULES, "short", "unfinished_lines"])
POLICIES = {policy.version: policy for policy in (BASE, STANDARD, STRICT)}


def build_ledger(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, :class:`TextMetrics`, and ``failures`` and ``evaluated`` rule bitmasks.

    All metrics are 0 for null or empty text, so it fails only the length rules. Duplicate rows and rows with
    a null or duplicate ID each get an entry. Extra columns are ignored, and empty input produces empty output.
    """
    metrics_df = repartition_small_scan(documents.select(document_id(), "text")).select(
        "doc_id", _build_metrics_column().alias("measured")
    )
    return metrics_df.select(
        "doc_id",
        "measured.*",
        _build_failure_mask(F.col("measured"), rules).alias("failures"),
        F.lit(sum(1 << rule.bit for rule in rules)).cast("long").alias("evaluated"),
    )


def apply_policy(ledger_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add ``policy_version`` and ``kept`` columns. Fails if an entry was not evaluated against every policy rule."""
    all_rules_evaluated = F.col("evaluated").bitwiseAND(policy.mask) == policy.mask
    missing_rule_error = F.raise_error(
        f"the ledger was built without a rule of policy {policy.version}"
    )
    passes_policy = F.when(
        all_rules_evaluated, policy.keeps(F.col("failures"))
    ).otherwise(missing_rule_error)
    return ledger_df.withColumns(
        {"policy_version": F.lit(policy.version), "kept": passes_policy}
    )


def compute_ablations(
    ledger_df: DataFrame,
    policies: Sequence[Policy] = tuple(POLICIES.values()),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Compute failure and retention counts for each policy and rule.

    Retained documents and words are counted with the policy unchanged, with the rule enabled and with it
    disabled. The ledger is pre-aggregated by failure bitmask, so one scan covers all combinations.
    """
    ablation_cases = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule.name).alias("rule"),
            F.lit(policy.mask).cast("long").alias("mask"),
            F.lit(1 << rule.bit).cast("long").alias("flag"),
        )
        for policy in policies
        for rule in rules
    ]
    failure_mask = F.col("failures")
    policy_mask = F.col("mask")
    rule_flag = F.col("flag")
    variant_masks = {
        "kept": policy_mask,
        "kept_with": policy_mask.bitwiseOR(rule_flag),
        "kept_without": policy_mask.bitwiseAND(F.bitwise_not(rule_flag)),
    }

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    return (
        ledger_df.groupBy("failures")
        .agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))
        .select("*", F.inline(F.array(*ablation_cases)))
        .groupBy(
            "policy_version",
            "rule",
            (policy_mask.bitwiseAND(rule_flag) != 0).alias("enforced"),
        )
        .agg(
            sum_if("documents", failure_mask.bitwiseAND(rule_flag) != 0).alias(
                "documents_failing"
            ),
            *[
                sum_if(col_name, failure_mask.bitwiseAND(mask) == 0).alias(
                    f"{col_name}_{variant}"
                )
                for col_name in ("documents", "words")
                for variant, mask in variant_masks.items()
            ],
        )
    )


def filter_by_policy(
    documents: DataFrame, policy: Policy = STANDARD, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the rows that pass ``policy``, preserving all columns. Runs in a single pass without a shuffle."""
    return filter_by_computed_value(
        documents,
        _build_metrics_column(),
        lambda metrics: policy.keeps(_build_failure_mask(metrics, rules)),
    )


def _build_failure_mask(metrics: Column, rules: Sequence[Rule]) -> Column:
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    return sum(
        (F.when(rule.fails(metrics), 1 << rule.bit).otherwise(0) for rule in rules),
        F.lit(0).cast("long"),
    )


def _build_metrics_column() -> Column:
    """Build the metrics struct for ``text``. The UDF is marked nondeterministic so Spark does not duplicate it."""

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        metrics = np.array(
            [_compute_text_metrics(text.as_py()) for text in texts], np.int64
        ).reshape(-1, len(TextMetrics._fields))
        return pa.StructArray.from_arrays(list(metrics.T), TextMetrics._fields)

    schema = ", ".join(f"{name} long" for name in TextMetrics._fields)
    return F.arrow_udf(compute_batch_metrics, schema).asNondeterministic()(
        document_text().cast("binary")
    )


def _compute_text_metrics(text: bytes) -> TextMetrics:
    word_to_id: dict[bytes, int] = {}
    word_ids = np.fromiter(map(word_to_id.setdefault, text.split(), count()), np.int64)
    lines = [line for line in text.split(b"\n") if line.strip()]
    code_point_counts = np.bincount(
        np.frombuffer(text.decode().encode("utf-32-le"), "<u4")
    )
    code_points = np.flatnonzero(code_point_counts)
    char_counts = dict(
        zip(map(chr, code_points.tolist()), code_point_counts[code_points].tolist())
    )
    return TextMetrics(
        n_words=len(word_ids),
        word_chars=sum(
            frequency
            for char, frequency in char_counts.items()
            if char not in " \t\n\v\f\r"
        ),
        n_symbols=sum(char_counts.get(symbol, 0) for symbol in SYMBOLS),
        n_letters=sum(
            frequency for char, frequency in char_counts.items() if char.isalpha()
        ),
        n_capitals=sum(
            frequency for char, frequency in char_counts.items() if char.isupper()
        ),
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
        n_unfinished_lines=sum(
            line.rstrip().decode()[-1] not in SENTENCE_TERMINATORS for line in lines
        ),
        n_repeat_words=_count_words_in_repeated_windows(word_ids),
        n_stutters=np.count_nonzero(word_ids[1:] == word_ids[:-1]),
        top_word_count=np.bincount(word_ids).max(initial=0),
    )


def _count_words_in_repeated_windows(word_ids: np.ndarray) -> int:
    """Count the words covered by repeated n-grams of length ``WINDOW_WORDS``.

    Prefix doubling assigns collision-free IDs by combining the IDs of two shorter n-grams at each step.
    """
    if len(word_ids) <= WINDOW_WORDS:
        return 0
    ngram_ids, ngram_size = word_ids, 1
    while ngram_size < WINDOW_WORDS:
        step = min(ngram_size, WINDOW_WORDS - ngram_size)
        pair_keys = ngram_ids[:-step] * len(word_ids) + ngram_ids[step:]
        _, ngram_ids, ngram_counts = np.unique(
            pair_keys, return_inverse=True, return_counts=True
        )
        if len(ngram_counts) == len(ngram_ids):
            return 0
        ngram_size += step
    return np.count_nonzero(
        np.convolve(ngram_counts[ngram_ids] > 1, np.ones(WINDOW_WORDS, np.int8))
    )
