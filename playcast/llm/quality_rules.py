"""Heuristic quality rules, evaluated into a metrics table with a failure bitmask.

The texts are scanned once. The table stores each document's metrics and one bit per failed rule.
A policy is a mask over these bits, so applying a new policy, comparing policies, or running a
rule ablation needs only bitwise aggregates over the table, without rereading the text.

Words are split on ASCII whitespace. Lines are split on ``\\n``, and blank lines are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.llm.arrays import (
    to_struct_array,
    parent_indices,
    reduce_lists,
    run_start_mask,
    sort_with_indices,
)
from playcast.llm.tasks import apply_text_udf
from playcast.llm.words import WHITE_SPACE, Words, split_words

METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "longest_word": "code points in the longest word",
    "n_symbols": "characters among #*$%&|<>",
    "n_digits": "characters 0-9",
    "n_damaged": "replacement characters, U+FFFD",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words of two or more characters whose letters are all capitals",
    "n_top_word": "uses of the most frequent word",
    "n_repeat_words": "words in a run of three that occurs twice or more, the first time included",
    "n_lines": "lines",
    "line_chars": "code points in lines",
    "n_dup_lines": "lines equal to an earlier one",
    "dup_line_chars": "code points in these",
    "n_bullet_lines": "lines that begin with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}

# Failure condition per rule. A rule's position determines its bit, so append new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "many_digits": "100 * n_digits > 30 * word_chars",
    "few_letter_words": "100 * n_letter_words < 70 * n_words",
    "one_word_dominates": "100 * n_top_word > 30 * n_words",
    "mostly_repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "shouting": "100 * n_capital_words > 50 * n_words",
    "damaged_encoding": "100 * n_damaged > word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "repeated_line_text": "100 * dup_line_chars > 20 * line_chars",
    "overlong_word": "longest_word > 1000",
    "too_long": "n_words > 100000",
}

_RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """Rejects documents that fail any of ``rules``. Changing a policy needs a new ``version``."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(f"there are no rules named {sorted(unknown)}")

    def extended(self, version: str, *rules: str) -> Policy:
        """Return a new version of this policy that also enforces ``rules``."""
        return Policy(version, (*self.rules, *rules))

    def failures(self) -> Column:
        """Return ``failed_bits`` masked to this policy's rules."""
        return F.col("failed_bits").bitwiseAND(
            sum(_RULE_BITS[rule] for rule in set(self.rules))
        )

    def keeps(self) -> Column:
        """Return a predicate that is true for documents that pass this policy."""
        return self.failures() == 0


MINIMAL = Policy("minimal-1", ("too_short", "repeated_phrases"))
STANDARD = MINIMAL.extended(
    "standard-1",
    "odd_word_length",
    "many_symbols",
    "many_digits",
    "few_letter_words",
    "one_word_dominates",
    "mostly_repeated_lines",
    "bullet_list",
    "trailing_off",
    "shouting",
    "damaged_encoding",
)
STRICT = STANDARD.extended(
    "strict-1", "repeated_lines", "repeated_line_text", "overlong_word", "too_long"
)


def _group_keys_by_text(
    keys: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal ``keys`` per text, and a mask of the group starts."""
    keys, order = sort_with_indices(keys)
    return order, run_start_mask(keys) | run_start_mask(text_ids[order])


def _measure_repetition(
    words: Words, codes: np.ndarray, vocab_size: int
) -> dict[str, np.ndarray]:
    text_ids = parent_indices(words.bounds)
    order, is_first = _group_keys_by_text(codes, text_ids)
    top_counts = np.zeros(len(words.sizes), np.int64)
    np.maximum.at(
        top_counts,
        text_ids[order[is_first]],
        np.diff(np.flatnonzero(np.append(is_first, True))),
    )

    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigrams = codes[starts] * vocab_size + codes[starts + 1]
    order, is_first = _group_keys_by_text(bigrams, text_ids[starts])
    # A repeated trigram must start with a repeated bigram.
    is_candidate = ~(is_first & np.roll(is_first, -1))
    starts = starts[order[is_candidate]]
    bigrams = is_first.cumsum()[is_candidate]
    order, is_first = _group_keys_by_text(
        bigrams * vocab_size + codes[starts + 2], text_ids[starts]
    )
    starts = starts[order[~(is_first & np.roll(is_first, -1))]]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return {
        "n_top_word": top_counts,
        "n_repeat_words": reduce_lists(is_repeated, words.bounds),
    }


def _measure_words(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    codes, vocabulary = words.coded()

    def aggregate(per_word: pa.Array, reducer: np.ufunc = np.add) -> np.ndarray:
        return reduce_lists(
            per_word.to_numpy(zero_copy_only=False)[codes], words.bounds, reducer
        )

    lengths = pc.utf8_length(vocabulary)
    return _measure_repetition(words, codes, len(vocabulary)) | {
        "n_words": words.sizes,
        "word_chars": aggregate(lengths),
        "longest_word": aggregate(lengths, np.maximum),
        "n_symbols": aggregate(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_digits": aggregate(pc.count_substring_regex(vocabulary, "[0-9]")),
        "n_damaged": aggregate(pc.count_substring(vocabulary, "�")),
        "n_letter_words": aggregate(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_capital_words": aggregate(
            pc.and_(pc.utf8_is_upper(vocabulary), pc.greater(lengths, 1))
        ),
    }


def _measure_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = split_words(texts, b"\n")
    trimmed = pc.ascii_trim(lines.spellings, WHITE_SPACE.decode())
    has_word = pc.binary_length(trimmed).to_numpy() > 0
    lengths = pc.utf8_length(lines.spellings).to_numpy()
    order, is_first = _group_keys_by_text(
        lines.coded()[0], parent_indices(lines.bounds)
    )
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order] = ~is_first

    def aggregate(per_line: np.ndarray | pa.Array | int) -> np.ndarray:
        return reduce_lists(np.asarray(per_line) * has_word, lines.bounds)

    return {
        "n_lines": aggregate(1),
        "line_chars": aggregate(lengths),
        "n_dup_lines": aggregate(is_duplicate),
        "dup_line_chars": aggregate(is_duplicate * lengths),
        "n_bullet_lines": aggregate(pc.match_substring_regex(trimmed, "^[-*•‣◦▪●]")),
        "n_ellipsis_lines": aggregate(
            pc.or_(pc.ends_with(trimmed, "..."), pc.ends_with(trimmed, "…"))
        ),
    }


def evaluate(docs: DataFrame) -> DataFrame:
    """Return the metrics table for ``docs``: ``doc_id``, the ``METRICS`` and ``failed_bits``.

    A text without words has zero for every metric and fails only ``too_short``.
    """

    def compute_metrics(texts: pa.Array) -> pa.StructArray:
        metrics = _measure_words(texts) | _measure_lines(texts)
        return to_struct_array(**{name: metrics[name] for name in METRICS})

    schema = ", ".join(f"{name} long" for name in METRICS)
    metrics_df = docs.select(
        "doc_id", apply_text_udf(compute_metrics, schema).alias("measured")
    )
    failed_bits = sum(
        F.expr(condition).cast("long") * _RULE_BITS[name]
        for name, condition in RULES.items()
    )
    return metrics_df.select("doc_id", "measured.*").withColumn(
        "failed_bits", failed_bits
    )


def write_metrics(docs: DataFrame, folder: str) -> DataFrame:
    """Write the metrics table for ``docs`` as Parquet to a new ``folder`` and read it back."""
    metrics_df = evaluate(docs)
    metrics_df.write.parquet(folder)
    return docs.sparkSession.read.schema(metrics_df.schema).parquet(folder)


def apply_policy(metrics_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the columns ``policy`` (its version), ``kept`` and ``failed_rules`` (rule names)."""
    failed_rules = [
        F.when(policy.failures().bitwiseAND(bit) != 0, name)
        for name, bit in _RULE_BITS.items()
    ]
    return metrics_df.withColumns(
        {
            "policy": F.lit(policy.version),
            "kept": policy.keeps(),
            "failed_rules": F.array_compact(F.array(*failed_rules)),
        }
    )


def _count_by_condition(
    metrics_df: DataFrame, cases: Column, conditions: dict[str, Column]
) -> DataFrame:
    """Count the documents and words that match each condition, for each of the ``cases``."""
    bitmask_counts = metrics_df.groupBy("failed_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    agg_exprs = [
        F.sum(F.col(unit) * condition.cast("long")).alias(f"{unit}_{name}")
        for name, condition in conditions.items()
        for unit in ("documents", "words")
    ]
    return bitmask_counts.select("*", F.inline(cases)).groupBy("name").agg(*agg_exprs)


def ablation(metrics_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Count the documents and words that fail each ``rule``, and those affected by toggling it.

    The ``_regained`` columns count what would be kept if the rule were removed from the policy.
    The ``_lost`` columns count what would be rejected if it were added.
    """
    rules = [
        F.struct(F.lit(name).alias("name"), F.lit(bit).alias("bit"))
        for name, bit in _RULE_BITS.items()
    ]
    fails_rule = F.col("failed_bits").bitwiseAND(F.col("bit")) != 0
    conditions = {
        "failing": fails_rule,
        "regained": policy.failures() == F.col("bit"),
        "lost": fails_rule & policy.keeps(),
    }
    return _count_by_condition(
        metrics_df, F.array(*rules), conditions
    ).withColumnRenamed("name", "rule")


def compare_policies(
    metrics_df: DataFrame, baseline: Policy, candidates: Sequence[Policy]
) -> DataFrame:
    """Count the documents and words each candidate keeps, gains and loses versus ``baseline``."""
    results = [
        F.struct(F.lit(p.version).alias("name"), p.keeps().alias("kept"))
        for p in candidates
    ]
    is_kept = F.col("kept")
    conditions = {
        "kept": is_kept,
        "gained": is_kept & ~baseline.keeps(),
        "lost": ~is_kept & baseline.keeps(),
    }
    return _count_by_condition(
        metrics_df, F.array(*results), conditions
    ).withColumnRenamed("name", "policy")
