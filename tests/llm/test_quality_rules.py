from collections import Counter

import pytest

from playcast.llm import quality_rules, queries
from playcast.llm.quality_rules import MINIMAL, STANDARD, STRICT, Policy
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    random_texts,
    split_on_whitespace,
    read_table_rows,
)
from tests.rows import collect_dicts, collect_tuples

WORDS = [f"{a}{b}rd" for a in "bcdfghjklm" for b in "aeiouy"]
LINES = [" ".join(WORDS[start : start + 6]) for start in range(0, 60, 6)]

# Synthetic low-quality texts, keyed by the rule that each one is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:49]),
    "repeated_phrases": " ".join(WORDS * 2),
    "odd_word_length": " ".join(word * 5 for word in WORDS),
    "many_symbols": " #".join(WORDS),
    "many_digits": "123 ".join(WORDS),
    "few_letter_words": " ".join(
        f"{word} {'+-~='[n % 4]}" for n, word in enumerate(WORDS)
    ),
    "one_word_dominates": " spam ".join(WORDS),
    "bullet_list": "\n".join(f"- {line}" for line in LINES),
    "trailing_off": "...\n".join(LINES),
    "shouting": " ".join(WORDS).upper(),
    "damaged_encoding": "� ".join(WORDS),
    "overlong_word": " ".join([*WORDS, *(word[::-1] for word in WORDS), "x" * 1001]),
}


def compute_reference_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


def test_metrics_match_reference(spark):
    rows = make_edge_case_rows(
        *random_texts(10, 150, vocabulary=3), *random_texts(11, 50) * 2
    )
    expected = [compute_reference_metrics(row["text"]) for row in rows]
    assert (
        collect_dicts(
            quality_rules.evaluate(documents(spark, rows)).select(*expected[0])
        )
        == expected
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    texts = [*LOW_QUALITY_TEXTS.values(), "\n".join(LINES), None, "A SHOUT AT YOU ALL"]
    docs_df = documents(spark, make_document_rows(texts))
    return quality_rules.write_metrics(
        docs_df, f"{tmp_path_factory.mktemp('quality')}/ledger"
    )


def test_each_low_quality_text_fails_only_its_rule(ledger):
    failed_rules = collect_tuples(
        quality_rules.apply_policy(ledger, STRICT).orderBy("doc_id"), "failed_rules"
    )
    expected = [
        *([rule] for rule in LOW_QUALITY_TEXTS),
        [],
        ["too_short"],
        ["too_short", "shouting"],
    ]
    assert [rules for (rules,) in failed_rules] == expected


def test_ablation_reports_marginal_effect_of_each_rule(ledger):
    columns = [
        "documents_failing",
        "documents_regained",
        "documents_lost",
        "words_regained",
    ]
    rows = collect_tuples(quality_rules.ablation(ledger, STANDARD), "rule", *columns)
    counts_by_rule = {rule: counts for rule, *counts in rows}
    assert counts_by_rule.keys() == quality_rules.RULES.keys()
    assert counts_by_rule["too_short"] == [3, 2, 0, 49]
    assert counts_by_rule["shouting"] == [2, 1, 0, 60]
    assert counts_by_rule["overlong_word"] == [1, 0, 1, 0]


def test_compares_policies_from_stored_metrics(ledger):
    comparison_df = quality_rules.compare_policies(ledger, STANDARD, [MINIMAL, STRICT])
    actual = collect_tuples(
        comparison_df, "policy", "documents_kept", "documents_gained", "documents_lost"
    )
    assert sorted(actual) == [("minimal-1", 11, 9, 0), ("strict-1", 1, 0, 1)]
    with pytest.raises(ValueError, match="no rules named"):
        Policy("typo-1", ("too_shrot",))


def test_standard_policy_agrees_with_sample_labels(spark, sample):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample, "labels")
    }
    results = collect_dicts(
        queries.quality_verdicts(spark, sample).where("n_words >= 50")
    )
    assert not any(row["kept"] and row["base_failed"] for row in results)
    label_matches = [
        row["kept"] == labels[row["doc_id"]]
        for row in results
        if row["doc_id"] in labels
    ]
    assert sum(label_matches) > 0.95 * len(label_matches)
