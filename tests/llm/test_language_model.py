import math
from collections import Counter

import pytest

from playcast.llm import language_model, queries
from playcast.llm.language_model import LanguageModel
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_document_rows,
    make_edge_case_rows,
    random_texts,
    split_on_whitespace,
)
from tests.rows import collect_multiset, collect_dicts, collect_tuples

END_TOKEN = None
ROWS = make_edge_case_rows(*random_texts(1, 60))
TRAINING_ROWS = ROWS[::2]


def iter_ngrams_by_position(text, order):
    tokens = [END_TOKEN, *split_on_whitespace(ascii_lower(text)), END_TOKEN]
    for end in range(2, len(tokens) + 1):
        yield [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]


def compute_reference_scores(order):
    counts = Counter(
        ngram
        for row in TRAINING_ROWS
        for ngrams in iter_ngrams_by_position(row["text"], order)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def estimate_count(ngram):
        if len(ngram) == 1 or not counts[ngram]:
            return counts[ngram]
        bucket_midpoint = (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2
        return min(
            bucket_midpoint, estimate_count(ngram[1:]), estimate_count(ngram[:-1])
        )

    def score_text(text):
        ngrams_by_position = list(iter_ngrams_by_position(text, order))
        base_score = 0
        score = 0
        for unigram, *higher_order_ngrams in ngrams_by_position:
            probability = (counts[unigram] + 0.1) / (
                sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
            )
            base_score += math.log10(probability)
            for ngram in higher_order_ngrams:
                backoff_weight = 8 * max(estimate_count(ngram[:-1]), 1) ** 0.75
                probability = (estimate_count(ngram) + backoff_weight * probability) / (
                    estimate_count(ngram[:-1]) + backoff_weight
                )
            score += math.log10(probability)
        return (
            len(ngrams_by_position),
            sum(counts[ngrams[0]] > 0 for ngrams in ngrams_by_position),
            sum(unigram_counts),
            base_score,
            score,
        )

    return {row["doc_id"]: score_text(row["text"]) for row in ROWS}


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_without_false_positives(spark, order):
    model = LanguageModel.train(
        documents(spark, TRAINING_ROWS), order, probes=30, shard_bytes=2_000
    )
    actual = collect_tuples(model.score(documents(spark, ROWS)))
    expected = compute_reference_scores(order)
    assert len(actual) == len(ROWS)
    for doc_id, *scores in actual:
        assert scores == pytest.approx(expected[doc_id])


def test_scores_match_with_and_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_model, "LARGE_BLOCK_BYTES", 10_000)
    model = LanguageModel.train(
        documents(spark, TRAINING_ROWS), 3, probes=2, shard_bytes=2_000
    )
    docs_df = documents(spark, ROWS)
    assert collect_multiset(
        model.score(docs_df, max_broadcast_bytes=0)
    ) == collect_multiset(model.score(docs_df))


@pytest.mark.parametrize("bound", [0, 10**6])
def test_handles_empty_training_and_scoring_inputs(spark, bound):
    model = LanguageModel.train(documents(spark, []))
    for rows, expected in [
        ([], []),
        (make_document_rows(["a b"]), [(0, 3, 0, 0, 0.0, 0.0)]),
    ]:
        assert (
            collect_tuples(
                model.score(documents(spark, rows), max_broadcast_bytes=bound)
            )
            == expected
        )


def test_outperforms_unigram_baseline_on_held_out_texts(spark, sample):
    held_out_rows = collect_dicts(
        queries.language_model_scores(spark, sample).where("held_out")
    )
    assert sum(row["score"] > row["base_score"] for row in held_out_rows) > 0.9 * len(
        held_out_rows
    )
