"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

import hashlib
import re
from collections import defaultdict

import pytest

from playcast.llm import decontamination, queries
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_document_rows,
    make_edge_case_rows,
    random_texts,
    read_table_rows,
)
from tests.rows import collect_multiset, frame, collect_tuples

ITEMS_SCHEMA = "item_id long, text string, spans string"


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", ascii_lower(text))


def find_overlaps_brute_force(rows, items, ngram_size):
    item_ids_by_ngram = defaultdict(set)
    for item in items:
        words = tokenize_words(item["text"])
        item_id = "" if item["item_id"] is None else str(item["item_id"])
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for row in rows:
        words, matched_positions, matched_item_ids = (
            tokenize_words(row["text"]),
            set(),
            set(),
        )
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        boundaries = sorted(
            matched_positions ^ {position + 1 for position in matched_positions}
        )
        spans = [
            {"start": a, "end": b}
            for a, b in zip(boundaries[::2], boundaries[1::2], strict=True)
        ]
        yield row["doc_id"], len(words), len(matched_positions), spans, sorted(
            matched_item_ids
        )


@pytest.mark.parametrize("max_broadcast_bytes", [500, 10**6])
def test_overlaps_match_brute_force(spark, max_broadcast_bytes):
    rows = make_edge_case_rows(
        *random_texts(12, 80, vocabulary=5), "ends with half", "a phrase begins"
    )
    texts = [
        *random_texts(12, 40, vocabulary=5, longest=14)[5:],
        None,
        "?!",
        "SAME",
        "école 漢字",
    ]
    texts += ["half a phrase", "w1 w4 w9 w16 w25", "w1 w4 w9 w16 w25", "ÉCOLE école"]
    items = [{"item_id": n % 37 or None, "text": text} for n, text in enumerate(texts)]
    index = decontamination.build_index(documents(spark, rows), shard_bytes=1_500)
    overlaps_df = decontamination.find_passages(
        index, frame(spark, ITEMS_SCHEMA, items), 4, max_broadcast_bytes
    )
    assert sorted(collect_tuples(overlaps_df), key=str) == sorted(
        find_overlaps_brute_force(rows, items, 4), key=str
    )


def test_sample_overlaps_match_brute_force(spark, sample):
    reference_overlaps = find_overlaps_brute_force(
        read_table_rows(sample, "documents"), read_table_rows(sample, "benchmark"), 10
    )
    expected = []
    for *counts, spans, item_ids in reference_overlaps:
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append((*counts, len(item_ids), digest, bool(item_ids), len(spans)))
    assert any(row[2] for row in expected)
    assert sorted(collect_tuples(queries.benchmark_overlaps(spark, sample))) == sorted(
        expected
    )


def test_removes_contaminated_passages_or_drops_documents(spark):
    rows = make_document_rows(
        ["Ça: what is, TWO? what is two! Bien. What is two", "what is three", None]
    )
    docs_df = documents(spark, [*rows, rows[0], {"text": "what is two"}])
    benchmark_df = frame(spark, ITEMS_SCHEMA, [{"item_id": 1, "text": "What is two?"}])
    cleaned_df = decontamination.remove_passages(docs_df, benchmark_df)
    assert cleaned_df.columns == docs_df.columns
    assert collect_multiset(cleaned_df, "text") == {
        ("Ça: ! Bien. ",): 2,
        ("what is three",): 1,
        (None,): 1,
        ("",): 1,
    }
    assert (
        sorted(collect_tuples(decontamination.drop_contaminated(docs_df, benchmark_df)))
        == collect_tuples(docs_df)[1:3]
    )
    assert (
        decontamination.drop_contaminated(
            docs_df, frame(spark, ITEMS_SCHEMA, [])
        ).count()
        == 5
    )
