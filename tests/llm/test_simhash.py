import random

import numpy as np
import pytest
import xxhash

from playcast.llm import queries, simhash
from playcast.llm.components import connected_components
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_document_rows,
    make_edge_case_rows,
    split_on_whitespace,
    read_table_rows,
)
from tests.rows import collect_multiset, frame, collect_tuples


def compute_reference_simhash(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def cluster_brute_force(fingerprints, max_hamming_distance=4):
    component_ids = {}
    for root_id in sorted(fingerprints):
        frontier = [] if root_id in component_ids else [root_id]
        while frontier:
            component_ids |= dict.fromkeys(frontier, root_id)
            frontier = [
                candidate_id
                for candidate_id in fingerprints.keys() - component_ids.keys()
                if any(
                    (fingerprints[doc_id] ^ fingerprints[candidate_id]).bit_count()
                    <= max_hamming_distance
                    for doc_id in frontier
                )
            ]
    return component_ids


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def test_sample_clusters_match_brute_force(spark, sample):
    fingerprints = {
        row["doc_id"]: compute_reference_simhash(row["text"])
        for row in read_table_rows(sample, "documents")
    }
    component_ids = cluster_brute_force(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        sorted(collect_tuples(queries.near_duplicate_classes(spark, sample)))
        == expected
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = make_edge_case_rows(
        "two   words", "one two three four", "one two three four five"
    )
    fingerprints = {
        row["doc_id"]: compute_reference_simhash(row["text"]) for row in rows
    }
    component_ids = cluster_brute_force(
        {doc_id: fingerprints[doc_id] for doc_id in fingerprints if doc_id is not None}
    )
    expected = [
        {
            "id": doc_id,
            "print": to_signed_int64(fingerprints[doc_id]),
            "class": component_ids.get(doc_id),
        }
        for doc_id in (row["doc_id"] for row in rows)
    ]
    assert collect_multiset(
        simhash.find_near_duplicates(documents(spark, rows))
    ) == collect_multiset(expected)


@pytest.mark.parametrize("max_bucket", [16, 4096])
def test_clustering_handles_oversized_buckets_and_transitive_matches(spark, max_bucket):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    hot_bucket = [
        centre ^ sum(1 << bit for bit in rng.sample(range(22), 7)) for _ in range(150)
    ]
    dense_cluster = [~centre % 2**64 ^ rng.getrandbits(6) for _ in range(60)]
    chain = [(1 << length) - 1 for length in (0, 4, 8, 12, 16, 21, 25, 64)]
    fingerprints = dict(
        zip(
            rng.sample(range(999), 218), hot_bucket + dense_cluster + chain, strict=True
        )
    )
    rows = [
        {"doc_id": doc_id, "fingerprint": to_signed_int64(fingerprint)}
        for doc_id, fingerprint in fingerprints.items()
    ]
    fingerprints_df = frame(spark, "doc_id long, fingerprint long", rows)
    clusters_df = simhash.cluster_fingerprints(fingerprints_df, max_bucket=max_bucket)
    assert dict(
        collect_tuples(clusters_df, "doc_id", "component_id")
    ) == cluster_brute_force(fingerprints)


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((900, leaf) for leaf in range(500, 900)),
    ]
    edges_df = frame(
        spark,
        "node long, root long",
        [{"node": max(edge), "root": min(edge)} for edge in edges],
    )
    assert collect_multiset(connected_components(edges_df), "root") == {
        (0,): 199,
        (500,): 400,
    }


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(
    spark, tiny_batches
):
    rows = make_document_rows(["a b c d e", "A  b c d e", "other words", None, ""])
    docs_df = documents(spark, [*rows, rows[0], rows[1], {"text": "a b c d e"}])
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id") == {
        (0,): 1,
        (2,): 1,
        (3,): 1,
        (None,): 1,
    }
