"""Near-duplicate clustering with SimHash and covering locality-sensitive hashing (LSH).

Fingerprints match if their Hamming distance is at most ``radius``. Covering masks (Pagh, 2016)
give each bit a non-zero label of ``radius + 1`` bits, and use one table per non-zero vector of
that length, keyed by the bits whose label has odd parity with it. Any ``radius`` labels have even
parity with some vector, so every matching pair shares a bucket: there are no false negatives.

Exact duplicates share a fingerprint and are indexed once. An oversized bucket is split by covering
its unmasked bits, which halves their number. Buckets emit a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    reduce_lists,
    run_start_mask,
    to_string_buffers,
    rebatch_by_run,
)
from playcast.llm.components import connected_components, union_components
from playcast.llm.storage import shuffle_partitions
from playcast.llm.tasks import broadcast_if_small, apply_text_udf
from playcast.llm.words import split_words
from playcast.operators.joins import join_summary
from playcast.operators.ranking import first_per_group
from playcast.session import checkpoint

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
MAX_BUCKET_SIZE = 4096

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 of each shingle of ``shingle_words`` words, and the per-text offsets.

    Words are split on ASCII whitespace, ASCII-lowercased and joined with a single space. A text
    with fewer words yields one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes, offsets = to_string_buffers(words.spellings)
    joined_bytes = np.insert(
        np.frombuffer(word_bytes, np.uint8), offsets[1:], ord(" ")
    ).tobytes()
    offsets = offsets + np.arange(len(offsets))

    widths = np.minimum(words.sizes, shingle_words)
    shingle_counts = np.where(widths > 0, words.sizes - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = offsets[first_words]
    ends = offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    hashes = np.empty(len(first_words), np.uint64)
    for batch_start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        spans = zip(starts[batch].tolist(), ends[batch].tolist(), strict=True)
        shingles = [joined_bytes[start:end] for start, end in spans]
        hashes[batch] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
    return hashes, sizes_to_offsets(shingle_counts)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the bits set in over half of the shingle hashes."""

    def compute_simhash(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_hashes(texts, shingle_words)
        fingerprints = np.zeros(len(texts), np.uint64)
        for shift in range(0, 64, 8):
            hash_bytes = (hashes >> shift).astype(np.uint8)
            for bit in range(8):
                bit_counts = reduce_lists(
                    hash_bytes >> bit & 1, offsets, dtype=np.uint32
                )
                fingerprints |= (bit_counts > np.diff(offsets) // 2).astype(
                    np.uint64
                ) << (shift + bit)
        return pa.array(fingerprints.view(np.int64))

    return docs.select(
        "doc_id", apply_text_udf(compute_simhash, "long").alias("fingerprint")
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit covering masks that extend ``base_mask``.

    For any ``radius`` bits outside ``base_mask``, at least one mask excludes all of them.
    """
    vectors = range(1, 2 << radius)
    # Assign odd-weight labels first, so that every mask gains bits even when few are free.
    labels = sorted(
        vectors, key=lambda label: (label.bit_count() % 2 == 0, label.bit_count())
    )
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    bit_labels = [(bit, labels[i % len(labels)]) for i, bit in enumerate(free_bits)]
    masks = (
        base_mask
        | sum(1 << bit for bit, label in bit_labels if (label & vector).bit_count() % 2)
        for vector in vectors
    )
    return [(mask + 2**63) % 2**64 - 2**63 for mask in masks]


def _build_candidate_buckets(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Assign distinct ``fingerprints`` to LSH buckets of 2 to ``max_bucket`` entries.

    Every pair within Hamming distance ``radius`` shares at least one bucket.
    """

    def refine_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        refined = np.array(
            [covering_masks(radius, mask) for mask in encoded.dictionary.to_pylist()]
        )
        offsets = refined.shape[1] * np.arange(len(refined) + 1)
        return to_list_array(refined.ravel(), offsets).take(encoded.indices)

    bucket_key = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    entries = fingerprints.withColumn(
        "mask", F.explode(F.lit(np.array(covering_masks(radius))))
    )
    bucket_dfs = []
    while True:
        entries = entries.withColumn("bucket", bucket_key)
        bucket_sizes = entries.groupBy("bucket").count().where(F.col("count") > 1)
        candidates = checkpoint(
            join_summary(entries, bucket_sizes, ["bucket"], "inner")
        )
        bucket_dfs.append(candidates.where(F.col("count") <= max_bucket))
        oversized = candidates.where(F.col("count") > max_bucket)
        if not oversized.count():
            return reduce(DataFrame.union, bucket_dfs).select(
                "bucket", "fingerprint", "node"
            )
        refined_mask = F.explode(F.arrow_udf(refine_masks, "array<long>")("mask"))
        entries = oversized.select(
            "fingerprint", "node", refined_mask.alias("mask")
        ).distinct()


def _spanning_edges(buckets: DataFrame, radius: int) -> DataFrame:
    """Return (``node``, ``root``) edges that span the matching pairs in ``buckets``."""

    def find_bucket_starts(batch: pa.RecordBatch) -> np.ndarray:
        return np.flatnonzero(run_start_mask(batch["bucket"].to_numpy()))[1:]

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_run(batches, find_bucket_starts):
            bucket_keys, fingerprints, ids = (
                column.to_numpy(zero_copy_only=False) for column in batch
            )
            _, first_indices, nodes = np.unique(
                ids, return_index=True, return_inverse=True
            )
            bucket_ends = np.searchsorted(bucket_keys, bucket_keys, side="right")
            roots = np.arange(len(first_indices))
            rows = np.arange(len(batch))
            for offset in count(1):
                rows = rows[rows + offset < bucket_ends[rows]]
                if not len(rows):
                    break
                diff_bits = (fingerprints[rows] ^ fingerprints[rows + offset]).view(
                    np.uint64
                )
                matches = rows[np.bitwise_count(diff_bits) <= radius]
                roots = union_components(roots, nodes[matches], nodes[matches + offset])
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            node_ids = batch["node"].take(first_indices)
            yield pa.record_batch(
                {
                    "node": node_ids.take(non_roots),
                    "root": node_ids.take(roots[non_roots]),
                }
            )

    id_type = dict(buckets.dtypes)["node"]
    sorted_buckets = buckets.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_buckets.mapInArrow(build_edges, f"node {id_type}, root {id_type}")


def cluster_fingerprints(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id``: the smallest ``doc_id`` in each row's connected component.

    ``max_bucket`` limits how many fingerprints a task compares at once and does not affect the
    result. A row with a null ``doc_id`` matches nothing and gets a null ``component_id``.
    """
    if max_bucket < 1 << radius:
        raise ValueError(f"a bucket must be able to hold {1 << radius} fingerprints")
    fingerprints = checkpoint(fingerprints.select("doc_id", "fingerprint"))
    has_id = F.col("doc_id").isNotNull()
    nodes = (
        fingerprints.where(has_id)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    # Repartition to keep parallelism: the data is small, but each row is exploded per LSH table.
    nodes = checkpoint(
        nodes.repartition(shuffle_partitions(fingerprints.sparkSession), "node")
    )
    roots = connected_components(
        _spanning_edges(_build_candidate_buckets(nodes, radius, max_bucket), radius)
    )
    clusters = nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("least")
    )
    return fingerprints.join(clusters, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(has_id, F.col("least")).alias("component_id")
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``; see ``cluster_fingerprints``.

    A text without words has a fingerprint of zero and is clustered like any other.
    """
    return cluster_fingerprints(compute_fingerprints(docs, shingle_words), radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each cluster, and all with a null id.

    Rows that share a retained id are deduplicated to the one whose text sorts first.
    """
    is_canonical = F.col("doc_id") == F.col("component_id")
    id_summary = (
        find_near_duplicates(docs, shingle_words, radius)
        .groupBy("doc_id")
        .agg(F.bool_or(is_canonical).alias("kept"), F.count("*").alias("n"))
    )
    duplicate_ids = checkpoint(id_summary.where(~F.col("kept") | (F.col("n") > 1)))
    rows_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    deduplicated_df = rows_df.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    repeated_canonical_ids = duplicate_ids.where("kept")
    if repeated_canonical_ids.count():
        candidates = rows_df.join(
            broadcast_if_small(repeated_canonical_ids), "doc_id", "left_semi"
        )
        deduplicated_df = deduplicated_df.union(
            first_per_group(candidates, ["doc_id"], ["text"])
        )
    return deduplicated_df.select("row.*")
