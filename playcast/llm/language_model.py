"""Text scoring with an n-gram language model backed by a log-frequency Bloom filter.

Texts are split on ASCII whitespace, with A-Z lower-cased. Each text ends with an end-of-text token,
which also serves as the context for its first word. Every training n-gram is counted under a 64-bit
key. Unigram counts are exact; higher-order counts are quantized and stored in the filter.

The model is a table of shards, range-partitioned by key. If its measured size is small enough, it
is broadcast and scoring needs no shuffle. Otherwise each block of texts requests the counts of its
distinct keys from the shards. Both strategies give the same scores. Keys are deduplicated within
each block before every shuffle, which avoids skew from frequent words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.llm import count_filter
from playcast.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    extend_keys,
    hash_strings,
    parent_indices,
    pack,
    pack_strings,
    reduce_lists,
    run_start_mask,
    sum_by_key,
    unpack,
    unpack_strings,
)
from playcast.llm.tasks import (
    LARGE_BLOCK_BYTES,
    select_id_and_text,
    iter_text_blocks,
    total_text_bytes,
    sanitized_text,
)
from playcast.llm.words import split_words
from playcast.session import checkpoint

MAX_BROADCAST_BYTES = 256 << 20

# Use smaller blocks with a broadcast model, since it leaves workers less memory for text.
_BROADCAST_BLOCK_BYTES = 1 << 20

_SMOOTHING_COUNT = 0.1
_END_KEY = 1
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)

# Takes an n-gram length and sorted, distinct keys, and returns their counts.
_Lookup = Callable[[int, np.ndarray], np.ndarray]


class _Tokens:
    """Hashed tokens for a block of texts, and the n-grams ending at each token."""

    def __init__(self, texts: pa.Array):
        words = split_words(pc.ascii_lower(texts))
        codes, vocabulary = words.coded()
        self.keys = np.insert(
            hash_strings(vocabulary)[codes], words.bounds[1:], _END_KEY
        )
        self.bounds = sizes_to_offsets(words.sizes + 1)

    def ngrams(self, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each n-gram length, a mask of tokens with enough context, and their n-gram keys."""
        keys = self.keys
        has_context = np.ones(len(self.keys), bool)
        yield 1, has_context, keys
        for length in range(2, order + 1):
            keys = extend_keys(np.roll(keys, 1), self.keys)
            yield length, has_context, keys[has_context]
            has_context = np.roll(has_context, 1)
            has_context[self.bounds[:-1]] = False


def _shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> 32) * shards >> 32).view(np.int64)


def _group_by_shard(
    length: int, keys: np.ndarray, shards: int, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    """Group sorted ``keys`` and their associated values into one row of list columns per shard."""
    shard_ids = _shard_ids(keys, shards)
    starts = np.flatnonzero(run_start_mask(shard_ids))
    offsets = np.append(starts, len(keys))
    list_columns = {"keys": keys.view(np.int64), **extra_columns}
    return pa.record_batch(
        {"shard": shard_ids[starts], "length": np.full(len(starts), length)}
        | {
            name: to_list_array(values, offsets)
            for name, values in list_columns.items()
        }
    )


def _flatten_column(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy()


def _lookup_exact_counts(
    tokens: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    if not len(tokens):
        return np.zeros(len(keys))
    token_idx = np.minimum(np.searchsorted(tokens, keys), len(tokens) - 1)
    return np.where(tokens[token_idx] == keys, counts[token_idx], 0.0)


class _Scorer(NamedTuple):
    order: int
    n_tokens: int
    n_distinct: int
    backoff: float

    def scores(self, texts: pa.Array, lookup: _Lookup) -> pa.StructArray:
        tokens = _Tokens(texts)
        for length, has_context, keys in tokens.ngrams(self.order):
            distinct_keys, inverse = np.unique(keys, return_inverse=True)
            raw_counts = np.zeros(len(tokens.keys))
            raw_counts[has_context] = lookup(length, distinct_keys)[inverse]
            if length == 1:
                counts = raw_counts
                n_known = reduce_lists(raw_counts > 0, tokens.bounds)
                total = self.n_tokens + _SMOOTHING_COUNT * (self.n_distinct + 1)
                unigram_probs = probs = (counts + _SMOOTHING_COUNT) / total
                continue
            context_counts = np.roll(counts, 1) * has_context
            # An n-gram cannot occur more often than its prefix or suffix, so capping its count
            # removes many false positives.
            counts = np.minimum(raw_counts, np.minimum(context_counts, counts))
            backoff_weight = self.backoff * np.maximum(context_counts, 1) ** 0.75
            probs = (counts + backoff_weight * probs) / (
                context_counts + backoff_weight
            )
        return to_struct_array(
            n_tokens=np.diff(tokens.bounds),
            n_known=n_known,
            train_tokens=np.full(len(texts), self.n_tokens),
            base_score=reduce_lists(
                np.log10(unigram_probs), tokens.bounds, dtype=float
            ),
            score=reduce_lists(np.log10(probs), tokens.bounds, dtype=float),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model. Save and reload ``shards`` to reuse it."""

    shards: DataFrame

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 2,
        probes: int = 6,
        shard_bytes: int = 8 << 20,
    ) -> LanguageModel:
        """Count all n-grams of up to ``order`` tokens in ``docs``, including duplicate rows.

        Each filter probe tests ``probes`` bits. One shard is created per ``shard_bytes`` of text,
        which bounds the data per task. With no training texts, every token has probability 1.
        """
        n_shards = math.ceil((total_text_bytes(docs) + 1) / shard_bytes)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, LARGE_BLOCK_BYTES):
                for length, _, keys in _Tokens(block["text"]).ngrams(order):
                    distinct_keys, counts = np.unique(keys, return_counts=True)
                    yield _group_by_shard(
                        length, distinct_keys, n_shards, counts=counts
                    )

        def build_shard(table: pa.Table) -> pa.Table:
            def sum_counts(predicate: pc.Expression) -> tuple[np.ndarray, np.ndarray]:
                filtered = table.filter(predicate)
                return sum_by_key(
                    _flatten_column(filtered, "keys").view(np.uint64),
                    _flatten_column(filtered, "counts"),
                )

            tokens, counts = sum_counts(pc.field("length") == 1)
            section = count_filter.build_section(
                *sum_counts(pc.field("length") > 1), probes
            )
            return pa.table(
                {
                    "shard": table["shard"][:1],
                    "tokens": [tokens.astype("<u8").tobytes()],
                    "counts": [counts.astype("<i8").tobytes()],
                    "section": [section],
                    "n_tokens": [int(counts.sum())],
                }
            )

        partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
            count_partition,
            "shard long, length long, keys array<long>, counts array<long>",
        )
        all_shard_ids = docs.sparkSession.range(n_shards).toDF("shard")
        shards = (
            partial_counts.unionByName(all_shard_ids, allowMissingColumns=True)
            .groupBy("shard")
            .applyInArrow(
                build_shard,
                "shard long, tokens binary, counts binary, section binary, n_tokens long",
            )
        )
        return cls(
            checkpoint(
                shards.withColumns({"order": F.lit(order), "probes": F.lit(probes)})
            )
        )

    def score(
        self,
        docs: DataFrame,
        backoff: float = 8.0,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Compute the log10 probability of each text.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
        ``base_score`` and ``score``. ``base_score`` uses unigrams with additive smoothing of 0.1.
        ``score`` uses Witten-Bell interpolation of each n-gram with the next lower order. The
        filter cannot enumerate a context's distinct successors, so their number is estimated
        with Heaps' law: ``backoff`` times the context count to the power 0.75.
        """
        n_shards, order, probes, n_tokens, token_bytes, filter_bytes = self.shards.agg(
            F.count("*"),
            F.max("order"),
            F.max("probes"),
            F.sum("n_tokens"),
            F.sum(F.length("tokens")),
            F.sum(F.length("section")),
        ).first()
        scorer = _Scorer(order, n_tokens, token_bytes // 8, backoff)
        if 2 * token_bytes + filter_bytes > max_broadcast_bytes:
            return self._score_at_shards(docs, scorer, n_shards, probes)

        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            self._gathered(n_tokens)
        )

        def lookup(length: int, keys: np.ndarray) -> np.ndarray:
            tokens, counts, data, offsets = broadcast_model.value
            if length == 1:
                return _lookup_exact_counts(tokens, counts, keys)
            shard_ids = _shard_ids(keys, n_shards)
            return count_filter.estimate_counts(
                data, offsets[shard_ids], offsets[shard_ids + 1], keys, probes
            )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, _BROADCAST_BLOCK_BYTES):
                scores = pa.RecordBatch.from_struct_array(
                    scorer.scores(block["text"], lookup)
                )
                yield scores.add_column(0, "doc_id", block["doc_id"])

        texts = select_id_and_text(docs)
        return texts.mapInArrow(
            score_partition, f"doc_id {dict(texts.dtypes)['doc_id']}, {_SCORES_SCHEMA}"
        )

    def _gathered(self, n_tokens: int) -> tuple[np.ndarray, ...]:
        """Collect all shards to the driver as token keys, counts, filter data and section offsets."""
        sizes = self.shards.select(
            "shard", F.length("tokens"), F.length("section")
        ).collect()
        _, token_bytes, section_bytes = np.array(sorted(sizes)).T
        token_offsets = sizes_to_offsets(token_bytes // 8)
        offsets = sizes_to_offsets(section_bytes)
        tokens = np.empty(token_offsets[-1], np.uint64)
        counts = np.empty(token_offsets[-1], np.min_scalar_type(n_tokens))
        data = np.empty(offsets[-1], np.uint8)
        for row in self.shards.toLocalIterator():
            token_slice = slice(*token_offsets[row.shard : row.shard + 2])
            tokens[token_slice] = np.frombuffer(row.tokens, "<u8")
            counts[token_slice] = np.frombuffer(row.counts, "<i8")
            data[offsets[row.shard] : offsets[row.shard + 1]] = np.frombuffer(
                row.section, np.uint8
            )
        return tokens, counts, data, offsets

    def _score_at_shards(
        self, docs: DataFrame, scorer: _Scorer, shards: int, probes: int
    ) -> DataFrame:
        """Score by shuffling each block's distinct keys to the shards and joining the counts back."""

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_rows(batches):
                tokens = _Tokens(unpack_strings(block["texts"].as_py()))
                for length, _, keys in tokens.ngrams(scorer.order):
                    keys = np.sort(keys)
                    requests = _group_by_shard(
                        length, keys[run_start_mask(keys)], shards
                    )
                    yield requests.append_column(
                        "block", pa.repeat(block["block"], len(requests))
                    )

        def lookup_counts(requests: pa.Table, shard_table: pa.Table) -> pa.Table:
            (shard,) = shard_table.to_pylist()
            keys = _flatten_column(requests, "keys").view(np.uint64)
            offsets = sizes_to_offsets(
                pc.list_value_length(requests["keys"]).to_numpy()
            )
            data = np.frombuffer(shard["section"], np.uint8)
            start = np.zeros(len(keys), np.int64)
            unigrams = np.frombuffer(shard["tokens"], "<u8"), np.frombuffer(
                shard["counts"], "<i8"
            )
            counts = np.where(
                requests["length"].to_numpy()[parent_indices(offsets)] == 1,
                _lookup_exact_counts(*unigrams, keys),
                count_filter.estimate_counts(
                    data, start, start + len(data), keys, probes
                ),
            )
            # A quantization level's midpoint can end in .5, so double the counts to get integers.
            # Most still pack into less than a byte.
            doubled = (2 * counts).astype(np.int64)
            packed = [pack(doubled[first:end]) for first, end in pairwise(offsets)]
            responses = requests.select(["block", "shard", "length"])
            return responses.append_column("doubled", pa.array(packed, pa.binary()))

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_rows(batches):
                texts = unpack_strings(block["texts"].as_py())
                scores = scorer.scores(
                    texts, partial(_lookup_from_responses, block["answers"].as_py())
                )
                doc_ids = block["doc_ids"].values
                yield pa.RecordBatch.from_struct_array(scores).add_column(
                    0, "doc_id", doc_ids
                )

        blocks = _build_compressed_blocks(docs)
        requests = blocks.mapInArrow(
            build_requests, "shard long, length long, keys array<long>, block long"
        )
        # Salt the requests and replicate the shards. Each replica serves about as many blocks as
        # there are shards, which adds up to one block's worth of keys.
        n_replicas = max(round(blocks.count() / shards), 1)
        requests = requests.withColumn("copy", F.pmod(F.hash("block"), n_replicas))
        replicas = self.shards.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        responses = (
            requests.groupBy("shard", "copy")
            .cogroup(replicas.groupBy("shard", "copy"))
            .applyInArrow(
                lookup_counts, "block long, shard long, length long, doubled binary"
            )
            .repartition("block")
            .groupBy("block")
            .agg(
                F.collect_list(F.struct("shard", "length", "doubled")).alias("answers")
            )
            .withColumn("answers", F.sort_array("answers"))
        )
        joined = blocks.join(responses.hint("merge"), "block")
        return joined.mapInArrow(
            score_partition, f"doc_id {dict(docs.dtypes)['doc_id']}, {_SCORES_SCHEMA}"
        )


def _build_compressed_blocks(docs: DataFrame) -> DataFrame:
    """Pack documents into one row per ``block`` with compressed ``texts``, without a shuffle."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, LARGE_BLOCK_BYTES):
            doc_ids = to_list_array(block["doc_id"], [0, len(block)])
            yield pa.record_batch(
                {"doc_ids": doc_ids, "texts": [pack_strings(block["text"])]}
            )

    schema = f"doc_ids array<{dict(docs.dtypes)['doc_id']}>, texts binary"
    blocks = select_id_and_text(docs).mapInArrow(compress, schema)
    return checkpoint(blocks.withColumn("block", F.monotonically_increasing_id()))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _lookup_from_responses(
    answers: list[dict], length: int, _: np.ndarray
) -> np.ndarray:
    """Return a block's counts for one n-gram length. ``answers`` is sorted by shard, hence by key."""
    doubled = [
        unpack(response["doubled"])
        for response in answers
        if response["length"] == length
    ]
    return np.concatenate([np.zeros(0), *doubled]) / 2
