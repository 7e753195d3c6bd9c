"""Benchmark decontamination: find and remove benchmark passages in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A *window*
is a sequence of consecutive words from one benchmark item. An item shorter than the window size
produces a single window, or none if it has no words. A document word matches if it falls within
an occurrence of a window.

The corpus is indexed within its input partitions, with one FM-index per shard of whole documents,
and the windows are broadcast. Indexing and searching do not shuffle the corpus text, and an index
can be reused for any number of benchmarks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from playcast.llm.fm_index import STORED_FIELDS, FmIndex
from playcast.llm.tasks import (
    BLOCK_BYTES,
    broadcast_if_small,
    select_id_and_text,
    broadcast_object,
    iter_text_blocks,
    sanitized_text,
)
from playcast.llm.words import NOT_ALPHANUMERIC, Words, split_words
from playcast.session import checkpoint

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 16 << 20

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_WORD = re.compile(f"[^{re.escape(NOT_ALPHANUMERIC.decode())}]+")

# Sort the spans from multiple searches and merge overlapping or adjacent ones.
_MERGE_SPANS_SQL = f"""
    aggregate(array_sort(flatten(collect_list(spans))), cast(array() AS {_SPANS_SCHEMA}), (done, span) ->
        CASE WHEN span.start <= try_element_at(done, -1).end
        THEN array_append(slice(done, 1, size(done) - 1), named_struct(
            'start', element_at(done, -1).start,
            'end', greatest(element_at(done, -1).end, span.end)))
        ELSE array_append(done, span) END)
"""


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)


def build_index(docs: DataFrame, shard_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Build an index with one row per shard of about ``shard_bytes`` of text. Save it for reuse."""

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, shard_bytes):
            serialized = pa.RecordBatch.from_pylist(
                [FmIndex.of(_words(block["text"])).stored()]
            )
            yield serialized.append_column(
                "doc_ids", to_list_array(block["doc_id"], [0, len(block)])
            )

    texts = select_id_and_text(docs)
    schema = f"{STORED_FIELDS}, doc_ids array<{dict(texts.dtypes)['doc_id']}>"
    shards = texts.mapInArrow(build_shards, schema)
    return checkpoint(shards.withColumn("shard", F.monotonically_increasing_id()))


class _Windows(NamedTuple):
    """Sliding windows over benchmark items, each stored as an end offset and length in words."""

    item_ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    items: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _Windows:
        words = _words(items["text"].combine_chunks())
        codes, vocabulary = words.coded()
        widths = np.minimum(words.sizes, window_words)
        n_windows = np.where(widths > 0, words.sizes - widths + 1, 0)
        ids = items["item_id"].unique().sort()
        item_idx = pc.index_in(items["item_id"], ids).to_numpy()
        ends = concat_ranges(words.bounds[:-1] + widths, n_windows)
        return cls(
            ids,
            vocabulary,
            codes,
            item_idx.repeat(n_windows),
            ends,
            widths.repeat(n_windows),
        )

    def hits(self, index: FmIndex) -> tuple[pa.Array, pa.Array]:
        """Return the merged match spans and matching item IDs for each text in ``index``."""
        symbols = index.symbols_of(self.vocabulary)[self.codes]
        first_rows, counts = index.search(symbols, self.ends, self.lengths)
        matched = np.flatnonzero(counts)
        # Deduplicate identical windows so that each phrase is located only once.
        keys = self.lengths[matched] * index.transform.size + first_rows[matched]
        _, first_idx, window_to_phrase = np.unique(
            keys, return_index=True, return_inverse=True
        )
        phrases = matched[first_idx]
        starts = index.locate(concat_ranges(first_rows[phrases], counts[phrases]))
        phrase_idx = parent_indices(sizes_to_offsets(counts[phrases]))

        text_starts = index.text_starts
        text_idx = np.searchsorted(text_starts, starts, side="right") - 1
        spans = _merge_spans(
            starts, starts + self.lengths[phrases][phrase_idx], text_starts
        )

        text_idx, phrase_idx = _distinct_pairs(text_idx, phrase_idx)
        item_phrase_idx, item_idx = _distinct_pairs(
            window_to_phrase, self.items[matched]
        )
        offsets = np.searchsorted(item_phrase_idx, np.arange(len(phrases) + 1))
        n_items = np.diff(offsets)[phrase_idx]
        text_idx, item_idx = _distinct_pairs(
            text_idx.repeat(n_items),
            item_idx[concat_ranges(offsets[phrase_idx], n_items)],
        )
        text_offsets = np.searchsorted(text_idx, np.arange(len(text_starts)))
        return spans, to_list_array(self.item_ids.take(item_idx), text_offsets)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, text_starts: np.ndarray
) -> pa.Array:
    """Merge a shard's overlapping or adjacent spans and make them relative to each text's start."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = starts > np.append(-1, max_ends[:-1])
    starts = starts[is_new_span]
    ends = max_ends[np.roll(is_new_span, -1)]
    offsets = np.searchsorted(starts, text_starts)
    origin = text_starts[parent_indices(offsets)]
    return to_list_array(
        to_struct_array(start=starts - origin, end=ends - origin), offsets
    )


def _search(index: DataFrame, windows: _Windows) -> DataFrame:
    broadcast_windows = broadcast_object(index.sparkSession, windows)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, doc_ids in enumerate(batch["doc_ids"]):
                (serialized,) = batch.drop_columns("doc_ids").slice(i, 1).to_pylist()
                shard = FmIndex.restored(serialized)
                spans, item_ids = broadcast_windows.value.hits(shard)
                yield pa.record_batch(
                    {
                        "shard": np.full(len(spans), serialized["shard"]),
                        "place": np.arange(len(spans)),
                        "doc_id": doc_ids.values,
                        "n_words": shard.sizes,
                        "spans": spans,
                        "item_ids": item_ids,
                    }
                )

    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    fields = (
        f"doc_id {id_type}, n_words long, spans {_SPANS_SCHEMA}, item_ids array<string>"
    )
    return index.mapInArrow(search_shards, f"shard long, place long, {fields}")


def find_passages(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Search ``index`` for passages from ``benchmark`` (columns ``item_id`` and ``text``).

    Returns one row per indexed document with ``doc_id``, ``n_words``, ``n_hit``, ``spans`` of
    matched words (zero-based, end-exclusive) and ``item_ids`` (distinct, sorted strings). A null
    item ID becomes the empty string. A benchmark larger than ``max_broadcast_bytes`` is searched
    in chunks of about that size.
    """
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), sanitized_text().alias("text")
    ).distinct()
    n_bytes = items.agg(
        F.sum(F.octet_length("item_id") + F.octet_length("text") + 1)
    ).first()[0]
    n_chunks = math.ceil((n_bytes or 1) / max_broadcast_bytes)
    chunk_id = F.pmod(F.xxhash64("item_id", "text"), n_chunks)

    def search_chunk(i: int) -> DataFrame:
        return _search(
            index, _Windows.of(items.where(chunk_id == i).toArrow(), window_words)
        )

    if n_chunks == 1:
        matches = search_chunk(0)
    else:
        matches = (
            reduce(
                DataFrame.union, [checkpoint(search_chunk(i)) for i in range(n_chunks)]
            )
            .groupBy("shard", "place", "doc_id", "n_words")
            .agg(
                F.expr(_MERGE_SPANS_SQL).alias("spans"),
                F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias(
                    "item_ids"
                ),
            )
            .withColumn("item_ids", F.array_sort("item_ids"))
        )
    n_hit = F.expr(
        "aggregate(spans, 0L, (words, span) -> words + span.end - span.start)"
    )
    return matches.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "spans", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that match the benchmark, and all rows sharing their ``doc_id`` (null-safe)."""
    matches = find_passages(build_index(docs), benchmark, window_words)
    leaked_ids = checkpoint(
        matches.where(F.col("n_hit") > 0).select(F.col("doc_id").alias("leaked"))
    )
    return docs.join(
        broadcast_if_small(leaked_ids),
        docs.doc_id.eqNullSafe(leaked_ids.leaked),
        "left_anti",
    )


def remove_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return all documents with each matched span removed, from its first character to its last.

    Words on either side of a removed span become adjacent and are not searched again.
    """

    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array(
            [_remove_spans(text, doc_spans) for text, doc_spans in pairs], pa.string()
        )

    # Spans depend only on the text, so its hash is a safe join key even with null or duplicate IDs.
    rows = docs.select(
        F.sha2(sanitized_text(), 256).alias("doc_id"), F.struct("*").alias("row")
    )
    matches = find_passages(
        build_index(rows.select("doc_id", "row.text")), benchmark, window_words
    )
    spans = matches.where(F.col("n_hit") > 0).select("doc_id", "spans").distinct()
    joined = rows.join(spans, "doc_id", "left")
    clean_text = F.arrow_udf(strip_spans, "string")(
        F.make_valid_utf8("row.text"), "spans"
    )
    return joined.select(
        F.col("row").withField("text", clean_text).alias("row")
    ).select("row.*")


def _remove_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if not spans:
        return text
    word_offsets = [match.span() for match in _WORD.finditer(text)]
    starts = [0, *(word_offsets[span["end"] - 1][1] for span in spans)]
    ends = [*(word_offsets[span["start"]][0] for span in spans), len(text)]
    return "".join(text[start:end] for start, end in zip(starts, ends, strict=True))
