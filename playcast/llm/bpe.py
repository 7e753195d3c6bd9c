"""BPE encoding via a table of distinct words, and decoding via a join with the vocabulary.

Spark splits the texts into words, and each block of documents is dictionary-encoded into its
distinct words and one index per position. The distinct words are hash-partitioned into shards of
the word table, where each word in the corpus is encoded once. The token ids are then joined back to
their block and reassembled by position.

The shuffle therefore carries a few bytes per word rather than a row per word. Frequent words cause
no skew, since each distinct word is shuffled once per block.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from playcast.llm.arrays import (
    to_list_array,
    block_slices,
    sizes_to_offsets,
    hash_strings,
    list_offsets,
    pack,
    pack_strings,
    rebatch_by_size,
    run_start_mask,
    sort_with_indices,
    unpack,
    unpack_strings,
    rebatch_by_run,
)
from playcast.llm.storage import shuffle_partitions
from playcast.llm.tasks import leaving_no_memory, broadcast_object, sanitized_text
from playcast.llm.tokenizing import SplitRule, WordTokenCache, supports_split_rule

BLOCK_WORDS = 3_000_000

# With more shards, each block would send only a few words to each shard.
_MAX_SHARDS = 8192
_WORDS_PER_BATCH = 1 << 18
_REQUEST_BYTES_AT_ONCE = 2 << 20

# Transferring a row to Python costs far more than joining it, so pack several ids into each row.
_IDS_PER_ROW = 8


def encode(
    docs: DataFrame, tokenizer: Tokenizer, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``ids``, matching ``tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer's tokens can span whitespace, each text is treated as a single word.
    """
    split_rule = next(
        rule
        for rule in SplitRule
        if rule is SplitRule.NOWHERE or supports_split_rule(tokenizer, rule)
    )
    words = F.regexp_extract_all(sanitized_text(), F.lit(split_rule.value), 0)
    doc_words = docs.select("doc_id", words.alias("words"))
    # Both branches reuse this shuffle, which is already partitioned by the join key.
    word_blocks = _build_word_blocks(doc_words, block_words).repartition("block")
    responses = _encode_distinct(
        _build_shard_requests(word_blocks).repartition("shard"), tokenizer
    )
    responses_by_block = responses.groupBy("block").agg(
        F.collect_list(F.struct("shard", "sizes", "ids")).alias("answers")
    )
    joined = word_blocks.join(responses_by_block.hint("merge"), "block", "left")
    return joined.mapInArrow(
        _assemble_token_ids,
        f"doc_id {dict(doc_words.dtypes)['doc_id']}, ids array<int>",
    )


def _build_word_blocks(doc_words: DataFrame, block_words: int) -> DataFrame:
    """Build a row per block with distinct ``words``, their ``shards`` and dictionary ``codes``."""
    n_shards = min(shuffle_partitions(doc_words.sparkSession), _MAX_SHARDS)

    @leaving_no_memory
    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        block_counter = count()
        for block in rebatch_by_size(
            _dictionary_encode_words(batches), "words", block_words
        ):
            doc_ids, words = block.columns
            dict_encoded = words.flatten()
            packed_words = pack_strings(dict_encoded.dictionary)
            yield pa.record_batch(
                {
                    # The digest in the join key ensures that ids only match the words they encode.
                    "block": [
                        f"{partition_id}-{next(block_counter)}-{xxhash.xxh3_128_hexdigest(packed_words)}"
                    ],
                    "doc_ids": to_list_array(doc_ids, [0, len(doc_ids)]),
                    "sizes": [pack(words.value_lengths().to_numpy())],
                    "codes": [pack(dict_encoded.indices.to_numpy())],
                    "words": [packed_words],
                    "shards": [pack(hash_strings(dict_encoded.dictionary) % n_shards)],
                }
            )

    doc_ids_ddl = f"doc_ids array<{dict(doc_words.dtypes)['doc_id']}>"
    packed_ddl = "sizes binary, codes binary, words binary, shards binary"
    return doc_words.mapInArrow(
        pack_blocks, f"block string, {doc_ids_ddl}, {packed_ddl}"
    )


def _dictionary_encode_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode words for buffering; concatenating batches merges their dictionaries."""
    for batch in batches:
        for rows in block_slices(
            batch["words"].value_lengths().to_numpy(), _WORDS_PER_BATCH
        ):
            doc_ids, words = batch[rows].columns
            dict_encoded = to_list_array(
                words.flatten().dictionary_encode(), list_offsets(words)
            )
            # Copy the doc ids, since a slice would keep the whole batch in memory.
            yield pa.record_batch(
                {"doc_id": pa.concat_arrays([doc_ids]), "words": dict_encoded}
            )


def _build_shard_requests(word_blocks: DataFrame) -> DataFrame:
    """Build a row per (block, shard) pair with the block's words for that shard to encode."""

    @leaving_no_memory
    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                shards, order = sort_with_indices(unpack(block["shards"].as_py()))
                words = unpack_strings(block["words"].as_py()).take(order)
                shard_starts = np.flatnonzero(run_start_mask(shards))
                shard_words = [
                    pack_strings(words[a:b])
                    for a, b in pairwise([*shard_starts, len(words)])
                ]
                yield pa.record_batch(
                    {
                        "block": pa.repeat(block["block"], len(shard_words)),
                        "shard": shards[shard_starts],
                        "words": pa.array(shard_words, pa.binary()),
                    }
                )

    return word_blocks.mapInArrow(
        split_by_shard, "block string, shard long, words binary"
    )


def _encode_distinct(requests: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode each request's words into flat token ``ids`` and per-word token counts (``sizes``)."""
    broadcast_cache = broadcast_object(requests.sparkSession, WordTokenCache(tokenizer))

    @leaving_no_memory
    def encode_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # No other task receives these words, so the cache is scoped to this task.
        cache = copy.copy(broadcast_cache.value)
        for batch in batches:
            for rows in block_slices(
                pc.binary_length(batch["words"]).to_numpy(), _REQUEST_BYTES_AT_ONCE
            ):
                request_words = [
                    unpack_strings(words) for words in batch["words"][rows].to_pylist()
                ]
                ids = cache.ids_of(pa.concat_arrays(request_words))
                parts = [
                    ids[a:b]
                    for a, b in pairwise(
                        sizes_to_offsets([len(words) for words in request_words])
                    )
                ]
                yield pa.record_batch(
                    {
                        "block": batch["block"][rows],
                        "shard": batch["shard"][rows],
                        "sizes": [
                            pack(part.value_lengths().to_numpy()) for part in parts
                        ],
                        "ids": [pack(part.flatten().to_numpy()) for part in parts],
                    }
                )

    return requests.mapInArrow(
        encode_requests, "block string, shard long, sizes binary, ids binary"
    )


def _ids_by_code(block: pa.StructScalar) -> pa.Array:
    """Merge a block's shard responses into token id lists indexed by dictionary code."""
    responses = sorted(
        block["answers"].as_py() or [], key=lambda response: response["shard"]
    )

    def concat_field(field: str) -> np.ndarray:
        parts = [unpack(response[field]).astype(np.int32) for response in responses]
        return np.concatenate([np.zeros(0, np.int32), *parts])

    _, order = sort_with_indices(unpack(block["shards"].as_py()))
    ids = to_list_array(concat_field("ids"), sizes_to_offsets(concat_field("sizes")))
    if len(ids) != len(order):
        raise RuntimeError(
            "the documents changed order between two reads; checkpoint them first"
        )
    return ids.take(sort_with_indices(order)[1])


@leaving_no_memory
def _assemble_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_struct_array():
            ids = _ids_by_code(block)
            codes = unpack(block["codes"].as_py())
            doc_offsets = sizes_to_offsets(unpack(block["sizes"].as_py()))
            for rows in block_slices(np.diff(doc_offsets), _WORDS_PER_BATCH):
                offsets = doc_offsets[rows.start : rows.stop + 1]
                ids_per_word = ids.take(codes[offsets[0] : offsets[-1]])
                ids_per_doc = to_list_array(
                    ids_per_word.flatten(),
                    list_offsets(ids_per_word)[offsets - offsets[0]],
                )
                yield pa.record_batch(
                    {"doc_id": block["doc_ids"].values[rows], "ids": ids_per_doc}
                )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace the ``ids`` column with the ``decoded`` text.

    Matches ``tokenizer.decode(ids, skip_special_tokens=False)``. Null and unknown ids are skipped,
    and a null list is treated as empty. The token lookup table is bounded by the vocabulary size,
    so it is broadcast. A broadcast join preserves row order, so each document's tokens can be
    reassembled without a shuffle.
    """
    vocab = tokenizer.get_vocab()
    vocab_table = pa.table(
        {"id": pa.array(vocab.values(), pa.int32()), "piece": list(vocab)}
    )
    vocab_df = encoded.sparkSession.createDataFrame(vocab_table)
    passthrough = encoded.drop("ids", "decoded")
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size("ids"), F.lit(1)), F.lit(_IDS_PER_ROW)
    )
    chunks = encoded.select(
        F.struct(*[passthrough[i] for i in range(len(passthrough.columns))]).alias(
            "row"
        ),
        F.transform(
            chunk_starts, lambda start: F.slice("ids", start, _IDS_PER_ROW)
        ).alias("strips"),
    ).select("row", F.posexplode_outer("strips").alias("position", "ids"))
    token_cols = [f"piece_{i}" for i in range(_IDS_PER_ROW)]
    for i, col_name in enumerate(token_cols):
        keyed = chunks.withColumn("id", F.get("ids", i))
        chunks = keyed.join(F.broadcast(vocab_df), "id", "left").withColumnRenamed(
            "piece", col_name
        )
    decoder = tokenizer.decoder

    def find_doc_starts(batch: pa.RecordBatch) -> np.ndarray:
        return np.flatnonzero(batch["position"].to_numpy() == 0)

    @leaving_no_memory
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_run(batches, find_doc_starts):
            positions = batch["position"].to_numpy()
            doc_starts = find_doc_starts(batch)
            if ((np.diff(positions, prepend=-1) != 1) & (positions > 0)).any():
                raise RuntimeError("the join did not keep the tokens in order")
            tokens = batch["pieces"].flatten()
            valid_offsets = sizes_to_offsets(np.asarray(tokens.is_valid()))
            doc_tokens = to_list_array(
                tokens.drop_null(),
                valid_offsets[_IDS_PER_ROW * np.append(doc_starts, len(batch))],
            )
            if decoder is None:
                texts = pc.binary_join(doc_tokens, " ")
            else:
                texts = pa.array(
                    map(decoder.decode, doc_tokens.to_pylist()), pa.string()
                )
            rows = pa.RecordBatch.from_struct_array(batch["row"].take(doc_starts))
            yield rows.append_column("decoded", texts)

    row_on_first_chunk = F.when(F.col("position") == 0, F.col("row")).alias("row")
    schema = StructType(list(passthrough.schema.toNullable())).add("decoded", "string")
    token_chunks = chunks.select(
        row_on_first_chunk, "position", F.array(*token_cols).alias("pieces")
    )
    return token_chunks.mapInArrow(decode_batches, schema)
