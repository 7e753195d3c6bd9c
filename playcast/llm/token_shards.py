"""On-disk token id storage, with one compressed wavelet matrix per shard.

Documents are concatenated into a single token stream in ascending ``doc_id`` order, each followed
by an end-of-document id. The stream is split into shards at document boundaries. Each shard
supports position lookups, token counts and occurrence searches through rank and select queries on
its bit planes, without decoding the sequence.

A shard file consists of a 24-byte header (``PCWAVE01``, then the shard number and token count as
big-endian 64-bit integers), a Zstandard-compressed single-row Arrow stream, and a line feed. The
row holds the ``alphabet`` of distinct token ids by descending frequency, the bit ``planes`` of the
indices into that alphabet, and the ``doc_ids`` and ``sizes`` of the documents. The ``_manifest``
table in the same folder records each file's start position in the stream.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playcast.llm.arrays import (
    to_list_array,
    block_slices,
    sizes_to_offsets,
    rebatch_by_size,
)
from playcast.llm.byte_level import TextEncoder
from playcast.llm.storage import read_binary, write_binary
from playcast.llm.tasks import (
    LARGE_BLOCK_BYTES,
    broadcast_if_small,
    broadcast_object,
    iter_text_blocks,
    sanitized_text,
)
from playcast.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 1 << 22

_MAGIC = b"PCWAVE01"
_HEADER_FORMAT = ">8sqq"
_SUFFIX = ".wavelet"
_MANIFEST_SCHEMA = "file string, start long, n_tokens long"
_TOKENS_PER_BATCH = 1 << 20


class _Shard(NamedTuple):
    alphabet: np.ndarray
    matrix: WaveletMatrix
    doc_ids: pa.Array
    sizes: np.ndarray

    @classmethod
    def of(cls, encoded: pa.RecordBatch) -> _Shard:
        ids = encoded["ids"].flatten().to_numpy()
        counts = np.bincount(ids)
        # With frequent ids first, the high bit planes are mostly zeros and compress well.
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        sizes = encoded["ids"].value_lengths().to_numpy().astype(np.int64)
        return cls(
            alphabet.astype("<u4"),
            WaveletMatrix.of(id_to_symbol[ids]),
            encoded["doc_id"],
            sizes,
        )

    def to_bytes(self, shard_id: int) -> bytes:
        columns = {
            "alphabet": self.alphabet,
            "planes": pa.array(self.matrix.planes, pa.binary()),
            "doc_ids": self.doc_ids,
            "sizes": self.sizes,
        }
        row = pa.record_batch(
            {
                name: to_list_array(values, [0, len(values)])
                for name, values in columns.items()
            }
        )
        body = pa.BufferOutputStream()
        options = {"compression": "zstd", "use_threads": False}
        with pa.ipc.new_stream(
            body, row.schema, options=pa.ipc.IpcWriteOptions(**options)
        ) as writer:
            writer.write(row)
        return (
            struct.pack(_HEADER_FORMAT, _MAGIC, shard_id, self.matrix.size)
            + body.getvalue().to_pybytes()
        )

    @classmethod
    def from_bytes(cls, content: pa.Buffer) -> _Shard:
        magic, _, size = struct.unpack_from(_HEADER_FORMAT, content)
        if magic != _MAGIC:
            raise ValueError("this is not a file of token ids")
        row = pa.ipc.open_stream(
            content[struct.calcsize(_HEADER_FORMAT) :]
        ).read_next_batch()
        alphabet, planes, doc_ids, sizes = (column.flatten() for column in row.columns)
        matrix = WaveletMatrix(planes.to_pylist(), size)
        return cls(alphabet.to_numpy(), matrix, doc_ids, sizes.to_numpy())

    def counts(self, token_ids: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols and occurrence counts of the ``token_ids`` present in this shard."""
        symbols = np.flatnonzero(np.isin(self.alphabet, token_ids))
        return symbols, self.matrix.rank(
            symbols, np.full(len(symbols), self.matrix.size)
        )

    def described(
        self, start: int, positions: np.ndarray, ids: np.ndarray
    ) -> pa.RecordBatch:
        """Map shard-local ``positions`` to rows of stream position, token id, doc id and offset."""
        offsets = sizes_to_offsets(self.sizes)
        doc_indices = np.searchsorted(offsets, positions, side="right") - 1
        return pa.record_batch(
            {
                "position": start + positions,
                "token_id": ids.astype(np.int64),
                "doc_id": self.doc_ids.take(doc_indices),
                "offset": positions - offsets[doc_indices],
            }
        )


_POSITIONS_SCHEMA = "position long, token_id long, doc_id long, offset long"


def _encode_block(
    block: pa.RecordBatch, encoder: TextEncoder, end_id: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(block["text"])
    ids = ids.astype(
        np.promote_types(ids.dtype, np.min_scalar_type(end_id)), copy=False
    )
    terminated_ids = to_list_array(
        np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
    )
    return pa.record_batch({"doc_id": block["doc_id"], "ids": terminated_ids})


def _read_header_long(offset: int) -> Column:
    return F.conv(F.hex(F.substring("content", offset + 1, 8)), 16, 10).cast("long")


@dataclass(frozen=True)
class TokenShards:
    """Writes and queries a folder of token shards."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        tokenizer: Tokenizer,
        folder: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> TokenShards:
        """Tokenize ``docs`` into shards in a new ``folder``. Only ``end_id`` tokens are added.

        ``doc_id`` must be an integer. Nulls sort first, and ties are broken by a hash of the text.
        Building a shard takes about 20 bytes of memory for each of its ``shard_tokens`` tokens.
        """
        spark = docs.sparkSession
        encoder = broadcast_object(spark, TextEncoder(tokenizer))

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = iter_text_blocks(batches, LARGE_BLOCK_BYTES)
            encoded = (_encode_block(block, encoder.value, end_id) for block in blocks)
            first_shard_id = TaskContext.get().partitionId() << 32
            for shard_id, batch in enumerate(
                rebatch_by_size(encoded, "ids", shard_tokens), first_shard_id
            ):
                yield pa.record_batch(
                    {"content": [_Shard.of(batch).to_bytes(shard_id)]}
                )

        texts_df = docs.select(
            F.col("doc_id").cast("long"), sanitized_text().alias("text")
        )
        sort_keys = ["doc_id", F.xxhash64("text")]
        sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        shards_df = sorted_df.mapInArrow(build_shards, "content binary")
        write_binary(shards_df, folder, _SUFFIX, maxRecordsPerFile=1)

        headers_df = read_binary(spark, folder, f"*{_SUFFIX}").select(
            "file",
            _read_header_long(8).alias("number"),
            _read_header_long(16).alias("n_tokens"),
        )
        start = F.sum("n_tokens").over(Window.orderBy("number")) - F.col("n_tokens")
        headers_df.select("file", start.alias("start"), "n_tokens").write.parquet(
            f"{folder}/_manifest"
        )
        return cls(spark, folder)

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, ``start`` position in the stream and ``n_tokens``."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/_manifest/*.parquet"
        )

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` in the stream, ``n_tokens`` and ``ids``.

        The end-of-document id is included. With ``as_bytes``, the ids are packed into one binary
        value as little-endian unsigned 32-bit integers.
        """

        def read_documents(shard: _Shard, start: int) -> Iterator[pa.RecordBatch]:
            symbols = shard.matrix.symbols()
            doc_offsets = sizes_to_offsets(shard.sizes)
            for doc_slice in block_slices(shard.sizes, _TOKENS_PER_BATCH):
                offsets = doc_offsets[doc_slice.start : doc_slice.stop + 1]
                ids = shard.alphabet.take(symbols[offsets[0] : offsets[-1]])
                if as_bytes:
                    ids = pa.array(
                        [
                            doc.tobytes()
                            for doc in np.split(ids, offsets[1:-1] - offsets[0])
                        ]
                    )
                else:
                    ids = to_list_array(ids.astype(np.int32), offsets - offsets[0])
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[doc_slice],
                        "start": start + offsets[:-1],
                        "n_tokens": shard.sizes[doc_slice],
                        "ids": ids,
                    }
                )

        ids_type = "binary" if as_bytes else "array<int>"
        return self._each(
            read_documents, f"doc_id long, start long, n_tokens long, ids {ids_type}"
        )

    def tokens(self, begin: int, end: int) -> DataFrame:
        """Return ``position``, ``token_id``, ``doc_id`` and ``offset`` for a range of the stream.

        The range is ``[begin, end)``, and only files that overlap it are opened. ``offset`` is
        relative to the start of the document.
        """

        def read_range(shard: _Shard, start: int) -> Iterator[pa.RecordBatch]:
            positions = np.arange(
                max(begin - start, 0), min(end - start, shard.matrix.size)
            )
            yield shard.described(
                start, positions, shard.alphabet[shard.matrix.access(positions)]
            )

        overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > begin)
        files = [row.file for row in self.manifest().where(overlaps).collect()]
        return self._each(read_range, _POSITIONS_SCHEMA, F.col("file").isin(files))

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``token_id`` and ``count`` for each of ``token_ids`` present in the stream."""

        def count_tokens(shard: _Shard, _: int) -> Iterator[pa.RecordBatch]:
            symbols, counts = shard.counts(token_ids)
            matched_ids = shard.alphabet[symbols].astype(np.int64)
            yield pa.record_batch({"token_id": matched_ids, "count": counts})

        shard_counts_df = self._each(count_tokens, "token_id long, count long")
        return shard_counts_df.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Return every occurrence of ``token_ids``, with the same schema as ``tokens``."""

        def find_occurrences(shard: _Shard, start: int) -> Iterator[pa.RecordBatch]:
            for symbol, count in zip(*shard.counts(token_ids), strict=True):
                positions = shard.matrix.select(int(symbol), np.arange(count))
                yield shard.described(
                    start, positions, np.full(count, shard.alphabet[symbol])
                )

        return self._each(find_occurrences, _POSITIONS_SCHEMA)

    def _each(
        self,
        read_shard: Callable[[_Shard, int], Iterator[pa.RecordBatch]],
        schema: str,
        file_filter: Column | None = None,
    ) -> DataFrame:
        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for content, start in zip(
                    batch["content"], batch["start"], strict=True
                ):
                    yield from read_shard(
                        _Shard.from_bytes(content.as_buffer()), start.as_py()
                    )

        files_df = read_binary(self.spark, self.folder, f"*{_SUFFIX}")
        files_df = files_df if file_filter is None else files_df.where(file_filter)
        return files_df.join(broadcast_if_small(self.manifest()), "file").mapInArrow(
            map_shards, schema
        )
