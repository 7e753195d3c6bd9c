"""Build WARC 1.1 records from pages, store them in an ``Archive``, and read and write WARC files.

Records are DataFrames with binary ``head`` and ``payload`` columns. ``head`` holds the WARC header,
followed by the HTTP header if the record contains an HTTP message.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.llm.archive import Archive, address_of
from playcast.llm.storage import read_binary, write_binary
from playcast.llm.tasks import BLOCK_BYTES
from playcast.operators.joins import join_summary
from playcast.session import checkpoint

MIN_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 10_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_BLANK_LINE = "\r\n\r\n"
_PAGE_URN = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header from the non-null ``fields``, including the terminating blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(_BLANK_LINE))


def header_field(name: str) -> Column:
    """Extract a WARC header field from ``head``, or null if it is missing."""
    header = F.substring_index(F.col("head").cast("string"), _BLANK_LINE, 1)
    value = F.regexp_extract(header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def _format_record_id(id_col: str) -> Column:
    return F.concat_ws(
        "", F.lit(f"<{_PAGE_URN}"), F.col(id_col).cast("string"), F.lit(">")
    )


def _parse_page_id(record_id: Column) -> Column:
    return F.regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def _target_uri() -> Column:
    uri = F.coalesce(
        F.nullif(F.col("url").cast("string"), F.lit("")), F.lit("about:blank")
    )
    for character in "\r\n\t ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime = _EPOCH,
) -> Archive:
    """Write one record per page (``page_id``, ``url``, ``html``) to an archive in a new ``folder``.

    The payload is the UTF-8 encoded HTML, or empty if ``html`` is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: pages with the largest id become response records
    and the rest become revisit records, with null ids sorting lowest. Missing URLs default to
    ``about:blank``, and whitespace in URLs is percent-encoded. Record types are determined from
    digests, without shuffling any payloads.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digests_df = checkpoint(
        pages.select(
            "page_id",
            _target_uri().alias("uri"),
            F.length(payload).alias("size"),
            F.sha1(payload).alias("sha1"),
            address_of(payload).alias("address"),
        )
    )
    originals_df = (
        digests_df.where(F.col("size") >= min_revisit_bytes)
        .groupBy("address")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where((F.col("copies") > 1) & F.col("original").isNotNull())
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original")
    )
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _format_record_id("page_id"),
            "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": F.col("uri"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, _format_record_id("original")),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(http_header)
            + F.when(is_revisit, 0).otherwise(F.col("size")),
        },
    )
    headers_df = join_summary(digests_df, originals_df, ["address"]).select(
        F.concat(warc_header, http_header).cast("binary").alias("head"),
        F.when(~is_revisit, F.col("address")).alias("address"),
    )
    return Archive.write_parts(
        headers_df, pages.select(payload.alias("payload")), folder
    )


def describe(records: DataFrame) -> DataFrame:
    """Return each record's type, URL and page id, and the size and SHA-1 of its full payload.

    Size and digest are computed from the payload itself. For a revisit they come from the record
    it ``refers_to``, and are null if that record is missing. Page ids are null for records not
    created by ``archive_pages``.
    """
    parsed_df = checkpoint(
        records.select(
            header_field("WARC-Record-ID").alias("record_id"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("WARC-Refers-To").alias("target"),
            header_field("WARC-Payload-Digest").alias("declared"),
            F.struct(
                F.length("payload").cast("long").alias("payload_bytes"),
                F.sha1("payload").alias("payload_digest"),
            ).alias("measured"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    full_records_df = parsed_df.where(~is_revisit)
    targets_df = full_records_df.groupBy(
        F.col("record_id").alias("target"), "declared"
    ).agg(F.max("measured").alias("measured"))
    revisits_df = parsed_df.where(is_revisit).drop("measured")
    resolved_df = join_summary(revisits_df, targets_df, ["target", "declared"])
    return full_records_df.unionByName(resolved_df).select(
        _parse_page_id(F.col("record_id")).alias("page_id"),
        "measured.*",
        "record_type",
        _parse_page_id(F.col("target")).alias("refers_to"),
        "record_id",
        "url",
    )


def write_files(
    records: DataFrame,
    folder: str,
    compressed: bool = True,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write ``records`` to a new ``folder`` of ``.warc.gz`` or ``.warc`` files, in arbitrary order.

    Records are compressed individually, as the standard recommends, so readers can seek to any one.
    """
    content = F.concat("head", "payload")
    suffix = ".warc"
    line_sep = _BLANK_LINE
    if compressed:
        content = F.arrow_udf(_gzip_members, "binary")(content)
        suffix = ".warc.gz"
        line_sep = "\0"
    serialized_df = records.select(content.alias("record"))
    write_binary(
        serialized_df,
        folder,
        suffix,
        lineSep=line_sep,
        maxRecordsPerFile=records_per_file,
    )


def _gzip_members(records: pa.Array) -> pa.Array:
    """Compress each record as a gzip member, omitting the final zero byte that the writer appends.

    A member ends with the most significant byte of its uncompressed size. If that byte is nonzero
    (16 MiB and above), an empty member is appended so that the output still ends in zero.
    """

    def compress_record(record: pa.Scalar) -> bytes:
        member = gzip.compress(
            record.as_py() + _BLANK_LINE.encode(), compresslevel=1, mtime=0
        )
        return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]

    return pa.array(map(compress_record, records), pa.binary())


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read records from the WARC files in ``folder``: plain, or gzipped per record or per file.

    Each task holds one raw file in memory. Malformed or truncated files raise an error.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for filename, content in zip(batch["file"], batch["content"], strict=True):
                for head, payload in _parse_records(
                    filename.as_py(), content.as_buffer()
                ):
                    buffer.append({"head": head, "payload": payload})
                    buffered_bytes += len(head) + len(payload)
                    if buffered_bytes >= BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer)
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    files_df = read_binary(spark, folder, "*.{warc,warc.gz}")
    return files_df.mapInArrow(parse_files, "head binary, payload binary")


def _parse_records(filename: str, content: pa.Buffer) -> Iterator[tuple[bytes, bytes]]:
    reader = pa.BufferReader(content)
    stream: BinaryIO = (
        gzip.open(reader) if filename.endswith(".gz") else io.BufferedReader(reader)
    )
    while header := stream.readline():
        while (line := stream.readline()).strip():
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"{filename} has a malformed record header")
        block = stream.read(int(length_match[1]))
        if stream.read(4) != _BLANK_LINE.encode():
            raise ValueError(f"{filename} has a record that is cut off")
        http_header, separator, payload = block.partition(_BLANK_LINE.encode())
        if separator and _HTTP_CONTENT_TYPE.search(header):
            yield header + line + http_header + separator, payload
        else:
            yield header + line, block
