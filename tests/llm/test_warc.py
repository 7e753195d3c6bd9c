"""Tests for WARC I/O and archive storage. All pages and corrupt archives are synthetic."""

import gzip
import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playcast.llm import archive, queries, warc
from playcast.llm.archive import Archive
from tests.compare import assert_same_table, connect_duckdb
from tests.rows import collect_multiset, frame, collect_tuples

RECORD_SCHEMA = "head binary, payload binary"
LARGE, SMALL = "é" * 500, "x" * 999
HTML = {5: LARGE, 9: LARGE, -2: LARGE, None: LARGE, 1: SMALL, 2: SMALL, 3: None, 4: ""}
HTML |= {6: "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\0🎵"}
URLS = {1: None, 2: "http://a.example/é x\r\nWARC-Type: revisit\r\n\r\n"}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    rows = [
        {
            "page_id": page_id,
            "url": URLS.get(page_id, "http://a.example/"),
            "html": html,
            "size": 1,
        }
        for page_id, html in [*HTML.items(), (5, LARGE)]
    ]
    pages_df = frame(spark, "page_id long, url string, html string, size int", rows)
    return warc.archive_pages(pages_df, f"{tmp_path_factory.mktemp('web')}/archive")


def test_sample_matches_reference_sql(spark, sample):
    connection = connect_duckdb(sample)
    connection.sql(f"CREATE VIEW pages AS FROM '{sample}/pages.parquet'")
    expected = connection.sql(queries.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_table(queries.archived_pages(spark, sample).toArrow(), expected)


def test_large_duplicates_become_revisit_records_and_payloads_are_deduplicated(stored):
    def make_expected_row(page_id):
        payload = (HTML[page_id] or "").encode()
        is_revisit = page_id in (5, -2, None)
        type_and_ref = ("revisit", 9) if is_revisit else ("response", None)
        return dict(
            enumerate(
                [
                    page_id,
                    len(payload),
                    hashlib.sha1(payload).hexdigest(),
                    *type_and_ref,
                ]
            )
        )

    actual_df = warc.describe(stored.records())
    assert collect_multiset(actual_df.drop("record_id", "url")) == collect_multiset(
        map(make_expected_row, [*HTML, 5])
    )
    assert stored.payloads().count() == 3


@pytest.mark.parametrize("compressed", [True, False])
def test_records_round_trip_through_warc_files(spark, stored, tmp_path, compressed):
    warc.write_files(stored.records(), f"{tmp_path}/files", compressed)
    assert collect_multiset(
        warc.read_files(spark, f"{tmp_path}/files")
    ) == collect_multiset(stored.records())


def test_each_record_is_a_separate_gzip_member(stored, tmp_path):
    warc.write_files(stored.records(), f"{tmp_path}/files")
    members = []
    for file in tmp_path.glob("files/*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    expected = [
        header + payload + b"\r\n\r\n"
        for header, payload in collect_tuples(stored.records())
    ]
    assert sorted(members) == sorted(expected)


def test_records_over_16_mib_round_trip_with_compression(spark, tmp_path):
    size = 17 << 20
    header = f"WARC/1.1\r\nContent-Length: {size}\r\n\r\n".encode()
    payload = F.repeat(F.col("id").cast("string"), size).cast("binary").alias("payload")
    records_df = spark.range(2, numPartitions=1).select(
        F.lit(header).alias("head"), payload
    )
    warc.write_files(records_df, f"{tmp_path}/files")
    digest_columns = ["head", F.sha1("payload")]
    actual_df = warc.read_files(spark, f"{tmp_path}/files")
    assert collect_multiset(actual_df.select(*digest_columns)) == collect_multiset(
        records_df.select(*digest_columns)
    )


def test_third_party_records_round_trip_byte_for_byte(spark, tmp_path):
    def make_record(content_type, block):
        fields = b"content-type:%s\r\nX-Odd:  \xff\r\nCONTENT-LENGTH: %d" % (
            content_type,
            len(block),
        )
        return b"WARC/1.0\r\n%s\r\n\r\n%s" % (fields, block)

    image = bytes(range(256)) + b"\r\n\r\n"
    records = [
        make_record(b"application/http", b"HTTP/1.1 %d\r\n\r\n" % n + image)
        for n in (1, 2, 2)
    ]
    records += [
        make_record(b"image/png", image[1:]),
        make_record(b"application/warc-fields", b""),
    ]
    members = [gzip.compress(record + b"\r\n\r\n") for record in records]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    warc_archive = Archive.write(
        warc.read_files(spark, str(tmp_path)), f"{tmp_path}/a", popular_copies=3
    )
    assert sorted(
        header + payload for header, payload in collect_tuples(warc_archive.records())
    ) == sorted(records)
    assert collect_multiset(warc_archive.payloads(), "payload", "popular") == {
        (image, True): 1,
        (image[1:], False): 1,
    }


def test_read_fails_on_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")
    with pytest.raises(Exception, match="cut off"):
        warc.read_files(spark, str(tmp_path)).collect()


def test_read_fails_on_corrupt_payload(spark, tmp_path):
    warc_archive = Archive.write(
        frame(spark, RECORD_SCHEMA, [{"payload": b"true"}]), f"{tmp_path}/a"
    )
    (file,) = tmp_path.glob("a/payloads/*.parquet")
    pq.write_table(
        pq.read_table(file).set_column(1, "payload", pa.array([b"fake"])), file
    )
    with pytest.raises(Exception, match="damaged or missing payload"):
        warc_archive.records().collect()


def test_write_fails_on_hash_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        archive, "address_of", lambda payload: F.substring(payload, 1, 1)
    )
    records_df = frame(spark, RECORD_SCHEMA, [{"payload": b"ab"}, {"payload": b"ac"}])
    with pytest.raises(Exception, match="different payloads share the address"):
        Archive.write(records_df, f"{tmp_path}/a")


def test_read_uses_bucketed_scan_to_avoid_shuffling_payloads(spark, stored, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    Archive(session, stored.folder).records().explain()
    assert "Bucketed: true" in capsys.readouterr().out
