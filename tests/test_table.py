"""Tests for table storage and the session's shared directory."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from playcast import session
from playcast.sources.keyed_table import KeyedTable
from playcast.sources.table import Partition, SchemaMismatchError, Table
from tests.rows import frame, collect_tuples

SCHEMA = (
    StructType()
    .add("key", "long", False)
    .add("folder", "string", False)
    .add("note", "string")
)


@pytest.fixture
def rows(spark):
    return lambda *records: frame(
        spark, SCHEMA, [dict(zip(SCHEMA.names, record)) for record in records]
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    partitioned_table = Table(
        spark, str(tmp_path / "table"), SCHEMA, [Partition("folder", "string")]
    )
    assert not collect_tuples(partitioned_table.create().read())
    partitioned_table.append(
        rows((1, "a", "old"), (2, "a", "old"), (3, "b", "old"), (4, "c", "old"))
    )
    return partitioned_table.create()


def test_upsert_moves_rows_and_preserves_unaffected_partitions(table, rows, tmp_path):
    unaffected_files = set(tmp_path.glob("table/folder=c/*"))
    table.upsert(rows((2, "a", None), (3, "d", "new")), ["key"], stale=rows((3, "b")))
    assert sorted(collect_tuples(table.read())) == [
        (1, "a", "old"),
        (2, "a", None),
        (3, "d", "new"),
        (4, "c", "old"),
    ]
    assert set(tmp_path.glob("table/folder=c/*")) == unaffected_files


def test_schema_violations_leave_table_unchanged(table, rows):
    original_rows = sorted(collect_tuples(table.read()))
    valid_df = rows((5, "a"))
    for mismatched_df in (
        valid_df.drop("note"),
        valid_df.withColumn("key", valid_df.key.cast("string")),
    ):
        with pytest.raises(SchemaMismatchError):
            table.replace(mismatched_df)
    for write in (
        table.append,
        table.replace_partitions,
        lambda df: table.upsert(df, ["key"]),
    ):
        with pytest.raises(Exception, match="key must not be null"):
            write(rows((5, "a"), (None, "b")).repartition(2))
    assert sorted(collect_tuples(table.read())) == original_rows


def mock_cluster_session(**settings):
    """Return a mock cluster session and a list that records the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings), checkpoint_dirs


def test_cluster_uses_shared_dir_without_local_fallback():
    spark, checkpoint_dirs = mock_cluster_session(
        **{session.CHECKPOINT_DIR: "hdfs:///shared/"}
    )
    assert session.get_shared_dir(spark) == "hdfs:///shared/"
    assert checkpoint_dirs == ["hdfs:///shared/"]
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR):
        session.get_shared_dir(mock_cluster_session()[0])


def test_cluster_rejects_relative_path():
    spark, _ = mock_cluster_session()
    assert session.absolute_path(spark, "hdfs:///music") == "hdfs:///music"
    with pytest.raises(ValueError, match="absolute"):
        session.absolute_path(spark, "music")


def test_parallel_actions_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_in_parallel(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_read_partitions_scans_only_requested_partitions(table, tmp_path):
    # Add an invalid nested partition so that listing the whole table would fail.
    (tmp_path / "table/folder=c/deeper=1").mkdir()
    (tmp_path / "table/folder=c/deeper=1/stray.parquet").write_text("not a table")
    assert sorted(collect_tuples(table.read_partitions({"a", "absent"}), "key")) == [
        (1,),
        (2,),
    ]
    assert collect_tuples(table.read_partitions({"b"})) == [(3, "b", "old")]
    assert not collect_tuples(table.read_partitions({"absent"}))
    assert not collect_tuples(table.read_partitions(set()))


@pytest.mark.parametrize("name", ["a/../..", "*", ""])
def test_rejects_unsafe_partition_names(table, name):
    with pytest.raises(ValueError, match="may hold only"):
        table.partition(name)


def test_append_ignores_uncommitted_output_of_killed_job(table, rows, tmp_path):
    # Simulate the output of a finished task whose job never committed.
    uncommitted_dir = tmp_path / "table/_temporary/0/task_1_0001_m_000000/folder=killed"
    shutil.copytree(tmp_path / "table/folder=c", uncommitted_dir)
    table.append(rows((5, "a")))
    assert sorted(collect_tuples(table.read(), "key")) == [(1,), (2,), (3,), (4,), (5,)]


def test_scratch_path_is_under_shared_dir(spark):
    assert session.scratch_path(spark, "job").startswith(session.get_shared_dir(spark))


@pytest.mark.parametrize("layout", [[], [Partition("folder", "string")]])
def test_failed_replace_preserves_existing_rows(spark, rows, tmp_path, layout):
    target_table = Table(spark, str(tmp_path / "a table"), SCHEMA, layout)
    target_table.replace(rows((1, "a"), (2, "b/ %")))
    with pytest.raises(Exception, match="key must not be null"):
        target_table.replace(rows((3, "a"), (None, "c")).repartition(2))
    assert sorted(collect_tuples(target_table.read(), "key")) == [(1,), (2,)]
    for keys in ([4], []):
        target_table.replace(rows(*[(key, "a") for key in keys]))
        assert collect_tuples(target_table.read(), "key") == [(key,) for key in keys]


def test_keyed_table_matches_dict_semantics_and_limits_page_count(
    spark, rows, tmp_path
):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    expected = {}
    for batch_id in range(9):
        assert (
            dict(collect_tuples(keyed_table.before(batch_id), "key", "folder"))
            == expected
        )
        deleted_key = 3 * batch_id % 5
        changes_df = rows(
            *[(key, str(batch_id)) for key in {batch_id % 4, deleted_key}]
        )
        for _ in range(2):
            keyed_table.upsert(
                batch_id,
                changes_df.withColumn("removed", changes_df.key == deleted_key),
            )
        expected[batch_id % 4] = str(batch_id)
        expected.pop(deleted_key, None)
        assert dict(collect_tuples(keyed_table.read(), "key", "folder")) == expected
    keyed_table.amend(8, rows((0, "amended")))
    assert dict(collect_tuples(keyed_table.before(9), "key", "folder")) == expected | {
        0: "amended"
    }
    assert len(list(tmp_path.glob("page=*"))) == 4
