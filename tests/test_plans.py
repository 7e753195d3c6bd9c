"""Tests for the physical plan properties that the jobs depend on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from playcast import queries, schemas
from playcast.learning.recommendations import with_factor_ids
from playcast.operators import enrichment, joins, quality, transitions
from playcast.operators.staging import stage_weather, with_cell_and_hour
from playcast.plans.models import joined_once, published
from playcast.queries.common import load_silver
from playcast.sources import raw_zone
from playcast.sources.inputs import read_input
from tests.rows import DAY, frame, make_play, make_weather_hour

QUERIES = queries.discover_queries()


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large_cluster(spark):
    """Return a session that simulates large inputs: no auto-broadcast and low AQE skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    return session


@pytest.mark.parametrize(
    "name",
    ["summary_kpis", "qualify_plays", "asof_location"]
    + ["validate_plays", "raw_zone_rejects", "weather_lookup_plan", "weather_coverage"],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, folder, plan_of, name):
    plan = plan_of(QUERIES[name](spark, folder))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_qualify_plays_uses_single_shuffle(spark, folder, plan_of):
    assert plan_of(QUERIES["qualify_plays"](spark, folder)).count("Exchange") == 1


def test_local_time_profile_prunes_unused_columns(spark, folder, plan_of):
    plan = plan_of(QUERIES["local_time_profile"](spark, folder), "formatted")
    assert "ReadSchema: struct<id:string,played_at:timestamp>" in plan


def test_day_filter_is_pushed_down_to_scan(spark, folder, plan_of):
    files_df = raw_zone.filter_files_by_day(
        read_input(spark, folder, "raw_play_files"), DAY, DAY
    )
    assert f"StringContains(path,dt={DAY}/)" in plan_of(
        raw_zone.parse_raw_plays(files_df), "formatted"
    )


def test_weather_join_splits_skewed_partition(large_cluster, plan_of):
    latitude = F.when(F.col("id") % 3 == 0, 42.3).otherwise(F.col("id") % 900 / 10)
    plays_df = large_cluster.range(60_000, numPartitions=8).select(
        F.md5(F.col("id").cast("string")).alias("id"),
        latitude.alias("latitude"),
        *[
            F.lit(make_play("p")[name]).alias(name)
            for name in ("longitude", "played_at")
        ],
    )
    weather_df = stage_weather(
        frame(large_cluster, schemas.WEATHER, [make_weather_hour()])
    )
    joined_df = enrichment.join_weather(with_cell_and_hour(plays_df), weather_df)
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_join_with_own_aggregate_splits_skewed_partition(large_cluster, plan_of):
    df = large_cluster.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id % 999) AS key", "md5(string(id)) AS note"
    )
    joined_df = joins.join_summary(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_quality_checks_share_single_weather_join(large_cluster, folder, plan_of):
    with joined_once(load_silver(large_cluster, folder)) as models:
        plan = plan_of(quality.run_checks(models), "formatted")
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
    assert len(set(re.findall(r"Right keys \[4\]: .*", plan))) == 1


def test_recent_plays_pushes_date_filter_down_to_weather_scan(
    large_cluster, folder, plan_of
):
    plan = plan_of(QUERIES["recent_plays"](large_cluster, folder), "formatted")
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(date,", plan)


def test_propagate_weights_uses_skew_join_in_every_iteration(large_cluster, plan_of):
    edges_df = large_cluster.range(60_000, numPartitions=8).selectExpr(
        "md5(string(if(id % 3 = 0, 0, id))) AS origin",
        "md5(string(id)) AS artist_name",
        "0.5 AS share",
        "false AS dead_end",
    )
    weights_df = edges_df.select("artist_name", F.lit(1.0).alias("weight"))
    for _ in range(3):
        weights_df = transitions.propagate_weights(edges_df, weights_df)
    assert weights_df.toArrow().num_rows == 60_000
    assert plan_of(weights_df).count("skew=true") == 3


def test_factor_ids_shard_hot_artist_without_collisions(spark):
    pairs_df = spark.range(900).selectExpr(
        "id div 3 AS device_id", "id % 3 * id AS artist_name"
    )
    indexed_df = with_factor_ids(pairs_df, max_pairs=50)
    for id_column, key_column in (("user", "device_id"), ("item", "artist_name")):
        groups = (
            indexed_df.groupBy(id_column)
            .agg(F.count("*"), F.count_distinct(key_column))
            .collect()
        )
        assert all(
            row_count < 80 and key_count == 1 for _, row_count, key_count in groups
        )
