"""Test staging, enrichment, marts, checks and reports against hand-computed results."""

from datetime import date

import pytest

from playcast import schemas
from playcast.operators import audits, charts, marts, reports
from playcast.operators.staging import PLAY_COLUMNS, deduplicate_plays, stage_plays
from tests import brute_force
from tests.rows import (
    HOUR,
    NAN,
    at,
    collect_multiset,
    frame,
    make_play,
    random_plays,
    collect_tuples,
    make_weather_hour,
)


def make_hourly_plays(count, **overrides):
    return [
        make_play(f"p{hour}", played_at=at(hour * HOUR), **overrides)
        for hour in range(count)
    ]


def test_deduplication_keeps_earliest_record_per_id_for_any_projection(spark):
    records = random_plays(seed=1, count=400)
    plays_df = frame(spark, schemas.PLAYS, records)
    expected = brute_force.deduplicate_by(records)
    assert collect_multiset(stage_plays(plays_df), *PLAY_COLUMNS) == collect_multiset(
        expected, *PLAY_COLUMNS
    )
    assert collect_multiset(
        deduplicate_plays(plays_df, "album_name")
    ) == collect_multiset(expected, "id", "album_name")


def test_weekly_chart_reports_previous_position_outside_top_n(spark, splitting):
    last_week = [
        make_play(f"o{n}", artist_name=f"A{n:02d}", played_at=at(-1)) for n in range(40)
    ]
    this_week = [make_play("n1", artist_name="A39"), make_play("n2", artist_name="New")]
    chart_df = charts.weekly_artist_chart(
        frame(spark, schemas.PLAYS, last_week + this_week), n=2
    )
    assert collect_tuples(
        chart_df.orderBy("week_start", "position"), "artist_name", "previous_position"
    ) == [
        ("A00", None),
        ("A01", None),
        ("A39", 40),
        ("New", None),
    ]


def test_weather_key_audit_detects_invalid_hours_duplicates_and_conflicts(spark):
    complete_day_rows = [
        make_weather_hour(hour, lat_bucket=lat)
        for hour in range(24)
        for lat in (1.0, 2.0)
    ]
    anomalous_rows = [
        make_weather_hour(24, lat_bucket=2.0),
        *[make_weather_hour(10, temperature_f=NAN)] * 3,
        make_weather_hour(11),
        make_weather_hour(11, time="11:00"),
    ]
    audit_df = audits.weather_key_audit(
        frame(spark, schemas.WEATHER, complete_day_rows + anomalous_rows),
        frame(spark, schemas.PLAYS, [make_play("p")]),
    )
    assert sorted(collect_tuples(audit_df.drop("lon_bucket", "date"))) == [
        (2.0, 25, 0, 0, 0, 0),
        (42.3, 5, 22, 2, 1, 2),
    ]
