"""Test reports and audits on a small dataset against hand-computed results."""

from datetime import date
from math import inf

import pyarrow.parquet as pq
import pytest

from playcast import queries, schemas
from playcast.operators import marts
from playcast.operators.sketches import approx_top_tracks
from playcast.sources.inputs import INPUT_SCHEMAS
from tests.rows import (
    WEATHER_CODE_ROWS,
    DAY,
    HOUR,
    to_arrow_table,
    at,
    frame,
    make_observation,
    make_play,
    collect_tuples,
    make_weather_hour,
)

QUERIES = queries.discover_queries()
LEAP_NIGHT = at(-17 * 24 * HOUR + 1.5 * HOUR)


def make_run_log_entry(
    run_id, offset_seconds, status, failed_task=None, counts="{}", dag_id="job"
):
    values = (dag_id, run_id, status, failed_task, counts, at(offset_seconds))
    return dict(zip(schemas.RUN_LOG.names, values, strict=True))


# Weather: hour 10 is Fair, hour 13 is Wet with a duplicate key, and hour 14 has an unmapped code.
TABLES = {
    "bronze_plays": [
        make_play("a", artist_name="Bo"),
        make_play("a", artist_name="Bo", received_at=at(12 * HOUR)),
        make_play("a", artist_name="Beaten", played_at=at(10 * HOUR + 2.9)),
        make_play("B", artist_name="Bo", track_name="Another spelling"),
        make_play("c", artist_name="ann", track_id="t2"),
        make_play(
            "d",
            artist_name="ann",
            played_at=at(13 * HOUR),
            latitude=42.25,
            album_name=None,
        ),
        make_play("e", artist_name="Bo", played_at=at(14 * HOUR)),
        make_play(
            "f", artist_name="Cy", played_at=at(HOUR), latitude=42.34, release_date=None
        ),
        make_play(
            "g",
            artist_name="Cy",
            played_at=LEAP_NIGHT,
            latitude=42.35,
            release_date=None,
        ),
        *[
            make_play(id, artist_name="Di", played_at=at(0), latitude=None, source=None)
            for id in "ihh"
        ],
    ],
    "bronze_weather": [
        make_weather_hour(10),
        make_weather_hour(13, weather_code=2),
        make_weather_hour(13, weather_code=3, temperature_f=None),
        make_weather_hour(14, weather_code=9),
    ],
    "weather_codes": WEATHER_CODE_ROWS,
    "run_log": [
        *[make_run_log_entry("1", 0, "failure", "load")] * 2,
        make_run_log_entry(
            "1",
            1,
            "success",
            counts='{"mart_a": 10, "mart_é": 1, "note": 1, "note": 1}',
        ),
        make_run_log_entry(
            "2", 2, "success", counts='{"mart_a": 5, "mart_é": "1", "mart_b": 1.5}'
        ),
        make_run_log_entry("2", 2, "success", counts='{"mart_a": 1}'),
        make_run_log_entry("3", 3, "success", counts='{"mart_a": 2}'),
        make_run_log_entry("3", 3, "failure", "fetch", counts='{"mart_a": 99}'),
        make_run_log_entry("1", 0, "failure", dag_id="Job"),
    ],
    "player_observations": [
        make_observation(0, "a"),
        make_observation(160, "b"),
        make_observation(170, "a"),
        make_observation(200, "c", duration_ms=None),
        make_observation(5, "a", device_id="other"),
    ],
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("few")
    for name, rows in TABLES.items():
        pq.write_table(
            to_arrow_table(INPUT_SCHEMAS[name], rows), input_dir / f"{name}.parquet"
        )

    def run_query(query_name, *columns, **options):
        return sorted(
            collect_tuples(
                QUERIES[query_name](spark, str(input_dir), **options), *columns
            )
        )

    return run_query


def test_top_artists_counts_weather_join_fanout_and_breaks_ties_by_code_point(result):
    assert result("top_artists", n=3) == [(1, "Bo", 3), (2, "ann", 3), (3, "Cy", 2)]


def test_weather_share_excludes_plays_without_category(result):
    assert result("weather_share") == [("Fair", 3, 60.0), ("Wet", 2, 40.0)]


def test_recent_plays_keeps_weather_join_fanout_and_uses_local_time(result):
    assert result("recent_plays", n=3) == [
        (1, "Mar 18, 2024 10:00", "Title", "Bo", "Album", 50.0, None, "afternoon"),
        (2, "Mar 18, 2024 09:00", "Title", "ann", None, None, "Drizzle", "afternoon"),
        (3, "Mar 18, 2024 09:00", "Title", "ann", None, 50.0, "Drizzle", "afternoon"),
    ]


def test_weather_affinity(result):
    assert result("artist_weather_affinity") == [
        ("Bo", "Fair", 2, 1.0, 0.6, pytest.approx(5 / 3)),
        ("ann", "Fair", 1, 1 / 3, 0.6, pytest.approx(5 / 9)),
        ("ann", "Wet", 2, 2 / 3, 0.4, pytest.approx(5 / 3)),
    ]


def test_top_tracks_uses_lexicographically_smallest_name(result):
    assert result("top_tracks_by_weather") == [
        ("Fair", "morning", 1, "t1", "Another spelling", "Bo", 2),
        ("Fair", "morning", 2, "t2", "Title", "ann", 1),
        ("Wet", "afternoon", 1, "t1", "Title", "ann", 2),
    ]


def test_replay_audit_counts_duplicates_and_distinct_versions(result):
    assert result("replay_audit") == [
        ("a", 3, 2, at(11 * HOUR), at(12 * HOUR), at(10 * HOUR), 2),
        ("h", 2, 1, at(11 * HOUR), at(11 * HOUR), at(0), 0),
    ]


def test_double_commit_audit_is_null_safe(result):
    assert result("double_commit_audit") == [
        ("t1", at(0), None, None, -71.1, 2, "h"),
        ("t1", at(10 * HOUR), "ios", 42.3, -71.1, 2, "B"),
    ]


def test_grid_rounding_mismatch_reports_only_half_up_vs_half_even_differences(result):
    assert result("grid_rounding_mismatch") == [
        ("d", 42.25, -71.08, 42.3, -71.1, 42.2, -71.1)
    ]


def test_weather_coverage_assigns_one_reason_per_play(result):
    assert result("weather_coverage") == [
        (date(2024, 3, 1), 1, 0, 1, 0, 0, 0),
        (DAY, 8, 2, 0, 1, 1, 4),
    ]


def test_run_history_deduplicates_entries_and_treats_ties_as_failures(result):
    assert result("run_history") == [
        ("Job", 1, 1, 0, None, None),
        ("job", 3, 1, 1, at(3), "fetch"),
    ]


def test_mart_count_drift_allows_exact_halving_and_ignores_non_integer_counts(result):
    columns = ("mart", "run_id", "row_count", "previous_count", "dropped")
    assert result("mart_count_drift", *columns) == [
        ("mart_a", "1", 10, None, False),
        ("mart_a", "2", 5, 10, False),
        ("mart_a", "3", 2, 5, True),
        ("mart_é", "1", 1, None, False),
    ]


def test_track_completion_includes_open_runs(result):
    assert result("track_completion") == [
        ("a", 3, 2, 1, 1 / 3, 190_000, 200_000),
        ("b", 1, 1, 0, 0.0, 10_000, 0),
        ("c", 1, 1, 1, 1.0, 0, 0),
    ]


def test_mean_temperature_includes_outliers(spark):
    readings = {
        "huge": [1e12, 50.0],
        "only": [3e10],
        "hot": [inf, 1.0],
        "even": [1e12, -1e12],
    }
    rows = [
        make_play("p", artist_name=name, temperature_f=value, lat_bucket=float(cell))
        for cell, (name, values) in enumerate(readings.items())
        for value in values
    ]
    enriched_df = frame(spark, schemas.ENRICHED_PLAYS, rows)
    for build_mart in (marts.plays_by_artist, marts.plays_by_location):
        means = sorted(
            mean for (mean,) in collect_tuples(build_mart(enriched_df), "avg_temp_f")
        )
        assert means == [0.0, 3e10, 500_000_000_025.0, inf]


def test_approx_top_tracks_returns_n_tracks_for_uniform_distribution(spark):
    uniform_df = spark.range(400_000).selectExpr("string(id) AS track_id")
    assert len(set(collect_tuples(approx_top_tracks(uniform_df, 20), "track_id"))) == 20
