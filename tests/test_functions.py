from datetime import UTC, date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from playcast.functions import clock, grid, labels, measures, raw_keys
from tests.rows import HOUR, NAN, at, frame, collect_tuples


def evaluate(spark, data_type, values, *expressions):
    df = frame(spark, f"x {data_type}", [{"x": value} for value in values])
    rows = collect_tuples(
        df.select(*[expr.alias(f"c{n}") for n, expr in enumerate(expressions)])
    )
    return [row[0] for row in rows] if len(expressions) == 1 else rows


def test_grid_cell_matches_decimal_rounding(spark):
    values = [n / 100 for n in range(-18_000, 18_001, 5)] + [
        42.249999999999993,
        1e-9,
        -0.04,
    ]

    def round_values(mode):
        return [
            float(Decimal(repr(x)).quantize(Decimal("0.1"), mode)) + 0.0 for x in values
        ]

    half_up = evaluate(spark, "double", values, grid.grid_cell(F.col("x")))
    half_even = evaluate(spark, "double", values, grid.grid_cell_half_even(F.col("x")))
    assert list(map(repr, half_up)) == list(map(repr, round_values(ROUND_HALF_UP)))
    assert list(map(repr, half_even)) == list(map(repr, round_values(ROUND_HALF_EVEN)))


def test_grid_cell_is_null_for_non_finite_coordinates(spark):
    edge_cases = [None, NAN, float("inf"), float("-inf"), 1e300]
    assert evaluate(spark, "double", edge_cases, grid.grid_cell(F.col("x"))) == [
        *[None] * 4,
        1e300,
    ]


def test_date_parts_use_utc_including_before_epoch(spark):
    timestamps = [
        at(0),
        at(-0.000_001),
        datetime(1969, 12, 31, 23, 59, 58, 500_000, UTC),
    ]
    parts = (
        clock.utc_date("x"),
        clock.utc_hour("x"),
        clock.hour_start("x"),
        clock.format_iso_timestamp("x"),
    )
    assert evaluate(spark, "timestamp", timestamps, *parts) == [
        (
            ts.date(),
            ts.hour,
            ts.replace(minute=0, second=0, microsecond=0),
            f"{ts:%Y-%m-%dT%H:%M:%SZ}",
        )
        for ts in timestamps
    ]


def test_seconds_between_floors_negative_lags(spark):
    lag = clock.seconds_between(F.lit(at(0)), "x")
    assert evaluate(spark, "timestamp", [at(1.9), at(-0.1), at(-2)], lag) == [1, -1, -2]


def test_time_of_day_boundaries(spark):
    actual = evaluate(
        spark, "long", [4, 5, 11, 12, 16, 17, 20, 21], clock.time_of_day(F.col("x"))
    )
    assert (
        actual
        == "night morning morning afternoon afternoon evening evening night".split()
    )


def test_week_starts_on_monday_and_day_of_week_counts_from_sunday(spark):
    days = [date(2024, 3, 17), date(2024, 3, 18)]
    label = labels.weekday_label(clock.day_of_week("x"))
    assert evaluate(spark, "date", days, clock.week_start(F.col("x")), label) == [
        (date(2024, 3, 11), "Sun"),
        (date(2024, 3, 18), "Mon"),
    ]


def test_temperature_band_rounds_to_nearest_ten(spark):
    actual = evaluate(
        spark, "double", [44.9, 45, -4, -5, None], measures.temperature_band("x")
    )
    assert list(map(repr, actual)) == ["40.0", "50.0", "0.0", "-10.0", "None"]


def test_local_time_follows_daylight_saving(spark):
    timestamps = [
        datetime(2024, 3, 10, *time, tzinfo=UTC)
        for time in [(4, 59), (6, 59, 59), (7, 0)]
    ]
    assert evaluate(spark, "timestamp", timestamps, labels.local_time_label("x")) == [
        "Mar 09, 2024 23:59",
        "Mar 10, 2024 01:59",
        "Mar 10, 2024 03:00",
    ]


def test_location_label_has_three_decimals_and_no_negative_zero(spark):
    label = labels.location_label("x", -F.col("x"))
    actual = evaluate(spark, "double", [43.5, 0.0004, 1.0005, None], label)
    assert actual == ["43.500, -43.500", "0.000, 0.000", "1.001, -1.001", None]


def test_raw_key_round_trips_arrival_time_and_channel(spark):
    key = raw_keys.raw_key("x", F.lit("last fm"), extension="..JSON")
    hourly_key = raw_keys.raw_key("x", F.lit("ios"), dataset="gps", by_minute=False)
    parsed_fields = raw_keys.parse_arrival_time(key), raw_keys.parse_channel(key)
    assert evaluate(
        spark, "timestamp", [at(17 * HOUR + 309.9)], key, hourly_key, *parsed_fields
    ) == [
        (
            "bronze/plays/dt=2024-03-18/last fm/hr=17/min=05/plays_20240318T170509Z.json",
            "bronze/gps/dt=2024-03-18/ios/hr=17/gps_20240318T170509Z.json",
            at(17 * HOUR + 309),
            "last fm",
        )
    ]
