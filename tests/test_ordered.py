import random
from itertools import accumulate

from pyspark.sql import functions as F

from playcast.operators import joins
from playcast.operators.ordered import (
    LastNonNull,
    Lead,
    PreviousNonNull,
    RunningSum,
    build_ordered_groups,
)
from playcast.operators.ranking import with_row_number, top_n, top_n_per_group
from tests.rows import NAN, collect_multiset, collect_dicts, frame, collect_tuples


def test_running_values_match_brute_force(spark, splitting):
    random_choice = random.Random(1).choice
    rows = [
        {"key": key, "step": step, "value": random_choice([None] * 9 + [step])}
        for key, size in {None: 90, "": 3, "big": 200, "big2": 60, "small": 5}.items()
        for step in range(size)
    ]
    source_df = frame(spark, "key string, step long, value long", rows)
    groups = build_ordered_groups(source_df, ["key"], ["step"])
    assert groups.is_split == splitting
    value_col = F.col("value")
    actual = groups.running(
        latest=LastNonNull(value_col),
        previous=PreviousNonNull(value_col),
        next=Lead(F.col("step")),
    )
    actual = actual.running(total=RunningSum(F.zeroifnull("latest"))).rows

    for key in {row["key"] for row in rows}:
        group_rows = [row for row in rows if row["key"] == key]
        latest = list(
            accumulate(
                (row["value"] for row in group_rows),
                lambda acc, x: acc if x is None else x,
            )
        )
        totals = list(accumulate(value or 0 for value in latest))
        for step, row in enumerate(group_rows):
            row |= {
                "latest": latest[step],
                "previous": latest[step - 1] if step else None,
            }
            row |= {
                "next": step + 1 if step + 1 < len(group_rows) else None,
                "total": totals[step],
            }
    assert collect_multiset(actual) == collect_multiset(rows)


def get_max_block_size(groups) -> int:
    return (
        groups.frame.groupBy(*groups.keys, "_block")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_hot_key_with_constant_timestamp_is_split_into_blocks(spark):
    df = spark.range(150_000).selectExpr(
        "if(id % 3 = 0, -1, id % 999) AS key", "0 AS time", "id"
    )
    assert (
        get_max_block_size(build_ordered_groups(df, ["key"], ["time", "id"])) < 15_000
    )


def test_duplicate_rows_are_split_into_blocks_and_preserved(spark):
    df = spark.range(150_000).selectExpr("0 AS key", "if(id % 3 = 0, -1, id) AS step")
    groups = build_ordered_groups(df, ["key"], ["step"])
    assert get_max_block_size(groups) < 15_000 and groups.rows.count() == 150_000


def test_asof_join_preserves_duplicate_left_rows(spark, splitting):
    left_df = spark.range(60).selectExpr("0 AS key", "id % 20 AS time", "0 AS n")
    right_df = spark.range(4).selectExpr(
        "0 AS key", "id % 2 * 10 + 5 AS since", "0 AS n"
    )
    order_kwargs = {"rows_order": ("time", "n"), "facts_order": ("since", "n")}
    joined_df = joins.asof_join(left_df, right_df, ["key"], **order_kwargs, name="fact")
    assert collect_multiset(joined_df, "fact.since") == {
        (None,): 15,
        (5,): 30,
        (15,): 15,
    }


def test_global_row_numbers_are_consecutive(spark, splitting):
    sorted_values = [None, float("-inf"), *map(float, range(60)), float("inf"), NAN]
    rows = [
        {"x": x, "place": position} for position, x in enumerate(sorted_values, start=1)
    ]
    actual = collect_dicts(
        with_row_number(frame(spark, "x double, place long", rows[::-1]), [], ["x"])
    )
    assert len(actual) == len(rows)
    assert all(row["position"] == row["place"] for row in actual)


def test_top_n_overall_and_per_group(spark):
    df = spark.range(10).withColumn("odd", F.col("id") % 2)
    assert collect_tuples(top_n(df, [F.desc("id")], 2), "position", "id") == [
        (1, 9),
        (2, 8),
    ]
    per_group_df = top_n_per_group(df, ["odd"], ["id"], 2)
    assert sorted(collect_tuples(per_group_df, "id", "position")) == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 2),
    ]


def test_join_summary_is_null_safe(spark):
    df = frame(spark, "key string", [{"key": None}, {"key": None}, {"key": "a"}])
    joined_df = joins.join_summary(df, df.groupBy("key").count(), ["key"])
    assert collect_multiset(joined_df) == {(None, 2): 2, ("a", 1): 1}


def test_prefilter_applies_only_within_broadcast_limit(spark, monkeypatch):
    history_df = spark.range(100)
    keys_df = spark.range(97, 200)
    assert sorted(
        collect_tuples(joins.prefilter_by_keys(history_df, keys_df, "id"))
    ) == [(97,), (98,), (99,)]
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 3)
    assert sorted(
        collect_tuples(joins.prefilter_by_keys(history_df, keys_df, "id"))
    ) == [(97,), (98,), (99,)]
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    assert joins.prefilter_by_keys(history_df, keys_df, "id") is history_df


def test_lookup_by_key_is_exact_for_any_key_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 600)
    history_df = spark.range(2_000).selectExpr("string(id % 1000) AS key")
    for key_count in (0, 3, 550, 700):
        keys_df = spark.range(key_count).selectExpr("string(id) AS key")
        assert joins.lookup_by_key(history_df, keys_df, "key").count() == 2 * key_count
