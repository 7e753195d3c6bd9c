"""Skew-tolerant joins that have no built-in Spark operator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.operators.ordered import LastNonNull, build_ordered_groups
from playcast.session import checkpoint

# Keys are broadcast as 8-byte hashes, so this caps the broadcast size regardless of key width.
MAX_BROADCAST_KEYS = 10_000_000

# Up to this many values use an IN filter, which lets the scan skip non-matching pages.
_MAX_IN_LIST_VALUES = 500


def prefilter_by_keys(history: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """Return a superset of the ``history`` rows whose ``keys`` appear in ``wanted``.

    Filtering on read keeps most of a large history out of later shuffles. The filter is a
    broadcast semi join on the ``wanted`` keys or, if there are too many, on those also present in
    ``history``. If that still exceeds the broadcast limit, ``history`` is returned unfiltered.
    """
    key_hash = F.xxhash64(*keys)
    lookup_hashes = checkpoint(wanted.select(key_hash.alias("_digest")).distinct())
    hash_count = lookup_hashes.count()
    if hash_count > MAX_BROADCAST_KEYS:
        lookup_hashes = checkpoint(lookup_hashes.intersect(history.select(key_hash)))
        hash_count = lookup_hashes.count()
    if hash_count > MAX_BROADCAST_KEYS:
        return history
    if hash_count == 0:
        return history.limit(0)
    return history.join(
        F.broadcast(lookup_hashes), key_hash == F.col("_digest"), "left_semi"
    )


def key_hashes(df: DataFrame, key: str, at_least: int = 1) -> DataFrame:
    """Return the distinct hashes of ``key`` that occur ``at_least`` times or more."""
    counts = df.groupBy(F.xxhash64(key).alias("_digest")).count()
    return counts.where(F.col("count") >= at_least).drop("count")


def flag_by_key_hash(
    df: DataFrame, key: str, hashes: DataFrame, name: str
) -> DataFrame:
    """Add the flag ``name``, true where the hash of ``key`` is in ``hashes`` (see ``key_hashes``).

    False positives are possible. ``df`` is not shuffled, so an exact check can follow on just the
    flagged rows. The hashes are counted eagerly; above the broadcast limit, every row is flagged.
    """
    if hashes.count() > MAX_BROADCAST_KEYS:
        return df.withColumn(name, F.lit(True))
    joined = df.join(F.broadcast(hashes), F.xxhash64(key) == F.col("_digest"), "left")
    return joined.withColumn(name, F.col("_digest").isNotNull()).drop("_digest")


def lookup_by_key(
    history: DataFrame, wanted: DataFrame, key: str, *, exact: bool = True
) -> DataFrame:
    """Return the ``history`` rows whose string ``key`` appears in ``wanted``, filtering on read.

    ``exact=False`` avoids a shuffle but may also return other keys, each with all of its rows.
    """
    distinct_keys = wanted.select(key).distinct()
    collected_keys = distinct_keys.limit(_MAX_IN_LIST_VALUES + 1).collect()
    if len(collected_keys) > _MAX_IN_LIST_VALUES:
        candidates = prefilter_by_keys(history, wanted, key)
        return (
            join_summary(candidates, distinct_keys, [key], "left_semi")
            if exact
            else candidates
        )
    return history.where(F.col(key).isin([value for (value,) in collected_keys]))


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``df`` to a ``summary`` that was just aggregated by ``keys``.

    Spark splits a skewed join partition only if both sides come directly from a shuffle.
    A summary joined on its grouping keys reuses its partitioning, which prevents this. Joining on
    a struct of the keys forces another shuffle of the summary, so a hot key can be split.
    """
    join_key = F.struct(*keys)
    keyed_summary = summary.withColumn("_key", join_key).drop(*keys)
    return df.withColumn("_key", join_key).join(keyed_summary, "_key", how).drop("_key")


def asof_join(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    *,
    rows_order: tuple[str, str],
    facts_order: tuple[str, str],
    name: str,
) -> DataFrame:
    """Add the struct ``name``: the latest of ``facts`` with matching keys at or before each row.

    Each order is a (timestamp, tiebreaker) column pair; among facts with equal timestamps, the
    highest tiebreaker wins. Both sides are unioned into one timeline and the facts are
    forward-filled, so each row matches at most one fact. Both inputs are read more than once.
    All rows of ``df`` are preserved, including duplicates.
    """

    def to_timeline(
        side: DataFrame, order: tuple[str, str], side_order: int, struct_name: str
    ) -> DataFrame:
        time_column, tiebreaker_column = order
        return side.select(
            *keys,
            F.col(time_column).alias("_time"),
            F.lit(side_order).alias("_turn"),
            F.col(tiebreaker_column).alias("_number"),
            F.struct(*[column for column in side.columns if column not in keys]).alias(
                struct_name
            ),
        )

    timeline = to_timeline(facts, facts_order, 0, "_fact").unionByName(
        to_timeline(df, rows_order, 1, "_row"), allowMissingColumns=True
    )
    groups = build_ordered_groups(timeline, keys, ["_time", "_turn", "_number"])
    forward_filled = groups.running(**{name: LastNonNull(F.col("_fact"))}).rows
    return forward_filled.where(F.col("_turn") == 1).select(*keys, "_row.*", name)
