"""Data quality checks and violation reporting for the models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playcast.operators.joins import flag_by_key_hash, key_hashes
from playcast.schemas import extend
from playcast.session import checkpoint, create_literal_df

CHANNELS = ("ios", "lastfm")

CHECK_KEY = (
    StructType()
    .add("model", "string")
    .add("column_name", "string")
    .add("check_name", "string")
)


class Check(NamedTuple):
    """A check on one model column; ``accepted`` lists the values ``accepted_values`` allows."""

    model: str
    column_name: str
    check_name: Literal["not_null", "unique", "accepted_values"]
    accepted: tuple[str, ...] = ()

    @property
    def key(self) -> tuple[str, str, str]:
        """The key that identifies this check in results."""
        return self.model, self.column_name, self.check_name

    def suspects(self) -> Column:
        """Return a predicate for candidate violations. ``unique`` needs a count to confirm them."""
        value = F.col(self.column_name)
        if self.check_name == "not_null":
            return value.isNull()
        if self.check_name == "unique":
            return value.isNotNull()
        if self.check_name == "accepted_values":
            return value.isNotNull() & ~value.isin(*self.accepted)
        raise ValueError(f"unknown check {self.check_name!r}")


def not_null(model: str, *columns: str) -> list[Check]:
    """Create a ``not_null`` check for each column."""
    return [Check(model, column, "not_null") for column in columns]


MODEL_CHECKS = (
    *not_null(
        "stg_plays",
        "id",
        "track_id",
        "track_name",
        "artist_name",
        "played_at",
        "source",
    ),
    Check("stg_plays", "id", "unique"),
    Check("stg_plays", "source", "accepted_values", CHANNELS),
    *not_null("stg_weather", "lat_bucket", "lon_bucket", "hour", "weather_date"),
    *not_null("plays_enriched", "id", "track_name", "artist_name", "played_at"),
    Check("plays_enriched", "id", "unique"),
    *not_null("mart_plays_by_artist", "artist_name"),
    Check("mart_plays_by_artist", "artist_name", "unique"),
    *not_null("mart_plays_by_location", "lat_bucket", "lon_bucket"),
    *not_null("mart_plays_by_weather", "weather_category"),
    *not_null("mart_new_album_rotation", "artist_name", "album_name"),
)


def find_violations(
    models: Mapping[str, DataFrame], checks: Sequence[Check] = MODEL_CHECKS
) -> DataFrame:
    """Return one row per check and ``bad_value``, with the ``row_count`` for that value.

    Each model is scanned once, regardless of how many checks it has. A preliminary pass counts the
    hashes of a column that must be unique, so that only potential duplicates are shuffled.
    """
    checks_by_model: dict[str, dict[int, Check]] = {}
    for check_id, check in enumerate(checks):
        checks_by_model.setdefault(check.model, {})[check_id] = check
    candidates = [
        _find_candidate_violations(models[model], model_checks)
        for model, model_checks in checks_by_model.items()
    ]
    counts = (
        reduce(DataFrame.unionByName, candidates)
        .groupBy("number", "bad_value")
        .agg(F.sum("rows").alias("row_count"))
    )
    return (
        counts.join(F.broadcast(_checks_to_df(counts.sparkSession, checks)), "number")
        .select(*CHECK_KEY.names, "bad_value", "row_count")
        .where((F.col("check_name") != "unique") | (F.col("row_count") > 1))
    )


def _checks_to_df(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    rows = [(*check.key, check_id) for check_id, check in enumerate(checks)]
    return create_literal_df(spark, rows, extend(CHECK_KEY).add("number", "integer"))


def _find_candidate_violations(df: DataFrame, checks: Mapping[int, Check]) -> DataFrame:
    """Return each candidate's check ID (``number``), ``bad_value`` and row count (``rows``)."""
    unique_check_id = next(
        (i for i, check in checks.items() if check.check_name == "unique"), None
    )
    if unique_check_id is not None:
        key = checks[unique_check_id].column_name
        df = flag_by_key_hash(
            df, key, checkpoint(key_hashes(df, key, at_least=2)), "_may_repeat"
        )

    def build_candidate(check_id: int, check: Check) -> Column:
        value = F.col(check.column_name).cast("string")
        candidate = F.struct(F.lit(check_id).alias("number"), value.alias("bad_value"))
        if check_id == unique_check_id:
            return F.when(check.suspects() & F.col("_may_repeat"), candidate)
        return F.when(check.suspects(), candidate)

    candidate_cols = F.inline(
        F.array(*[build_candidate(*item) for item in checks.items()])
    )
    candidates = df.select("*", candidate_cols).where(F.col("number").isNotNull())
    if unique_check_id is None:
        return candidates.select("number", "bad_value", F.lit(1).alias("rows"))
    # Grouping by the key as well avoids a shuffle when the model is already partitioned by it.
    return (
        candidates.groupBy(key, "number", "bad_value")
        .agg(F.count("*").alias("rows"))
        .where((F.col("number") != unique_check_id) | (F.col("rows") > 1))
        .select("number", "bad_value", "rows")
    )


def run_checks(
    models: Mapping[str, DataFrame], checks: Sequence[Check] = MODEL_CHECKS
) -> DataFrame:
    """Return each check's ``failures`` (null rows or distinct invalid values) and ``passed``."""
    violations = find_violations(models, checks)
    failure_count = F.when(
        F.col("check_name") == "not_null", F.col("row_count")
    ).otherwise(1)
    all_checks = _checks_to_df(violations.sparkSession, checks).drop("number")
    return (
        violations.select(*CHECK_KEY.names, failure_count.alias("failures"))
        .unionByName(all_checks.withColumn("failures", F.lit(0)))
        .groupBy(*CHECK_KEY.names)
        .agg(F.sum("failures").alias("failures"))
        .withColumn("passed", F.col("failures") == 0)
    )


def failed_checks(results: DataFrame) -> list[str]:
    """Return a message per failed check in ``run_checks`` results; empty if all checks passed."""
    return sorted(
        f"{row.check_name} on {row.model}.{row.column_name}: {row.failures}"
        for row in results.where(~F.col("passed")).collect()
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``name`` and ``row_count`` in a single query."""
    counts = [
        table.agg(F.lit(name).alias("name"), F.count("*").alias("row_count"))
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
