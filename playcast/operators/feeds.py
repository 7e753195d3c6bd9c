"""Ingestion audits: rejected requests, message loss per device and incomplete loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.functions.clock import seconds_between, utc_date
from playcast.operators.payloads import validate_payloads
from playcast.session import checkpoint


def rejection_reasons(requests: DataFrame) -> DataFrame:
    """Count rejected requests by arrival date, source and invalid field, with an example id.

    A request with several invalid fields counts once for each. A client release that breaks a
    field shows up as a spike in that field's count.
    """
    invalid_fields = F.array_remove(F.split("bad_fields", ","), "")
    return (
        validate_payloads(requests)
        .withColumn("field", F.explode(invalid_fields))
        .groupBy(utc_date("received_at").alias("dt"), "source", "field")
        .agg(
            F.count("*").alias("requests"),
            F.min("request_id").alias("example_request_id"),
        )
    )


def signal_health(observations: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Report distinct, duplicate and lost messages and the maximum delay per device and feed.

    Devices number their messages, so a gap in the sequence indicates loss. The maximum delay
    is the ``max_lateness`` a stream would have needed to include every message.
    """

    def select_messages(df: DataFrame, feed: str, sent_at_column: str) -> DataFrame:
        delay = seconds_between(sent_at_column, "received_at")
        return df.select(
            "device_id", F.lit(feed).alias("feed"), "seq", delay.alias("delay_s")
        )

    lost_count = F.try_subtract(F.max("seq"), F.min("seq")) - (F.count("*") - 1)
    return (
        select_messages(observations, "player", "observed_at")
        .unionByName(select_messages(deliveries, "gps", "delivered_at"))
        .groupBy("device_id", "feed", "seq")
        .agg(F.count("*").alias("copies"), F.max("delay_s").alias("delay_s"))
        .groupBy("device_id", "feed")
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.col("copies") - 1).alias("repeats"),
            lost_count.alias("lost"),
            F.max("delay_s").alias("max_delay_s"),
        )
    )


def load_reconciliation(raw_plays: DataFrame, stored_plays: DataFrame) -> DataFrame:
    """Count the plays table's missing and surplus records against raw data, per arrival date.

    Records are compared by id and by row count per id. A date's ``status`` is ``complete``,
    ``no_raw`` if it has only stored plays, ``not_loaded`` or ``differs``. The last two set
    ``needs_load``.
    """
    dt = utc_date("received_at")
    raw_ids = checkpoint(
        raw_plays.select(dt.alias("dt"), "id", F.lit(True).alias("is_raw"))
    )
    # Collect the dates, since joining on date would send a high-volume day to a single task.
    raw_days = [
        day for (day,) in raw_ids.select(F.unix_date("dt")).distinct().collect()
    ]
    # On dates without raw data, stored plays are only counted, so avoid shuffling their ids.
    comparison_id = F.when(F.unix_date(dt).isin(raw_days), F.col("id"))
    count_diff = F.col("raw") - F.col("stored")
    has_raw = F.sum("raw") > 0
    has_mismatch = F.bool_or(count_diff != 0)
    status = (
        F.when(~has_raw, "no_raw")
        .when(~has_mismatch, "complete")
        .when(F.sum("stored") == 0, "not_loaded")
        .otherwise("differs")
    )
    return (
        raw_ids.union(stored_plays.select(dt, comparison_id, F.lit(False)))
        .groupBy("dt", "id")
        .agg(
            F.count_if("is_raw").alias("raw"),
            F.count_if(~F.col("is_raw")).alias("stored"),
        )
        .groupBy("dt")
        .agg(
            F.sum("raw").alias("raw_plays"),
            F.sum("stored").alias("stored_plays"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus"),
            (has_raw & has_mismatch).alias("needs_load"),
            status.alias("status"),
        )
    )
