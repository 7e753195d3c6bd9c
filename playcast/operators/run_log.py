"""Health metrics for scheduled jobs, derived from the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.functions.json_values import as_integer
from playcast.functions.measures import most_frequent
from playcast.operators.json_records import with_fields
from playcast.operators.ordered import PreviousNonNull, build_ordered_groups
from playcast.session import checkpoint

SUCCESS = "success"
FAILURE = "failure"


def run_history(log: DataFrame) -> DataFrame:
    """Summarize each job's total, failed and recovered runs and its most frequently failing task.

    A run's status comes from its latest log entry. Duplicate entries are counted once.
    """
    failed = F.col("status") == FAILURE
    succeeded = F.col("status") == SUCCESS
    newest_first = F.struct((-F.unix_micros("ran_at")).alias("age"), "status")
    runs = log.groupBy("dag_id", "run_id").agg(
        F.min(newest_first)["status"].alias("status"),
        F.bool_or(failed).alias("ever_failed"),
        F.max(F.when(succeeded, F.col("ran_at"))).alias("succeeded_at"),
    )
    run_stats = runs.groupBy("dag_id").agg(
        F.count("*").alias("runs"),
        F.count_if(failed).alias("failed_runs"),
        F.count_if(succeeded & F.col("ever_failed")).alias("recovered_runs"),
        F.max("succeeded_at").alias("last_success_at"),
    )
    top_failed_tasks = (
        log.where(failed & F.col("task_failed").isNotNull())
        .distinct()
        .groupBy("dag_id", "task_failed")
        .count()
        .groupBy("dag_id")
        .agg(
            most_frequent(F.col("task_failed"), F.col("count")).alias("top_failed_task")
        )
    )
    return run_stats.join(top_failed_tasks, "dag_id", "left")


def mart_count_drift(log: DataFrame, alarm_ratio: float = 0.5) -> DataFrame:
    """Track mart row counts, flagging those below ``alarm_ratio`` times the previous run's."""
    counts = (
        with_fields(log.where(F.col("status") == SUCCESS), F.col("row_counts"))
        .select(
            "dag_id", "run_id", "ran_at", F.explode("fields").alias("mart", "value")
        )
        .withColumn("row_count", as_integer(F.col("value")))
        .where(F.col("mart").startswith("mart_") & F.col("row_count").isNotNull())
        .groupBy("dag_id", "run_id", "mart")
        .agg(F.max(F.struct("ran_at", "row_count")).alias("latest"))
        .select("dag_id", "run_id", "mart", "latest.*")
    )
    series = build_ordered_groups(
        checkpoint(counts), ["dag_id", "mart"], ["ran_at", "run_id"]
    )
    below_threshold = F.col("row_count") < F.col("previous_count") * alarm_ratio
    return series.running(
        previous_count=PreviousNonNull(F.col("row_count"))
    ).rows.withColumn("dropped", F.coalesce(below_threshold, F.lit(False)))
