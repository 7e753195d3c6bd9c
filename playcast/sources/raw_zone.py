"""Readers and parsers for the raw zone: the unprocessed play and weather JSON files.

Files are represented as a DataFrame of ``path`` and ``body``, read from a directory or from a table
that bundles them. Parsing never fails: invalid records get a ``reason``, for use by
``json_records.get_rejected_records``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playcast import schemas
from playcast.functions import json_values
from playcast.functions.clock import utc_date
from playcast.functions.raw_keys import parse_arrival_time, parse_channel
from playcast.operators.json_records import (
    RecordSchema,
    explode_records,
    filter_valid_records,
    parse_failure_reason,
    with_json_records,
)
from playcast.session import create_literal_df
from playcast.sources.folders import date_range, partition_glob, load_if_present

_WHOLE_FILE_OPTIONS = {"wholetext": True, "recursiveFileLookup": True}

_PARSERS_BY_TYPE = {
    "string": json_values.as_text,
    "long": json_values.as_whole_number,
    "double": json_values.as_number,
    "date": json_values.as_date,
    "timestamp": json_values.as_instant,
}


class NoRawFilesError(FileNotFoundError):
    """Raised when arrival days have no files, readable or not. Often indicates a wrong path."""

    def __init__(self, *days: date):
        super().__init__(f"there are no raw files for {', '.join(map(str, days))}")
        self.days = days


def _select_path_and_body(text_df: DataFrame) -> DataFrame:
    # Spark returns the path as a URI; escape the literal "+" so it is not decoded as a space.
    uri = F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    return text_df.select(F.url_decode(uri).alias("path"), F.col("value").alias("body"))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the file at ``path``, or all files under it; ``path`` may be a glob like ``site-*``."""
    return _select_path_and_body(spark.read.text(path, **_WHOLE_FILE_OPTIONS))


def read_days(spark: SparkSession, path: str, start: date, end: date) -> DataFrame:
    """Read arrival days ``start`` to ``end``, inclusive, from the ``dt=`` partitions in ``path``.

    Other partitions are not listed, and a day with no files is not an error.
    """
    pattern = partition_glob(path, "dt", date_range(start, end))
    text_df = load_if_present(
        spark.read.format("text").options(**_WHOLE_FILE_OPTIONS), pattern
    )
    return (
        create_literal_df(spark, [], schemas.RAW_FILES)
        if text_df is None
        else _select_path_and_body(text_df)
    )


def stream_files(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream each file under ``path`` once as it arrives, regardless of its modification time."""
    reader = spark.readStream.options(**{"maxFileAge": "36500d", **options})
    return _select_path_and_body(reader.text(path, **_WHOLE_FILE_OPTIONS))


def arrival_day_from_path() -> Column:
    """Extract the arrival day, as ``YYYY-MM-DD``, from the ``dt=`` partition in ``path``."""
    return F.regexp_extract("path", r"(?s).*dt=(\d{4}-\d\d-\d\d)/", 1)


def filter_files_by_day(
    files: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter play files to arrival days ``start`` to ``end``, inclusive; ``None`` is unbounded."""
    day = arrival_day_from_path()
    if start is not None and start == end:
        # A substring filter is cheaper than the regex and is pushed down to the scan.
        files = files.where(F.col("path").contains(f"dt={start}/"))
    if start is not None:
        files = files.where(day >= start.isoformat())
    if end is not None:
        files = files.where(day <= end.isoformat())
    return files


def _get_field_parsers(schema: StructType) -> RecordSchema:
    return {field.name: _PARSERS_BY_TYPE[field.dataType.typeName()] for field in schema}


def _get_required_fields(schema: StructType) -> list[str]:
    return [field.name for field in schema if not field.nullable]


def parse_play_files(files: DataFrame) -> DataFrame:
    """Parse files into one row per record, with ``source`` and ``received_at`` from the path.

    Each body is a JSON array of plays or a single play. Supports streaming DataFrames.
    """
    field_parsers = _get_field_parsers(schemas.PLAY_EVENT)
    parsed = with_json_records(files, F.col("body"), field_parsers, lone=True).select(
        "path",
        parse_channel("path").alias("source"),
        parse_arrival_time("path").alias("received_at"),
        "records",
        parse_failure_reason(F.col("body")).alias("reason"),
    )
    reason = F.when(F.col("received_at").isNull(), "unexpected path").otherwise(
        F.col("reason")
    )
    validated = parsed.withColumn("reason", reason)
    records = explode_records(
        validated, field_parsers, _get_required_fields(schemas.PLAY_EVENT)
    )
    return records.select("path", "position", *schemas.PLAYS.names, "reason")


def parse_raw_plays(files: DataFrame) -> DataFrame:
    """Return the valid plays in ``files``, including duplicates."""
    return filter_valid_records(parse_play_files(files))


def first_arrival_day(files: DataFrame) -> date | None:
    """Return the earliest arrival day with a valid play, without parsing later days' files."""
    days = (
        files.select(utc_date(parse_arrival_time("path")).alias("day"))
        .dropna()
        .distinct()
    )
    for (day,) in sorted(days.collect()):
        if not parse_raw_plays(filter_files_by_day(files, day, day)).isEmpty():
            return day
    return None


def parse_weather_files(files: DataFrame) -> DataFrame:
    """Parse JSON arrays of hourly weather into one row per record, treating ``NaN`` as null."""
    field_parsers = _get_field_parsers(schemas.WEATHER)
    normalized = files.withColumn("body", json_values.bare_nan_as_null("body"))
    parsed = with_json_records(normalized, F.col("body"), field_parsers, lone=False)
    validated = parsed.select(
        "path", "records", parse_failure_reason(F.col("body")).alias("reason")
    )
    records = explode_records(
        validated, field_parsers, _get_required_fields(schemas.WEATHER)
    )
    return records.select("path", "position", *schemas.WEATHER.names, "reason")
