"""Readers for a folder of input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playcast import schemas

INPUT_SCHEMAS = {
    "bronze_plays": schemas.PLAYS,
    "bronze_weather": schemas.WEATHER,
    "weather_codes": schemas.WEATHER_CODES,
    "play_requests": schemas.PLAY_REQUESTS,
    "raw_play_files": schemas.RAW_FILES,
    "raw_weather_files": schemas.RAW_FILES,
    "weather_responses": schemas.WEATHER_RESPONSES,
    "player_observations": schemas.PLAYER_OBSERVATIONS,
    "gps_deliveries": schemas.GPS_DELIVERIES,
    "run_log": schemas.RUN_LOG,
}

# The unique key column of each table of JSON documents.
_DOCUMENT_KEYS = {
    "play_requests": "request_id",
    "raw_play_files": "path",
    "raw_weather_files": "path",
}


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a full input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")


def stream_input(
    spark: SparkSession, folder: str, table: str, **options: str
) -> DataFrame:
    """Read an input table as a file stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).options(**options)
    # A file stream requires a directory or a glob; using a glob also supports a single file.
    return reader.parquet(f"{folder}/{{{table}.parquet}}")


def read_json_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table of JSON documents, repartitioned across all cores if small and in few files.

    Spark sizes scan tasks by compressed bytes, which leaves cores idle when each row is costly to
    parse. A larger table already has enough parallelism and is not shuffled.
    """
    df = read_input(spark, folder, table)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        df.rdd.getNumPartitions() <= num_cores and len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores, _DOCUMENT_KEYS[table]) if is_small else df
