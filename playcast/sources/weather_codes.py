"""Manually maintained lookup table of weather code descriptions, categories and severities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playcast import schemas
from playcast.session import create_literal_df

# The WMO weather interpretation codes, each with a category and a severity from 0 to 5.
WMO_CODES = (
    (0, "Clear sky", "Clear", 0),
    (1, "Mainly clear", "Clear", 0),
    (2, "Partly cloudy", "Cloudy", 1),
    (3, "Overcast", "Cloudy", 1),
    (45, "Foggy", "Fog", 2),
    (48, "Depositing rime fog", "Fog", 2),
    (51, "Light drizzle", "Rain", 2),
    (53, "Moderate drizzle", "Rain", 2),
    (55, "Dense drizzle", "Rain", 3),
    (56, "Light freezing drizzle", "Rain", 3),
    (57, "Heavy freezing drizzle", "Rain", 4),
    (61, "Slight rain", "Rain", 2),
    (63, "Moderate rain", "Rain", 3),
    (65, "Heavy rain", "Rain", 4),
    (66, "Light freezing rain", "Rain", 3),
    (67, "Heavy freezing rain", "Rain", 4),
    (71, "Slight snow", "Snow", 3),
    (73, "Moderate snow", "Snow", 3),
    (75, "Heavy snow", "Snow", 4),
    (77, "Snow grains", "Snow", 2),
    (80, "Slight rain showers", "Rain", 2),
    (81, "Moderate rain showers", "Rain", 3),
    (82, "Violent rain showers", "Rain", 5),
    (85, "Slight snow showers", "Snow", 3),
    (86, "Heavy snow showers", "Snow", 4),
    (95, "Thunderstorm", "Storm", 5),
    (96, "Thunderstorm with slight hail", "Storm", 5),
    (99, "Thunderstorm with heavy hail", "Storm", 5),
)

# Spreadsheet-style CSV: a header row, quotes escaped by doubling, and whitespace preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def wmo_codes(spark: SparkSession) -> DataFrame:
    """Return the built-in lookup table for providers that report WMO codes."""
    return create_literal_df(spark, WMO_CODES, schemas.WEATHER_CODES)


def read_codes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read weather codes from CSV. A malformed line or mismatched header fails the job."""
    codes = spark.read.csv(
        path,
        schema=schemas.WEATHER_CODES,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_DIALECT,
    )
    # Spark reads empty strings as null, but this table's string columns are never null.
    return codes.fillna("")


def write_codes_csv(codes: DataFrame, path: str) -> None:
    """Export weather codes to a new directory as a single CSV file for manual editing."""
    codes.coalesce(1).write.csv(path, quoteAll=True, **_CSV_DIALECT)
