"""Schemas for all input and stored data. ``False`` marks a required (non-nullable) column."""

from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType


def extend(schema: StructType) -> StructType:
    """Return a copy of ``schema`` to add fields to, since ``StructType.add`` mutates in place."""
    return StructType(list(schema.fields))


# The payload that a device posts for one play event.
PLAY_EVENT = (
    StructType()
    .add("id", "string", False)
    .add("track_id", "string", False)
    .add("track_name", "string", False)
    .add("artist_name", "string", False)
    .add("album_name", "string")
    .add("duration_ms", "long")
    .add("played_at", "timestamp", False)
    .add("release_date", "date")
    .add("latitude", "double")
    .add("longitude", "double")
)

PLAYS = (
    extend(PLAY_EVENT).add("source", "string").add("received_at", "timestamp", False)
)

PLAY_REQUESTS = (
    StructType()
    .add("request_id", "long", False)
    .add("payload", "string")
    .add("source", "string", False)
    .add("received_at", "timestamp", False)
)

STAGED_PLAYS = (
    extend(PLAY_EVENT)
    .add("source", "string")
    .add("lat_bucket", "double")
    .add("lon_bucket", "double")
    .add("hour", "long")
)

ENRICHED_PLAYS = (
    extend(STAGED_PLAYS)
    .add("temperature_f", "double")
    .add("apparent_temp_f", "double")
    .add("precipitation_in", "double")
    .add("wind_speed_mph", "double")
    .add("weather_code", "long")
    .add("weather_description", "string")
    .add("weather_category", "string")
    .add("weather_severity", "long")
    .add("play_date", "date")
    .add("day_of_week", "long")
    .add("month", "long")
    .add("time_of_day", "string")
    .add("days_since_release", "long")
)

LANDED_PLAYS = StructType([PLAY_REQUESTS["request_id"], *PLAYS])

REJECTED_REQUESTS = extend(PLAY_REQUESTS).add("bad_fields", "string", False)

RAW_FILES = StructType().add("path", "string", False).add("body", "string", False)

REJECTED_RECORDS = (
    StructType()
    .add("path", "string", False)
    .add("position", "long")
    .add("reason", "string", False)
)

RAW_PLAYS = StructType([REJECTED_RECORDS["path"], REJECTED_RECORDS["position"], *PLAYS])

GEO_TIME_BUCKETS = (
    StructType()
    .add("dt", "date", False)
    .add("lat_bucket", "double", False)
    .add("lon_bucket", "double", False)
    .add("time_bucket", "string", False)
)

CELL_DAY = (
    StructType()
    .add("lat_bucket", "double", False)
    .add("lon_bucket", "double", False)
    .add("date", "date", False)
)

FAILED_LOOKUPS = extend(CELL_DAY).add("reason", "string", False)

INVALID_RESPONSES = extend(FAILED_LOOKUPS).add("response_id", "long", False)

WEATHER = (
    extend(CELL_DAY)
    .add("hour", "long", False)
    .add("time", "string")
    .add("temperature_f", "double")
    .add("apparent_temp_f", "double")
    .add("precipitation_in", "double")
    .add("weather_code", "long")
    .add("wind_speed_mph", "double")
)

REVISED_WEATHER = extend(WEATHER).add("response_id", "long")

WEATHER_CODES = (
    StructType()
    .add("weather_code", "long", False)
    .add("description", "string", False)
    .add("category", "string", False)
    .add("severity", "long", False)
)

# The provider's response for one cell and day: parallel arrays with one element per hour.
HOURLY = (
    StructType()
    .add("time", ArrayType(StringType()))
    .add("temperature_2m", ArrayType(DoubleType()))
    .add("apparent_temperature", ArrayType(DoubleType()))
    .add("precipitation", ArrayType(DoubleType()))
    .add("weather_code", ArrayType(LongType()))
    .add("wind_speed_10m", ArrayType(DoubleType()))
)

WEATHER_RESPONSES = (
    StructType()
    .add("response_id", "long", False)
    .add("lat_bucket", "double", False)
    .add("lon_bucket", "double", False)
    .add("request_date", "date", False)
    .add("fetched_at", "timestamp", False)
    .add("timed_out", "boolean", False)
    .add("hourly", HOURLY)
)

PLAYER_OBSERVATIONS = (
    StructType()
    .add("device_id", "string", False)
    .add("seq", "long", False)
    .add("observed_at", "timestamp", False)
    .add("status", "string", False)
    .add("item_kind", "string")
    .add("track_id", "string")
    .add("track_name", "string")
    .add("artist_name", "string")
    .add("album_name", "string")
    .add("duration_ms", "long")
    .add("release_date", "date")
    .add("logging_enabled", "boolean", False)
    .add("received_at", "timestamp", False)
)

GPS_FIX = (
    StructType()
    .add("latitude", "double")
    .add("longitude", "double")
    .add("accuracy_m", "double")
)

GPS_DELIVERIES = (
    StructType()
    .add("device_id", "string", False)
    .add("seq", "long", False)
    .add("delivered_at", "timestamp", False)
    .add("fixes", ArrayType(GPS_FIX), False)
    .add("received_at", "timestamp", False)
)

COMMIT = (
    StructType()
    .add("device_id", "string", False)
    .add("start_seq", "long", False)
    .add("committed_at", "timestamp", False)
)

CAPTURED_PLAYS = StructType([*COMMIT, *PLAY_EVENT.toNullable()])

RUN_LOG = (
    StructType()
    .add("dag_id", "string", False)
    .add("run_id", "string", False)
    .add("status", "string", False)
    .add("task_failed", "string")
    .add("row_counts", "string")
    .add("ran_at", "timestamp", False)
)

ARTIST_MART = (
    StructType()
    .add("artist_name", "string")
    .add("total_plays", "long")
    .add("unique_tracks", "long")
    .add("total_minutes", "double")
    .add("avg_temp_f", "double")
    .add("most_common_weather", "string")
    .add("most_common_time_of_day", "string")
    .add("first_played", "timestamp")
    .add("last_played", "timestamp")
)

WEATHER_MART = (
    StructType()
    .add("weather_category", "string")
    .add("weather_description", "string")
    .add("weather_severity", "long")
    .add("temp_bucket_f", "double")
    .add("play_count", "long")
    .add("minutes_listened", "double")
    .add("unique_artists", "long")
)

LOCATION_MART = (
    StructType()
    .add("lat_bucket", "double")
    .add("lon_bucket", "double")
    .add("play_count", "long")
    .add("minutes_listened", "double")
    .add("unique_artists", "long")
    .add("top_artist", "string")
    .add("avg_temp_f", "double")
)

ALBUM_MART = (
    StructType()
    .add("artist_name", "string")
    .add("album_name", "string")
    .add("release_date", "date")
    .add("days_until_first_play", "long")
    .add("total_plays", "long")
    .add("total_minutes", "double")
    .add("days_in_rotation", "long")
)

LISTENER_KPIS = (
    StructType()
    .add("device_id", "string", False)
    .add("total_plays", "long")
    .add("total_minutes", "double")
    .add("total_artists", "long")
    .add("total_tracks", "long")
    .add("top_artist", "string")
    .add("top_weather", "string")
    .add("weather_rows", "long")
    .add("location_rows", "long")
    .add("album_rows", "long")
)
