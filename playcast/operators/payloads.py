"""Validation and serialization of the JSON payloads posted by mobile clients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast import schemas
from playcast.functions import json_values
from playcast.functions.clock import hour_start, format_iso_timestamp, utc_date
from playcast.functions.grid import finite_or_null
from playcast.functions.raw_keys import raw_key
from playcast.operators.joins import join_summary
from playcast.operators.json_records import RecordSchema, typed_fields, with_fields

MALFORMED_PAYLOAD = "payload"

_PAYLOAD_PARSERS: RecordSchema = {
    "id": json_values.as_text,
    "track_id": json_values.as_text,
    "track_name": json_values.as_text,
    "artist_name": json_values.as_text,
    "album_name": json_values.as_text,
    "duration_ms": json_values.as_quotable_whole_number,
    "played_at": json_values.as_instant,
    "release_date": json_values.as_date_or_year,
    "latitude": json_values.as_quotable_number,
    "longitude": json_values.as_quotable_number,
}
_OPTIONAL_FIELDS = ("release_date", "latitude", "longitude")
_VALID_RANGES = {
    "duration_ms": (0, 2**63 - 1),
    "latitude": (-90, 90),
    "longitude": (-180, 180),
}


def _is_invalid_field(name: str) -> Column:
    is_invalid = F.col(name).isNull()
    if name in _VALID_RANGES:
        is_invalid |= ~F.col(name).between(*_VALID_RANGES[name])
    if name in _OPTIONAL_FIELDS:
        is_invalid &= F.col("fields")[name].isNotNull()
    return is_invalid


def validate_payloads(requests: DataFrame) -> DataFrame:
    """Parse ``payload`` into typed play columns and add ``bad_fields`` and ``valid``.

    ``bad_fields`` lists the invalid fields alphabetically, or is ``payload`` if the text is not
    a single JSON object. Malformed payloads never fail the job. Supports streaming DataFrames.
    """
    invalid_fields = F.concat_ws(
        ",",
        *[F.when(_is_invalid_field(name), name) for name in sorted(_PAYLOAD_PARSERS)],
    )
    return (
        with_fields(requests, F.col("payload"), list(_PAYLOAD_PARSERS))
        .withColumns(typed_fields(_PAYLOAD_PARSERS))
        .withColumn(
            "bad_fields",
            F.when(F.col("fields").isNull(), MALFORMED_PAYLOAD).otherwise(
                invalid_fields
            ),
        )
        .withColumn("valid", F.col("bad_fields") == "")
        .drop("fields")
    )


def encode_payload() -> Column:
    """Serialize a row's play fields as the single-line JSON object a client would post."""
    wire_overrides = {
        "album_name": F.coalesce("album_name", F.lit("")),
        "duration_ms": F.coalesce("duration_ms", F.lit(0)),
        "played_at": format_iso_timestamp("played_at"),
        "latitude": finite_or_null(F.col("latitude")),
        "longitude": finite_or_null(F.col("longitude")),
    }
    fields = [
        wire_overrides.get(name, F.col(name)).alias(name)
        for name in schemas.PLAY_EVENT.names
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Deserialize payloads produced by ``encode_payload``, which need no validation."""
    decoded = payloads.withColumn("play", F.from_json("payload", schemas.PLAY_EVENT))
    return decoded.select("play.*", "payload")


def hourly_ingest_health(requests: DataFrame) -> DataFrame:
    """Count accepted, rejected and late requests by source and arrival hour. Supports streaming."""
    is_late = F.col("valid") & (utc_date("played_at") < utc_date("received_at"))
    return (
        validate_payloads(requests)
        .groupBy("source", hour_start("received_at").alias("hour_start"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if("valid").alias("accepted"),
            F.count_if(~F.col("valid")).alias("rejected"),
            F.count_if(F.col("bad_fields") == MALFORMED_PAYLOAD).alias("unreadable"),
            F.count_if(is_late).alias("late"),
        )
    )


def storage_keys(requests: DataFrame, extension: str = "json") -> DataFrame:
    """Return each request's file-per-request storage key and the number of requests sharing it.

    Keys have one-second resolution, so colliding requests would overwrite each other. Collisions
    are counted and joined back because a window would put a burst of requests into one task.
    """
    arrivals = requests.select(
        "request_id", "source", F.unix_seconds("received_at").alias("second")
    )
    collisions = (
        arrivals.groupBy("source", "second")
        .agg(F.count("*").alias("sharing"))
        .where(F.col("sharing") > 1)
    )
    arrival_ts = F.timestamp_seconds("second")
    return join_summary(arrivals, collisions, ["source", "second"]).select(
        "request_id",
        raw_key(arrival_ts, "source", extension=extension).alias("raw_key"),
        raw_key(arrival_ts, "source", extension=extension, by_minute=False).alias(
            "hour_key"
        ),
        F.coalesce("sharing", F.lit(1)).alias("sharing"),
    )
