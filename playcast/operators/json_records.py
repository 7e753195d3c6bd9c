"""Parse columns of untrusted JSON text into typed records inside the JVM.

Only requested fields are materialized. Others are syntax-checked and skipped, regardless of
size or depth. For duplicate field names, the last value wins.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.functions import json_values
from playcast.functions.evaluation import pushdown_barrier

# Maps each field of a JSON record to its parser from ``json_values``.
RecordSchema = Mapping[str, Callable[[Column], Column]]

_JSON_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}

# Well below the parser's field name length limit, which is not configurable.
_MAX_FIELD_NAME_LENGTH = 20_000

# Spark cannot return a more deeply nested value as a string; this is not configurable either.
_MAX_NESTING_DEPTH = 1000


def _object_type(field_names: Sequence[str] | None) -> str:
    if field_names is None:
        return "map<string, string>"
    return f"struct<{', '.join(f'{name}: string' for name in (*field_names, 'seal'))}>"


def _normalize_json(text: Column) -> Column:
    return json_values.mark_field_values(
        json_values.blank_long_field_names(text, _MAX_FIELD_NAME_LENGTH)
    )


def _with_json_values(
    df: DataFrame, name: str, text: Column, element_type: str
) -> DataFrame:
    """Parse comma-separated JSON values in ``text`` into the array ``name``; null if malformed.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in two sentinels containing its hash. They parse as the first and last
    elements only if the text has no unmatched closing delimiter.
    """
    hashed_df = df.withColumn("_text", text).withColumn(
        "_hash", F.hex(F.xxhash64("_text"))
    )
    sentinel = F.concat(F.lit('{"seal":"'), "_hash", F.lit('"}'))
    wrapped_json = F.concat(
        F.lit('{"list":['),
        sentinel,
        F.lit(","),
        "_text",
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    schema = f"list array<{element_type}>, damaged string"
    values = F.col("_parsed.list")

    def has_sentinel_at(index: int) -> Column:
        element = F.try_element_at(values, F.lit(index))
        return (
            element == sentinel
            if element_type == "string"
            else element["seal"] == F.col("_hash")
        )

    is_valid = (
        F.col("_parsed.damaged").isNull()
        & (F.size(values) > 2)
        & has_sentinel_at(1)
        & has_sentinel_at(-1)
    )
    return (
        hashed_df.withColumn(
            "_parsed", F.from_json(wrapped_json, schema, _JSON_PARSE_OPTIONS)
        )
        .withColumn(name, F.when(is_valid, F.slice(values, 2, F.size(values) - 2)))
        .drop("_text", "_hash", "_parsed")
    )


def with_fields(
    df: DataFrame, text: Column, field_names: Sequence[str] | None = None
) -> DataFrame:
    """Add ``fields``, which is null unless ``text`` is exactly one JSON object.

    It is a struct of ``field_names``, or by default a map of all fields, read with ``json_values``.
    """
    parsed_df = _with_json_values(
        df, "fields", _normalize_json(text), _object_type(field_names)
    )
    return parsed_df.withColumn(
        "fields", F.when(F.size("fields") == 1, F.col("fields")[0])
    )


def typed_fields(schema: RecordSchema) -> dict[str, Column]:
    """Extract typed columns from ``fields``; missing values and type mismatches become null."""
    return {name: parse(F.col("fields")[name]) for name, parse in schema.items()}


def with_json_records(
    files: DataFrame, body: Column, schema: RecordSchema, *, lone: bool
) -> DataFrame:
    """Add ``records``: the ``fields`` of each element of the JSON array ``body``; null if invalid.

    If ``lone`` is true, a single object is treated as a one-element array.
    """
    object_type = _object_type(list(schema))
    trimmed = F.col("_body")
    is_array = trimmed.startswith("[") & trimmed.endswith("]")
    elements_text = F.when(is_array, trimmed.substr(F.lit(2), F.length(trimmed) - 2))
    if lone:
        elements_text = elements_text.when(trimmed.startswith("{"), trimmed)
    files = files.withColumn("_body", F.btrim(body, F.lit(" \t\r\n")))
    files = files.withColumn("_inside", _normalize_json(elements_text))
    files = _with_json_values(files, "_objects", F.col("_inside"), object_type)

    # One non-object element fails the whole parse, so split such arrays into strings first.
    mixed_text = F.when(
        F.col("_objects").isNull(), json_values.mark_array_strings(F.col("_inside"))
    )
    files = _with_json_values(files, "_elements", mixed_text, "string")

    def parse_object(element: Column) -> Column:
        parsed = F.from_json(element, object_type, _JSON_PARSE_OPTIONS)
        return F.when(element.startswith("{"), parsed)

    records = (
        F.when(~is_array, F.when(F.size("_objects") == 1, F.col("_objects")))
        .when(trimmed.rlike(r"\A\[[ \t\r\n]*+\]\z"), F.array())
        .otherwise(F.coalesce("_objects", F.transform("_elements", parse_object)))
    )
    return files.withColumn("records", records).drop(
        "_body", "_inside", "_objects", "_elements"
    )


def parse_failure_reason(body: Column) -> Column:
    """Return the reason ``with_json_records`` failed to parse ``body``, or null on success.

    The depth limit applies only within requested fields and to arrays with non-object elements.
    """
    exceeds_max_depth = json_values.nesting_depth(body) > _MAX_NESTING_DEPTH
    reason = F.when(exceeds_max_depth, "nested too deeply").otherwise("unreadable body")
    return F.when(F.col("records").isNull(), reason)


def explode_records(
    files: DataFrame, schema: RecordSchema, required_fields: Sequence[str]
) -> DataFrame:
    """Explode each file's ``records`` into typed rows, indexed by ``position``.

    A rejected file yields a single row with its ``reason``. A record gets a ``reason`` if it is
    not an object or is missing any of ``required_fields``. Valid records have a null ``reason``.
    """
    is_rejected = F.col("reason").isNotNull()
    exploded = F.posexplode(
        F.when(~is_rejected, F.col("records")).otherwise(F.array(F.lit(None)))
    )
    missing_fields = F.concat_ws(
        ",", *[F.when(F.col(name).isNull(), name) for name in required_fields]
    )
    reason = (
        F.when(is_rejected, F.col("reason"))
        .when(F.col("fields").isNull(), "not an object")
        .when(missing_fields != "", F.concat(F.lit("lacks "), missing_fields))
    )
    file_columns = [
        name for name in files.columns if name not in ("body", "records", "reason")
    ]
    records = files.select(
        *file_columns, "reason", exploded.alias("position", "fields")
    )
    return records.withColumns(typed_fields(schema)).select(
        *file_columns,
        F.when(~is_rejected, F.col("position").cast("long")).alias("position"),
        *schema,
        pushdown_barrier(reason).alias("reason"),
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that have no rejection ``reason``."""
    return records.where(F.col("reason").isNull()).drop("reason")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return each rejection's location and reason; a null ``position`` means the whole file."""
    return records.where(F.col("reason").isNotNull()).select(
        "path", "position", "reason"
    )
