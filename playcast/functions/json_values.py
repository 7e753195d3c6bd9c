"""Strict parsers for scalar JSON values.

Spark's type coercion is lenient: 12.7 becomes 12, ``true`` becomes 1, and ``2001-06`` a date.
To avoid this, the text is preprocessed with ``mark_field_values`` and all fields are read as
strings. JSON strings then start with a marker, while other values keep their original text. Each
parser takes such a value and returns null unless it has the expected type. Parsers never raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_MARKER = "="

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP = rf"\A{_STRING_MARKER}({_DATE}[T ]{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?)(?:Z|[+-]{_HOUR_MINUTE})?\z"

_NUMBER = r"(-?)(0|[1-9]\d*+)(?:\.(\d++))?(?:[eE]([+-]?\d++))?"
_CHARACTERS = r'(?:[^"\\]++|\\.)*+'
_STRING = f'"{_CHARACTERS}"'
# The lookbehind excludes opening and escaped quotes, so the matched quote closes a field name.
_KEY_SEPARATOR = r'"(?<=[^\\\s,:\[{]")\s*+:\s*+'


def mark_field_values(text: Column) -> Column:
    """Prefix string field values with a marker and quote numeric field values in JSON text.

    The result is valid JSON only if ``text`` was.
    """
    marked = F.regexp_replace(text, f'{_KEY_SEPARATOR}"', f"$0{_STRING_MARKER}")
    return F.regexp_replace(marked, f"({_KEY_SEPARATOR})({_NUMBER})", '$1"$2"')


def mark_array_strings(text: Column) -> Column:
    """Prefix the string elements of JSON arrays with the marker."""
    skip_pattern = rf'[^"]++|{_STRING}\s*+:\s*+(?:{_STRING})?'
    return F.regexp_replace(
        text, rf'\G((?:{skip_pattern})*+")({_CHARACTERS}")', f"$1{_STRING_MARKER}$2"
    )


def blank_long_field_names(text: Column, max_length: int) -> Column:
    """Replace JSON field names longer than ``max_length`` characters with empty strings."""
    long_name = rf'(")(?:[^"\\]|\\.){{{max_length},}}+(")(?=\s*+:)'
    shortened = F.regexp_replace(text, f"{long_name}|({_STRING}?)", "$1$2$3")
    return F.when(F.octet_length(text) > max_length, shortened).otherwise(text)


def bare_nan_as_null(text: Column | str) -> Column:
    """Replace each unquoted ``NaN`` in JSON text with ``null``."""
    return F.regexp_replace(text, rf'\G((?:[^"N]++|{_STRING})*+)NaN', "$1null")


def nesting_depth(text: Column) -> Column:
    """Return the maximum nesting depth of arrays and objects in JSON ``text``."""
    brackets = F.split(F.regexp_replace(text, rf'{_STRING}?|[^"\[\]{{}}]++', ""), "")

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc["now"] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.struct(
            depth.alias("now"), F.greatest(depth, acc["most"]).alias("most")
        )

    initial = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))
    return F.aggregate(brackets, initial, update_depth)["most"]


def as_text(value: Column) -> Column:
    """Parse a JSON string, stripping its marker."""
    return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))


def as_number(value: Column) -> Column:
    """Parse a JSON number as a double."""
    return value.try_cast("double")


def as_integer(value: Column) -> Column:
    """Parse a JSON number that has no fraction or exponent and fits in a bigint."""
    return value.try_cast("long")


def as_whole_number(value: Column) -> Column:
    """Parse a whole JSON number that fits in a bigint, e.g. ``210``, ``210.0`` or ``2.1e2``.

    The digits are inspected directly because casting to double would lose precision.
    """
    sign, int_part, fraction, exponent = (
        F.regexp_extract(value, rf"\A{_NUMBER}\z", group) for group in range(1, 5)
    )
    zero = F.lit("0")
    digits = F.rtrim(F.concat(int_part, fraction), zero)
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    num_zeros = F.length(int_part) + shift - F.length(digits)
    normalized = (
        F.when(value.rlike(r"\A-?\d++\z"), value)
        .when((int_part != "") & (digits == ""), zero)
        .when(
            (int_part != "") & num_zeros.between(0, 18),
            F.concat(sign, digits, F.repeat(zero, num_zeros)),
        )
    )
    return normalized.try_cast("long")


def _extract_from_string(value: Column, pattern: str) -> Column:
    """Return the first capture group if ``pattern`` matches an entire JSON string, else null."""
    return F.nullif(
        F.regexp_extract(value, rf"\A{_STRING_MARKER}{pattern}\z", 1), F.lit("")
    )


def as_quotable_number(value: Column) -> Column:
    """Parse a JSON number or a plain decimal string as a double."""
    return as_number(
        F.coalesce(_extract_from_string(value, r"(-?\d+(?:\.\d+)?)"), value)
    )


def as_quotable_whole_number(value: Column) -> Column:
    """Parse a whole number from a JSON number or a plain decimal string."""
    return F.coalesce(
        as_whole_number(value),
        as_integer(_extract_from_string(value, r"(-?\d+)(?:\.0+)?")),
    )


def as_date(value: Column) -> Column:
    """Parse a string containing a valid ``YYYY-MM-DD`` date."""
    return _extract_from_string(value, f"({_DATE})").try_cast("date")


def as_date_or_year(value: Column) -> Column:
    """Parse a date, mapping a bare year (1 to 9999, integer or four-digit string) to 1 January."""
    year = as_integer(F.coalesce(_extract_from_string(value, r"(\d{4})"), value))
    valid_year = F.when(year.between(1, 9999), year).cast("int")
    return F.coalesce(as_date(value), F.make_date(valid_year, F.lit(1), F.lit(1)))


def as_instant(value: Column) -> Column:
    """Parse an ISO 8601 timestamp, truncated to microseconds. Assume UTC if it has no offset."""
    local_ts = F.concat(F.regexp_extract(value, _TIMESTAMP, 1), F.lit("Z")).try_cast(
        "timestamp"
    )
    # Apply the offset manually because a cast rejects offsets beyond 18 hours.
    sign = F.substring(value, -6, 1)
    hours, minutes = (
        F.substring(value, start, 2).try_cast("long") for start in (-5, -2)
    )
    offset_us = (hours * 60 + minutes) * 60_000_000
    signed_offset_us = (
        F.when(sign == "+", offset_us).when(sign == "-", -offset_us).otherwise(0)
    )
    return F.timestamp_micros(F.unix_micros(local_ts) - signed_offset_us)
