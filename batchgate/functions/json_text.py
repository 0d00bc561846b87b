"""Strict JSON parsing built on Spark's VARIANT type, which preserves the type of every value."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from batchgate.functions.tuning import evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UNLIMITED_LENGTH_OPTIONS = dict.fromkeys(("maxStringLen", "maxNumLen"), str(2**31 - 1))

# Limits that Spark still enforces: VARIANT value size, nesting depth and key length.
_MAX_VALUE_BYTES = 2**27
_MAX_DEPTH = 990
_MAX_NAME_LENGTH = 50_000

# Maps VARIANT type names to JSON type names.
_SPARK_TO_JSON_TYPES = {
    "BIGINT": "integer",
    "DECIMAL": "float",
    "DOUBLE": "float",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key; by default Spark rejects the document.

    This is only available as a session setting, so call it before using the parsers below.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_strict(text: Column, data_type: str) -> Column:
    """Parse text containing exactly one JSON value; return null otherwise.

    Spark ignores trailing content after the first value. To detect it, wrap the text in an array
    ending in a sentinel derived from its hash, which is parsed second only if nothing trails the value.
    """
    sentinel = F.concat(F.lit("["), F.xxhash64(text).cast("string"), F.lit("]"))
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return evaluate_once(
        F.from_json(
            wrapped,
            f"array<{data_type}>",
            _STRICT_JSON_OPTIONS | _UNLIMITED_LENGTH_OPTIONS,
        ),
        lambda parsed: F.when(
            F.to_json(F.get(parsed, 1)) == sentinel, F.get(parsed, 0)
        ),
    )


def exceeds_json_limits(text: Column) -> Column:
    """Check whether unparseable text may be valid JSON that exceeds Spark's size or depth limits."""
    is_too_deep = F.regexp_replace(text, r"[^\[\]{}]+", "").rlike(
        rf"[\[{{]{{{_MAX_DEPTH}}}"
    )
    has_long_key = text.rlike(rf'"[^"]{{{_MAX_NAME_LENGTH},}}+"\s*:')
    return (F.octet_length(text) > _MAX_VALUE_BYTES) | is_too_deep | has_long_key


def variant_to_map(value: Column) -> Column:
    """Convert a VARIANT object to ``map<string,variant>``; return null for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def parse_json_object(text: Column) -> Column:
    """Parse a single well-formed JSON object into a map; return null for any other input."""
    return variant_to_map(_parse_strict(text, "variant"))


def parse_json_object_array(text: Column) -> Column:
    """Parse a single well-formed JSON array of objects; return null for any other input."""
    parsed = _parse_strict(text, "array<variant>")
    return evaluate_once(
        parsed, lambda items: F.when(F.forall(items, _is_object), items)
    )


def _is_object(value: Column) -> Column:
    """Check for an object. Only objects cast to a struct, and a dummy field avoids copying data."""
    return F.try_variant_get(value, "$", "struct<_: variant>").isNotNull()


def json_type(value: Column) -> Column:
    """Return a value's JSON type, such as ``integer`` or ``object``, or null for a JSON null."""
    type_map = F.map_from_arrays(
        F.lit(list(_SPARK_TO_JSON_TYPES)), F.lit(list(_SPARK_TO_JSON_TYPES.values()))
    )
    return type_map[F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)]


def narrow_integers(text: Column) -> Column:
    """Truncate numbers to fit 64 bits for type inference, as VARIANT reads wider integers as floats."""
    string_or_digits = r'("(?:[^"\\]++|\\.)*+")|([0-9]{18})[0-9]++'
    narrowed = F.regexp_replace(text, string_or_digits, "$1$2")
    return F.when(text.rlike("[0-9]{19}"), narrowed).otherwise(text)


def json_integer(value: Column) -> Column:
    """Extract a 64-bit JSON integer; return null for any other value."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Extract a JSON number as a double; return null for any other value."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))


def json_string(value: Column) -> Column:
    """Extract a JSON string with its escapes decoded; return null for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))
