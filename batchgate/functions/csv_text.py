"""Parsing of CSV text whose header varies between files.

Spark's CSV reader applies one column order to all files and cannot distinguish empty fields from
missing ones, so landed files are parsed with regular expressions instead. All quantifiers are
possessive, which keeps matching linear and avoids stack overflows on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchgate.functions.tuning import evaluate_once

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
# Only a leading quote opens a quoted field; an unterminated one extends to the end of the input.
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_CONTENT}'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*)'


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records, including the header and skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def parse_csv_fields(record: Column) -> Column:
    """Split a record into field values, unquoted but otherwise unchanged."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    trailing_text = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, trailing_text)).otherwise(
        field
    )


def csv_header_positions(header: Column) -> Column:
    """Map each header name to its zero-based position, keeping the last occurrence of duplicates."""

    def deduplicate_by_name(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~entry["name"].eqNullSafe(F.get(entries, i + 1)["name"]),
        )

    indexed_names = F.transform(
        header, lambda name, position: F.struct(name.alias("name"), position)
    )
    return F.map_from_entries(
        evaluate_once(F.sort_array(indexed_names), deduplicate_by_name)
    )


def csv_fields_to_map(positions: Column, fields: Column) -> Column:
    """Map each header name to its value, using null for missing trailing fields."""
    return F.transform_values(positions, lambda _, position: F.get(fields, position))
