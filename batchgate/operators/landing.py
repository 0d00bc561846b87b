"""Parse landed JSON and CSV files into records, entirely within the JVM.

The input has one row per file, with at least ``file_id``, ``file_name`` and the text ``body``.
Parsing is all-or-nothing per file: a truncated file yields none of its leading records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.functions.csv_text import (
    parse_csv_fields,
    csv_fields_to_map,
    csv_header_positions,
    split_csv_records,
)
from batchgate.functions.json_text import (
    exceeds_json_limits,
    json_integer,
    json_type,
    variant_to_map,
    json_number,
    parse_json_object_array,
    json_string,
    allow_duplicate_json_keys,
    narrow_integers,
)
from batchgate.functions.tuning import evaluate_once, prevent_inlining
from batchgate.operators.skew import skew_join, ensure_parallelism
from batchgate.schemas import LOAD_KEY, TABLE_KEY
from batchgate.storage.scratch import materialize

CSV_ORDER_FIELDS = [
    "order_id",
    "customer_id",
    "postal_code",
    "amount",
    "note",
    "coupon",
]

# Maps each order column to its JSON path and the extractor that enforces its type.
JSON_ORDER_FIELDS = {
    "order_id": ("$.order_id", json_integer),
    "customer_id": ("$.customer_id", json_integer),
    "amount": ("$.amount", json_number),
    "ship_region": ("$.ship_to.region", json_string),
    "postal_code": ("$.ship_to.postal_code", json_string),
    "note": ("$.note", json_string),
    "coupon": ("$.coupon", json_string),
}


def _with_file_format(files: DataFrame, spread: bool = True) -> DataFrame:
    """Add ``file_format`` from the case-insensitive file extension: ``json``, ``csv`` or null."""
    allow_duplicate_json_keys(files.sparkSession)
    suffix = F.regexp_substr("file_name", F.lit(r"(?i)(?<=\.)(?:json|csv)\z"))
    return (ensure_parallelism(files, "file_id") if spread else files).withColumn(
        "file_format", F.lower(suffix)
    )


def _parse_csv_records(body: Column) -> Column:
    """Parse a CSV file's data rows into VARIANT objects of strings, keyed by the file's own header."""

    def parse_data_rows(positions: Column, lines: Column) -> Column:
        def parse_row(line: Column) -> Column:
            return F.to_variant_object(
                evaluate_once(
                    parse_csv_fields(line),
                    lambda fields: csv_fields_to_map(positions, fields),
                )
            )

        return F.transform(F.slice(lines, 2, F.size(lines)), parse_row)

    def parse_with_header(lines: Column) -> Column:
        return evaluate_once(
            csv_header_positions(parse_csv_fields(F.get(lines, 0))),
            lambda positions: parse_data_rows(positions, lines),
        )

    return evaluate_once(split_csv_records(body), parse_with_header)


def parse_files(files: DataFrame, spread: bool = True) -> DataFrame:
    """Parse each file into VARIANT ``records`` with a ``record_count``, setting ``problem`` on failure.

    Pass ``spread=False`` to skip repartitioning when the files are already read by many tasks, as
    when reading a directory.
    """
    body = F.col("body")
    file_format = F.col("file_format")
    records = F.when(body.isNull(), None).when(
        file_format == "csv", _parse_csv_records(body)
    )
    failure_reason = (
        F.when(F.col("records").isNotNull(), None)
        .when(F.col("file_name").isNull(), "no_files")
        .when(file_format.isNull(), "unknown_suffix")
        .when(body.isNull(), "no_body")
        .when(exceeds_json_limits(body), "beyond_json_limits")
        .otherwise("bad_json")
    )
    parsed = _with_file_format(files, spread).withColumn(
        "records",
        prevent_inlining(
            records.when(file_format == "json", parse_json_object_array(body))
        ),
    )
    return parsed.withColumns(
        {"problem": failure_reason, "record_count": F.array_size("records")}
    )


def explode_file_records(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode ``parse_files`` output into one row per ``record``, with ``file_id`` and ``extra_columns``."""
    return parsed.select(
        *extra_columns, "file_id", F.explode("records").alias("record")
    )


def json_orders(parsed: DataFrame) -> DataFrame:
    """Extract typed orders from parsed JSON files. A field of the wrong type is null, never coerced."""
    columns = [
        extractor(F.try_variant_get("record", path, "variant")).alias(name)
        for name, (path, extractor) in JSON_ORDER_FIELDS.items()
    ]
    return explode_file_records(parsed.filter("file_format = 'json'")).select(
        "file_id", *columns
    )


def csv_orders(parsed: DataFrame) -> DataFrame:
    """Extract orders from parsed CSV files as strings. Empty fields are '' and missing fields are null."""
    columns = [
        F.try_variant_get("record", f"$.{name}", "string").alias(name)
        for name in CSV_ORDER_FIELDS
    ]
    return explode_file_records(parsed.filter("file_format = 'csv'")).select(
        "file_id", *columns
    )


def resent_files(files: DataFrame) -> DataFrame:
    """Find files whose body duplicates an earlier file for the same table, ignoring files without records.

    Only a digest of each body is shuffled. Each duplicate is paired with the earliest matching file
    rather than with every other copy.
    """
    content_key = [*TABLE_KEY, "digest"]
    digests = materialize(
        parse_files(files)
        .filter("record_count > 0")
        .select(
            "file_id",
            *LOAD_KEY,
            "landed_at",
            F.unhex(F.sha2("body", 256)).alias("digest"),
        )
    )
    earliest_files = digests.groupBy(*content_key).agg(
        F.min(F.struct("landed_at", "file_id", "batch_date")).alias("first")
    )
    return (
        skew_join(digests, earliest_files, content_key, spread_by=["file_id"])
        .filter("file_id <> first.file_id")
        .selectExpr(
            "file_id",
            *TABLE_KEY,
            "batch_date",
            "first.file_id AS first_file_id",
            "first.batch_date AS first_batch_date",
        )
    )


def _extract_field_types(record: Column) -> Column:
    return F.map_entries(
        F.transform_values(variant_to_map(record), lambda _, value: json_type(value))
    )


def profile_field_types(files: DataFrame) -> DataFrame:
    """Profile the field names and types in each table's files, with file counts and date ranges.

    Each file is reduced to its distinct fields in the task that parses it, so no records are shuffled.
    """
    body = F.col("body")
    header = parse_csv_fields(F.get(split_csv_records(body), 0))
    csv_fields = F.transform(
        header, lambda name: F.struct(name.alias("key"), F.lit("string").alias("value"))
    )
    json_fields = F.flatten(
        F.transform(
            parse_json_object_array(narrow_integers(body)), _extract_field_types
        )
    )
    distinct_fields = F.array_distinct(
        F.when(F.col("file_format") == "csv", csv_fields).otherwise(json_fields)
    )
    return (
        _with_file_format(files)
        .filter("file_format IS NOT NULL")
        .select(
            *LOAD_KEY, "file_format", F.inline(distinct_fields).alias("field", "kind")
        )
        .filter("kind IS NOT NULL")
        .groupBy(*TABLE_KEY, "file_format", "field", "kind")
        .agg(
            F.count("*").alias("files"),
            F.min("batch_date").alias("first_date"),
            F.max("batch_date").alias("last_date"),
        )
    )
