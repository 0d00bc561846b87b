"""Readers for JSON and CSV files in a folder."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import islice
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.clock import parse_batch_date
from batchgate.sources.literals import create_literal_df
from batchgate.storage.folder import Folder
from batchgate.storage.scratch import create_scratch_folder

_FILES_PER_LISTING = 10_000


def read_data_file(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a trusted file, or a glob of files with the same layout, choosing the format by extension.

    A ``.json`` file holds one array of objects, and its types are inferred. A ``.csv`` file has a
    header and is read as strings, with '' for empty fields. Pass ``schema`` to override inference.
    Use ``read_folder`` for landed files, which may be malformed or have inconsistent schemas.
    """
    suffix = PurePosixPath(path).suffix.lower()
    if suffix == ".json":
        return spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
    if suffix == ".csv":
        return spark.read.csv(
            path, schema, header=True, multiLine=True, escape='"'
        ).fillna("")
    raise ValueError(f"Neither a .json nor a .csv file: {path}")


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder)
        .drop("length")
    )


def _list_skipped_files(folder: Folder, copy_dir: Folder) -> Iterator[dict]:
    """Yield the files that Spark's readers skip: empty files and hidden paths (``_`` or ``.`` prefix).

    Non-empty hidden files are copied to ``copy_dir`` under a name that Spark will read. Only Hadoop's
    own marker files are excluded.
    """
    for index, (parts, size, modified_ms) in enumerate(folder.walk()):
        is_hidden = any(part.startswith(("_", ".")) for part in parts)
        is_marker = (
            parts[-1] == "_SUCCESS"
            or parts[-1].startswith(".")
            and parts[-1].endswith(".crc")
        )
        if (is_hidden or size == 0) and not is_marker:
            file = folder / "/".join(parts)
            if size:
                file.copy_to(copy_dir / str(index))
            yield {
                "path": file.qualified(),
                "copy": str(index),
                "modified": modified_ms,
            }


def _read_skipped_files(folder: Folder) -> DataFrame:
    spark = folder.spark
    copy_dir, listing_dir = (
        Folder(spark, create_scratch_folder(spark)) for _ in range(2)
    )
    entries = _list_skipped_files(folder, copy_dir)
    while batch := list(islice(entries, _FILES_PER_LISTING)):
        listing_dir.write_note(batch[0]["copy"], "\n".join(map(json.dumps, batch)))
    contents_df = _read_binary_files(spark, copy_dir.path).selectExpr(
        "substring_index(path, '/', -1) AS copy", "content"
    )
    return (
        spark.read.json(listing_dir.path, "path string, copy string, modified bigint")
        .join(contents_df, "copy", "left")
        .selectExpr(
            "path",
            "timestamp_millis(modified) AS modificationTime",
            "coalesce(content, X'') AS content",
        )
    )


def _to_landing_rows(files_df: DataFrame) -> DataFrame:
    id_prefix = F.regexp_extract("path", "/(-?[0-9]+)~[^/]*$", 1).try_cast("bigint")
    return files_df.select(
        F.coalesce(id_prefix, F.xxhash64("path")).alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
        F.col("modificationTime").alias("landed_at"),
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively, one row per file: ``file_id``, ``file_name``, ``body`` and ``landed_at``.

    A file named ``<number>~<name>`` uses that number as its id; other files use a hash of their path.
    The body is null unless the file is valid UTF-8. Empty and hidden files are included, except for
    ``_SUCCESS`` and ``.<name>.crc``.
    """
    df = _read_binary_files(spark, folder)
    root = Folder(spark, folder)
    if root.count_files() > df.count():
        df = df.unionByName(
            _read_skipped_files(root).join(df.select("path"), "path", "left_anti")
        )
    return _to_landing_rows(df)


def read_load_folder(
    spark: SparkSession, folder: str, *, job_name: str, table_name: str, batch_date: str
) -> DataFrame:
    """Read the files of one load into the landing table schema.

    A missing or empty folder produces one row with a null file name, which fails the load.
    """
    metadata = {
        "job_name": job_name,
        "table_name": table_name,
        "batch_date": parse_batch_date(batch_date),
    }
    files_df = read_folder(spark, folder) if Folder(spark, folder).exists() else None
    if files_df is None or files_df.isEmpty():
        files_df = _to_landing_rows(
            create_literal_df(
                spark, [{}], "path string, content binary, modificationTime timestamp"
            )
        )
    return files_df.withColumns(
        {name: F.lit(value) for name, value in metadata.items()}
    )
