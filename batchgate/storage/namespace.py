"""A catalog schema that holds a deployment's tables."""

from __future__ import annotations

import atexit
import json
from contextlib import suppress
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from batchgate.schemas import TableSpec
from batchgate.storage.folder import Folder
from batchgate.storage.lease import lease
from batchgate.storage.partitions import Partitioning
from batchgate.storage.scratch import create_scratch_folder
from batchgate.storage.table import StoredTable

DEFAULT_BUCKETS = 16

_BUCKETS_METADATA_FILE = "_buckets"
_CONTENTS = "saved_contents"


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _drop_scratch_namespace(spark: SparkSession, name: str) -> None:
    """Drop a scratch namespace from a persistent metastore, unless the session has already stopped."""
    with suppress(Py4JError, PySparkException, ConnectionError):
        spark.sql(f"DROP NAMESPACE IF EXISTS {name} CASCADE")


class Namespace:
    """A schema, named ``schema`` or ``catalog.schema``, that is created if it does not exist.

    Its tables are external, one folder each under ``location``, so a session without a persistent
    metastore can recover them by opening the same location. New tables that support upserts split
    each date into ``buckets`` hash buckets; an upsert rewrites only the buckets of the replaced keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self.spark = spark
        self._buckets = buckets
        quoted_name = _quote_identifier(*name.split("."))
        clause = (
            f" LOCATION {_quote_literal(Folder(spark, location).qualified())}"
            if location
            else ""
        )
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted_name}{clause}")
        db = spark.catalog.getDatabase(quoted_name)
        self.catalog = db.catalog
        self.schema = db.name
        self.location = unquote(db.locationUri)
        self._tables: dict[str, StoredTable] = {}
        self._opening = Lock()

    @classmethod
    def scratch(cls, spark: SparkSession, buckets: int = 1) -> Namespace:
        """Create an empty temporary namespace on shared storage for the lifetime of the application."""
        name = f"batchgate_{uuid4().hex}"
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_scratch_namespace, spark, name)
        return cls(spark, name, create_scratch_folder(spark), buckets)

    def qualified(self, table_name: str) -> str:
        return _quote_identifier(self.catalog, self.schema, table_name)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table that another job writes."""
        return self.table(spec).read()

    def table(self, spec: TableSpec) -> StoredTable:
        """Open a table for writing, creating it if needed. Existing rows are preserved."""
        with self._opening:
            if spec.name not in self._tables:
                self._tables[spec.name] = self._open(spec)
        return self._tables[spec.name]

    def save(self, table_name: str, df: DataFrame) -> None:
        """Save a derived dataset as a table, overwriting any existing data and schema.

        The data is written as a single partition, which Spark swaps in only after all rows are
        written. If the source fails, the existing data is left intact.
        """
        catalog = self.spark.catalog
        qualified_name = self.qualified(table_name)
        observation = Observation()
        if (
            catalog.tableExists(qualified_name)
            and catalog.getTable(qualified_name).tableType != "EXTERNAL"
        ):
            raise ValueError(f"{qualified_name} exists and is not an external table")
        out_df = df.observe(observation, F.count("*").alias("rows")).withColumn(
            _CONTENTS, F.lit("current")
        )
        writer = out_df.write.partitionBy(_CONTENTS).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(f"{self.location}/{table_name}", mode="overwrite")
        if not observation.get.get("rows"):
            df.limit(0).write.parquet(self._saved_in(table_name), mode="overwrite")
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        self.register(table_name, self._saved_in(table_name))

    def saved(self, table_name: str) -> DataFrame:
        """Read a dataset written by ``save``."""
        if not self.spark.catalog.tableExists(self.qualified(table_name)):
            self.register(table_name, self._saved_in(table_name))
        return self.spark.read.table(self.qualified(table_name))

    def register(self, table_name: str, path: str) -> str:
        """Register existing Parquet files as an external table and return its qualified name."""
        self.spark.catalog.createTable(self.qualified(table_name), path, "parquet")
        return self.qualified(table_name)

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, next to the tables whose state it tracks."""
        return f"{self.location}/_checkpoints/{stream_name}"

    def _saved_in(self, table_name: str) -> str:
        return f"{self.location}/{table_name}/{_CONTENTS}=current"

    def _open(self, spec: TableSpec) -> StoredTable:
        name = self.qualified(spec.name)
        root = Folder(self.spark, self.location)
        partitioning = Partitioning(
            spec, self._buckets_of(root / spec.name) if spec.bucket_by else 1
        )
        if self.spark.catalog.tableExists(name):
            self._require_layout(name, partitioning)
        else:
            (root / spec.name).create()
            clause = (
                f"PARTITIONED BY ({', '.join(partitioning.columns)})"
                if spec.partition_by
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({partitioning.ddl}) USING parquet {clause} OPTIONS"
                f" (partitionOverwriteMode 'dynamic') LOCATION {_quote_literal(f'{self.location}/{spec.name}')}"
            )
        return StoredTable(name, partitioning, root)

    def _buckets_of(self, folder: Folder) -> int:
        """Return a table's bucket count, fixed at creation. Counts above one are stored in its folder."""
        metadata_file = folder / _BUCKETS_METADATA_FILE
        if self._buckets > 1 and not metadata_file.exists():
            with lease(
                Folder(
                    self.spark,
                    f"{self.location}/_writers/{folder.name}{_BUCKETS_METADATA_FILE}",
                )
            ):
                if not folder.exists():
                    folder.write_note(_BUCKETS_METADATA_FILE, str(self._buckets))
        return (
            int(folder.read_note(_BUCKETS_METADATA_FILE))
            if metadata_file.exists()
            else 1
        )

    def _require_layout(self, name: str, partitioning: Partitioning) -> None:
        """Validate an existing table's layout, so that overwriting one partition cannot erase the others."""
        details = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0]
        )
        options = {
            key.lower(): value
            for key, value in details.get("storage_properties", {}).items()
        }
        if (
            {column["name"] for column in details["columns"]}
            != {
                *partitioning.spec.columns,
                *partitioning.columns,
            }
            or details.get("partition_columns", []) != partitioning.columns
            or options.get("partitionoverwritemode") != "dynamic"
        ):
            raise ValueError(
                f"{name} exists with other columns, partitions or overwrite mode"
            )
