"""Small DataFrames built from job parameters."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], ddl: str
) -> DataFrame:
    """Embed a few rows in the query plan as a literal. Missing fields are null and type mismatches fail.

    Unlike ``createDataFrame``, this starts no Python workers and gives Spark a size estimate.
    """
    rows_json = json.dumps(list(rows), default=lambda value: value.isoformat())
    parsed = F.from_json(
        F.lit(rows_json), ArrayType(StructType.fromDDL(ddl)), {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
