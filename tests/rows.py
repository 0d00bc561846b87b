"""Helpers for building small test inputs and collecting results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

from batchgate.schemas import TableSpec
from tests.comparison import to_tuples

_ARROW_TYPES = {
    "string": pyarrow.string(),
    "int": pyarrow.int32(),
    "bigint": pyarrow.int64(),
    "double": pyarrow.float64(),
    "date": pyarrow.date32(),
    "timestamp": pyarrow.timestamp("us", "UTC"),
    "decimal(12,2)": pyarrow.decimal128(12, 2),
    "array<string>": pyarrow.list_(pyarrow.string()),
}

DAY = date(2024, 3, 1)
NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


class Stop(Exception):
    """Raised to simulate the process being killed."""


def stop(*_, **__) -> None:
    raise Stop


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def load(
    job: str, status: str = "success", on: date = DAY, table: str = "t", **more
) -> dict:
    """Build a completion ledger row."""
    key = {"batch_date": on, "job_name": job, "table_name": table}
    return {**key, "status": status, "completed_at": NOON, **more}


def make_call(
    call_id: int, job: str, status: str = "success", seconds: float = 0, **more
) -> dict:
    """Build a completion log row."""
    row = load(job, status, completed_at=at(seconds))
    return {**row, "call_id": call_id, "batch_date": DAY.isoformat(), **more}


def job(name: str, *requires: str | None, bundle: str = "core", **more) -> dict:
    """Build a manifest row."""
    return {
        "silver_job": name,
        "bundle": bundle,
        "entry_no": 1,
        "requires": requires,
        **more,
    }


def make_landed_file(file_id: int, job: str, file_name: str, body: str | None) -> dict:
    """Build a landing table row."""
    return {
        **load(job),
        "file_id": file_id,
        "file_name": file_name,
        "body": body,
        "landed_at": NOON,
    }


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pyarrow.Table:
    schema = pyarrow.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}
    )
    return pyarrow.Table.from_pylist(list(rows), schema)


def create_dataframe(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows))


def write_export(
    output_dir: Path, tables: Iterable[tuple[TableSpec, Iterable[Mapping]]]
) -> str:
    for spec, rows in tables:
        pyarrow.parquet.write_table(
            make_arrow_table(spec, rows), output_dir / f"{spec.name}.parquet"
        )
    return str(output_dir)


def read_parquet_rows(data_dir: str, spec: TableSpec) -> list[dict]:
    return pyarrow.parquet.read_table(f"{data_dir}/{spec.name}.parquet").to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
