"""Persist all findings of a check so that error messages can show a sample and reference the rest."""

from __future__ import annotations

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.errors import JobFailure
from batchgate.schemas import TableSpec
from batchgate.storage.namespace import Namespace
from batchgate.storage.scratch import frozen_and_measured

FINDINGS = TableSpec(
    "findings",
    {
        "report_id": "string",
        "found_at": "timestamp",
        "found_on": "date",
        "kind": "string",
        "message": "string",
    },
    partition_by="found_on",
)


def report_findings(
    ops: Namespace,
    error_cls: type[JobFailure],
    findings: DataFrame,
    message_col: Column,
) -> JobFailure | None:
    """Store one message per finding under a new report ID and return the error, or None if no findings."""
    with frozen_and_measured(
        findings.select(message_col.alias("message")), total=F.count("*")
    ) as (messages, metrics):
        if not metrics["total"]:
            return None
        table = ops.table(FINDINGS)
        report_id = uuid4().hex
        now = datetime.now(UTC)
        metadata = {
            "report_id": report_id,
            "found_at": now,
            "found_on": now.date(),
            "kind": error_cls.__name__,
        }
        table.append(
            messages.withColumns(
                {name: F.lit(value) for name, value in metadata.items()}
            )
        )
        return error_cls.of(
            messages.orderBy("message"),
            metrics["total"],
            f"{table.name} WHERE report_id = '{report_id}'",
        )
