"""Tests for upserts too large to broadcast: shuffle volume, resulting rows and file counts."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.operators import sieve
from batchgate.schemas import COMPLETION_LEDGER, COMPLETION_LOG, LOAD_KEY, TableSpec
from batchgate.storage.namespace import Namespace
from batchgate.streaming.ledger import upsert_calls
from tests.rows import DAY, make_call, day, create_dataframe, load, values

pytestmark = pytest.mark.usefixtures("as_if_large")

LOAD_COUNT = 100_000


def count_shuffled_rows(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Count the shuffle records written by ``action``, using an event log scoped to that call."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    task_metrics = (
        json.loads(line).get("Task Metrics")
        for line in (log_dir / "events").read_text().splitlines()
    )
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
        if metrics
    )


def create_large_completion_log(spark: SparkSession) -> DataFrame:
    ids_df = spark.range(LOAD_COUNT).selectExpr(
        "id call_id", "string(id) job_name", "sha2(string(id), 256) run_id"
    )
    return ids_df.crossJoin(
        F.broadcast(
            create_dataframe(spark, COMPLETION_LOG, [make_call(0, "")]).drop(
                *ids_df.columns
            )
        )
    )


def test_upsert_calls_does_not_shuffle_ledger_or_earlier_calls(spark, ops, tmp_path):
    upsert_calls(ops, create_large_completion_log(spark))
    newer_call = make_call(-1, "1", "failed", 1)
    late_call = make_call(-2, "2", "failed", -1)
    new_job_call = make_call(-3, "new", "failed")
    calls_df = create_dataframe(
        spark, COMPLETION_LOG, [newer_call, late_call, new_job_call]
    )
    assert (
        0
        < count_shuffled_rows(spark, tmp_path, lambda: upsert_calls(ops, calls_df))
        < LOAD_COUNT / 100
    )
    ledger_df = ops.read(COMPLETION_LEDGER)
    assert (
        ledger_df.count()
        == ledger_df.select("job_name").distinct().count()
        == LOAD_COUNT + 1
    )
    assert values(ledger_df.filter("status = 'failed'"), "job_name") == [
        ("1",),
        ("new",),
    ]


def test_upsert_preserves_bitmap_false_positives_and_their_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "BITMAP_WORDS", 1)
    monkeypatch.setattr("batchgate.storage.table.MIN_COPIED_FILE_BYTES", 0)
    ledger = Namespace.scratch(spark, buckets=2).table(COMPLETION_LEDGER)
    existing_rows = [load(f"job{i}", on=day(i % 2)) for i in range(200)]
    updates = [{**row, "status": "failed"} for row in existing_rows[:30]] + [
        load("new", on=day(2))
    ]
    ledger.append(create_dataframe(spark, COMPLETION_LEDGER, existing_rows * 2))
    ledger.upsert(create_dataframe(spark, COMPLETION_LEDGER, updates), LOAD_KEY)
    assert values(ledger.read()) == values(
        create_dataframe(spark, COMPLETION_LEDGER, existing_rows[30:] * 2 + updates)
    )


def test_upsert_matches_narrower_key_types_but_not_null_keys(spark, ops):
    spec = TableSpec(
        "notes", {"id": "bigint", "note": "string", "day": "date"}, partition_by="day"
    )

    def create_notes_df(note: str, *ids: int | None) -> DataFrame:
        return create_dataframe(
            spark, spec, [{"id": note_id, "note": note, "day": DAY} for note_id in ids]
        )

    ops.table(spec).append(create_notes_df("old", 1, 2, None))
    ops.table(spec).upsert(
        create_notes_df("new", 1, None).withColumn("id", F.col("id").cast("int")),
        ["day", "id"],
    )
    assert values(ops.read(spec), "id", "note") == [
        (None, "new"),
        (None, "old"),
        (1, "new"),
        (2, "old"),
    ]


def test_repeated_upserts_do_not_accumulate_small_files(spark, ops):
    ledger = ops.table(COMPLETION_LEDGER)
    ledger.append(create_dataframe(spark, COMPLETION_LEDGER, map(load, "abc")))
    for job_name in "ab":
        ledger.upsert(
            create_dataframe(spark, COMPLETION_LEDGER, [load(job_name, "failed")]),
            LOAD_KEY,
        )
    assert (ledger.read().count(), len(ledger.read().inputFiles())) == (3, 1)
