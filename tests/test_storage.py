"""Tests for stored tables, namespaces and scratch space."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse
from uuid import uuid4

import pytest

from batchgate.plans.maintenance import compact_table
from batchgate.schemas import COMPLETION_LEDGER, LOAD_KEY
from batchgate.storage.folder import Folder
from batchgate.storage.namespace import Namespace
from batchgate.storage.scratch import frozen, create_scratch_folder, get_shared_folder
from batchgate.storage.table import StoredTable
from tests.rows import Stop, day, create_dataframe, load, values


@pytest.fixture
def table(spark, ops) -> StoredTable:
    ledger = ops.table(COMPLETION_LEDGER)
    ledger.append(
        create_ledger_df(
            spark, load("a"), load("a"), load("b"), load("b"), load("c", on=day(1))
        )
    )
    return ledger


def create_ledger_df(spark, *rows):
    return create_dataframe(spark, COMPLETION_LEDGER, rows)


def read_job_names(table: StoredTable) -> str:
    return "".join(name for (name,) in values(table.read(), "job_name"))


def reopen_namespace(ops: Namespace) -> Namespace:
    """Open the same location with no registered tables, simulating a new process."""
    return Namespace(ops.spark, f"reopened_{uuid4().hex}", ops.location)


def test_upsert_replaces_all_matching_rows_and_keeps_unmatched_duplicates(spark, table):
    table.upsert(
        create_ledger_df(spark, load("a", "failed"), load("d", on=day(2))), LOAD_KEY
    )
    assert read_job_names(table) == "abbcd"
    assert values(table.read().filter("job_name = 'a'"), "status") == [("failed",)]


def test_upsert_does_not_rewrite_partitions_without_matching_rows(spark, table):
    def get_next_day_files() -> set:
        return set(values(table.read([day(1)]).selectExpr("input_file_name()")))

    original_files = get_next_day_files()
    table.upsert(create_ledger_df(spark, load("a"), load("new", on=day(1))), LOAD_KEY)
    assert original_files < get_next_day_files()


def test_upsert_can_delete_last_key_in_partition(spark, ops, table):
    table.upsert(
        create_ledger_df(spark),
        LOAD_KEY,
        replacing=create_ledger_df(spark, load("c", on=day(1))),
    )
    assert read_job_names(table) == "aabb"
    assert read_job_names(reopen_namespace(ops).table(COMPLETION_LEDGER)) == "aabb"


def test_append_new_skips_existing_keys(spark, table):
    table.append_new(create_ledger_df(spark, load("a"), load("d")), LOAD_KEY)
    assert read_job_names(table) == "aabbcd"


@pytest.mark.parametrize("column", COMPLETION_LEDGER.required)
def test_append_with_null_in_required_column_writes_nothing(spark, table, column):
    with pytest.raises(Exception, match=f"{column} cannot be null"):
        table.append(create_ledger_df(spark, load("d"), {**load("e"), column: None}))
    assert read_job_names(table) == "aabbc"


def test_upsert_rejects_null_date_alongside_matching_row(spark, table):
    with pytest.raises(Exception, match="batch_date"):
        table.upsert(create_ledger_df(spark, load("a"), load("e", on=None)), LOAD_KEY)
    assert read_job_names(table) == "aabbc"


def test_overwrite_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(Exception, match="not a date being replaced"):
        table.overwrite(create_ledger_df(spark, load("d", on=day(1))), [day(0)])
    assert read_job_names(table) == "aabbc"


def test_interrupted_rewrite_recovers_lost_partition_on_restart(
    spark, ops, table, monkeypatch
):
    def truncate_partition_and_fail(*_, **__):
        table._overwrite_with_nothing(table.partitioning.parse(f"batch_date={day(0)}"))
        raise Stop

    monkeypatch.setattr(table, "_insert", truncate_partition_and_fail)
    with pytest.raises(Stop):
        table.upsert(create_ledger_df(spark, load("a")), LOAD_KEY)
    assert values(reopen_namespace(ops).read(COMPLETION_LEDGER), "job_name") == [
        (name,) for name in "abbc"
    ]
    assert spark.read.parquet(f"{ops.location}/{COMPLETION_LEDGER.name}").count() == 1

    recovered_table = reopen_namespace(ops).table(COMPLETION_LEDGER)
    assert read_job_names(recovered_table) == "abbc"
    recovered_table.append(create_ledger_df(spark, load("d")))
    assert read_job_names(reopen_namespace(ops).table(COMPLETION_LEDGER)) == "abbcd"


def test_completed_rewrite_cleans_up_staging(spark, ops, table):
    table.upsert(create_ledger_df(spark, load("a")), LOAD_KEY)
    assert (
        Folder(spark, f"{ops.location}/_staging/{COMPLETION_LEDGER.name}").children()
        == []
    )


def test_compaction_merges_files_in_fragmented_partitions_and_preserves_rows(
    spark, table
):
    for name in "de":
        table.append(create_ledger_df(spark, load(name)))
    assert compact_table(table, tolerated=2) == [day(0)]
    assert (read_job_names(table), len(table.read().inputFiles())) == ("aabbcde", 2)
    assert compact_table(table, tolerated=2) == []


def test_rejects_existing_table_with_mismatched_layout(spark, ops):
    name = ops.qualified(COMPLETION_LEDGER.name)
    spark.sql(f"CREATE TABLE {name} ({COMPLETION_LEDGER.ddl}) USING parquet")
    with pytest.raises(ValueError, match="other columns, partitions"):
        ops.table(COMPLETION_LEDGER)


def test_location_supports_spaces_and_quotes(spark, tmp_path):
    ops = Namespace(spark, f"odd_{uuid4().hex}", str(tmp_path / "it's here"))
    for _ in range(2):
        ops.table(COMPLETION_LEDGER).upsert(
            create_ledger_df(spark, load("a")), LOAD_KEY
        )
    assert read_job_names(reopen_namespace(ops).table(COMPLETION_LEDGER)) == "a"
    assert [path.name for path in tmp_path.iterdir()] == ["it's here"]


def test_snapshot_is_isolated_from_source_changes_and_deleted_on_exit(spark, table):
    with frozen(table.read()) as snapshot_df:
        table.rewrite(create_ledger_df(spark, load("z")))
        assert (snapshot_df.count(), read_job_names(table)) == (5, "z")
        snapshot_file = Path(urlparse(snapshot_df.inputFiles()[0]).path)
    assert not snapshot_file.exists()


def test_scratch_folder_is_created_under_shared_folder(spark):
    assert create_scratch_folder(spark).startswith(
        get_shared_folder(spark).qualified() + "/"
    )


def test_rejects_cluster_without_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
