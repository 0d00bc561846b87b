"""Scalability tests: scan pruning, skew handling and bounded iteration counts."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.clock import GateClock
from batchgate.operators import components, day_sets
from batchgate.operators.gate import evaluate_batches
from batchgate.operators.keyed import anti_join
from batchgate.operators.ordered import (
    NextValue,
    PreviousValue,
    RunningSum,
    with_window_measures,
)
from batchgate.operators.skew import detect_hot_keys, skew_join
from batchgate.plans.ledgers import create_ledgers
from batchgate.queries.registry import QUERIES
from batchgate.schemas import COMPLETION_LEDGER, LOAD_KEY, TableSpec
from batchgate.sources.manifest import create_manifest_df
from tests.rows import DAY, NOON, day, create_dataframe, load, session_settings, values

ROW_COUNT = 60_000


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows have key 0, with auto-broadcast and AQE disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        yield spark.range(ROW_COUNT).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


def get_max_task_share(df: DataFrame, column: str) -> float:
    partition_sizes_df = (
        df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count_if(F.col(column) > 0))
    )
    return max(size for _, size in values(partition_sizes_df)) / ROW_COUNT


def test_detects_only_high_frequency_keys_as_hot(skewed):
    assert len(detect_hot_keys(skewed, ["key"])) == 1
    assert detect_hot_keys(skewed, ["id"]) == {}


def test_skew_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(ROW_COUNT).selectExpr("id AS key", "id + 1 AS value")
    assert get_max_task_share(skewed.join(lookup_df, "key"), "value") > 1 / 3
    joined_df = skew_join(skewed, lookup_df, ["key"], spread_by=["id"])
    assert get_max_task_share(joined_df, "value") < 0.2
    assert joined_df.filter("value = key + 1").count() == joined_df.count() == ROW_COUNT


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join_with_hot_null_and_duplicate_keys(
    spark, skewed, how
):
    left_df = skewed.selectExpr("id", "if(id % 3 = 1, NULL, key) AS key")
    lookup_df = spark.range(100).selectExpr("nullif(id % 50, 7) AS key", "id AS value")
    expected = values(left_df.join(lookup_df, "key", how))
    assert (
        values(skew_join(left_df, lookup_df, ["key"], how, spread_by=["id"]))
        == expected
    )


def test_anti_join_distributes_stored_duplicates_across_partitions(spark, ops, skewed):
    loads_df = skewed.selectExpr(
        "string(key) job_name", "'t' table_name", "1L row_count", "'success' status"
    )
    ledger = ops.table(COMPLETION_LEDGER)
    constant_columns = {
        "batch_date": DAY,
        "completed_at": NOON,
        "source_version": None,
        "run_id": None,
    }
    ledger.append(
        loads_df.withColumns(
            {name: F.lit(value) for name, value in constant_columns.items()}
        )
    )
    unmatched_df = anti_join(
        ledger.read([DAY]),
        create_dataframe(spark, COMPLETION_LEDGER, [load("1")]),
        LOAD_KEY,
    )
    assert get_max_task_share(unmatched_df, "row_count") < 0.25
    assert (unmatched_df.columns, unmatched_df.count()) == (
        list(COMPLETION_LEDGER.columns),
        ROW_COUNT - 1,
    )


def test_window_measures_for_hot_key_span_partitions(skewed):
    input_df = skewed.selectExpr("*", "1 AS one", "if(id = 30000, id, NULL) AS mark")
    result_df = with_window_measures(
        input_df,
        ["key"],
        ["id"],
        n=RunningSum("one"),
        before=PreviousValue("mark"),
        after=NextValue("mark"),
    )
    assert get_max_task_share(result_df, "n") < 1 / 3
    assert values(result_df.filter("key = 0"), "n", "before", "after") == [
        (n + 1, 30_000 if n > 10_000 else None, 30_000 if n < 10_000 else None)
        for n in range(ROW_COUNT // 3)
    ]


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, monkeypatch
):
    nodes = Random(3).sample(range(10_000), 3_000)
    chain = nodes[:2_000]
    star = nodes[2_000:-1]
    singleton = nodes[-1:]
    pairs = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(singleton, singleton),
    ]
    spec = TableSpec("edges", {"node": "int", "neighbor": "int"})
    edges_df = create_dataframe(
        spark, spec, [dict(zip(spec.columns, pair)) for pair in pairs]
    )
    iterations = []
    original_small_star = components._small_star
    monkeypatch.setattr(
        components,
        "_small_star",
        lambda df: iterations.append(1) or original_small_star(df),
    )

    expected = sorted(
        (node, min(component))
        for component in (chain, star, singleton)
        for node in component
    )
    assert values(components.connected_components(edges_df)) == expected
    assert len(iterations) <= 14


def test_day_sets_round_trip_dates_before_and_after_epoch(spark):
    dates = [
        day(offset) for offset in (*range(-19_830, -19_750), -700_000, 0, 2_000_000)
    ]
    ledger_df = create_dataframe(
        spark, COMPLETION_LEDGER, [load("a", on=batch_date) for batch_date in dates * 2]
    )
    packed_df = day_sets.pack_dates(ledger_df, ["job_name"], seen=True)
    assert packed_df.count() <= 7
    first_remaining_date_sql = day_sets.first_date(
        day_sets.drop_earlier_dates_sql("seen")
    )
    unpacked_df = day_sets.unpack_dates(packed_df, "seen").selectExpr(
        "batch_date", first_remaining_date_sql
    )
    assert values(unpacked_df) == [
        (batch_date, batch_date) for batch_date in sorted(dates)
    ]


def test_gate_prunes_partitions_and_columns(spark, ops, plan_of):
    completions, triggers = create_ledgers(ops)
    plan = plan_of(
        evaluate_batches(
            completions.read(),
            triggers.read(),
            create_manifest_df(spark),
            GateClock(NOON),
        )
    )
    partition_filters = [
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    ]
    read_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert len(partition_filters) == len(read_schemas) >= 3
    assert all(">= 2024-02-27" in line for line in partition_filters)
    assert not any("table_name" in line or "run_id" in line for line in read_schemas)
    assert "EqualTo(status,success)" in plan


@pytest.mark.parametrize(
    "name",
    [
        "gate_decisions",
        "job_batch_grid",
        "unmapped_jobs",
        "landing_schema",
        "silver_sales_orphans",
        "missing_load_dates",
        "sla_miss_risk",
        "arrival_time_forecast",
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, small_export, plan_of, name):
    plan = plan_of(QUERIES[name](spark, small_export))
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
