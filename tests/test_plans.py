"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from tallyforge.catalog import QUERIES
from tallyforge.operators.joins import broadcast_if_small, skew_safe_join, lookup_join
from tallyforge.plans.crm import marts
from tallyforge.plans.crm.tables import SalesTables
from tallyforge.plans.game.economy import running_balance, top_wallets
from tallyforge.plans.game.players import early_matches
from tallyforge.plans.game.tables import GameTables
from tallyforge.sources.tables import RawTables
from tests.comparison import assert_same_table
from tests.helpers import get_executed_plan, settings, sum_shuffle_writes

# Simulate terabyte-scale planning on a few thousand rows: no auto-broadcast, low skew thresholds.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
NO_SKEW_JOIN_SETTINGS = LARGE_DATA_SETTINGS | {
    "spark.sql.adaptive.skewJoin.enabled": "false"
}
FULL_PLAN_SETTINGS = {"spark.sql.maxMetadataStringLength": "1000"}


def get_query_plan(spark, query_name, data_dir):
    with settings(spark, FULL_PLAN_SETTINGS):
        return (
            QUERIES[query_name](spark, data_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )


def max_partition_fraction(df):
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return partition_ids.to_pandas().value_counts(normalize=True).max()


def get_downstream_operators(plan, first_column):
    """Return the operators from a table's scan (identified by its first column) to the root."""
    lines = plan.partition(f"FileScan parquet [{first_column}")[0].splitlines()
    depth, operators = len(lines.pop()), []
    for match in (re.search(r"\w+", line) for line in reversed(lines)):
        if match and match.start() < depth:
            depth = match.start()
            operators.append(match[0])
    return operators


@pytest.fixture
def executed(spark, sample_dir, monkeypatch):
    """Provide a query runner that returns all executed plans, including those of checkpoints."""
    df_class, plans = type(spark.range(1)), []
    original_checkpoint = df_class.checkpoint

    def recording_checkpoint(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    def run_query(query_name):
        with settings(spark, FULL_PLAN_SETTINGS):
            plans.append(get_executed_plan(QUERIES[query_name](spark, sample_dir)))
        return "\n".join(plans)

    monkeypatch.setattr(df_class, "checkpoint", recording_checkpoint)
    return run_query


@pytest.fixture
def hot_ledger(spark):
    """Return a skewed ledger where one player has a third of the rows, all with one timestamp."""
    return spark.range(90_000, numPartitions=12).select(
        F.col("id").alias("txn_id"),
        F.when(F.col("id") % 3 == 0, 7)
        .otherwise(F.col("id") % 5000)
        .alias("player_id"),
        F.lit("2026-01-05 10:00:00").cast("timestamp_ntz").alias("txn_time"),
        (F.xxhash64("id") % 1000).alias("amount"),
    )


def test_running_balance_spreads_hot_key_across_partitions(spark, hot_ledger):
    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "32"}):
        result = (
            running_balance(hot_ledger)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    assert result.to_pandas().task.value_counts(normalize=True).max() < 0.1


def test_lookup_join_uses_aqe_skew_join_between_aggregations(spark, hot_ledger):
    totals_df = hot_ledger.groupBy("player_id").agg(F.sum("amount").alias("total"))
    joined_df = lookup_join(hot_ledger, totals_df, ["player_id"])
    aggregated_df = joined_df.groupBy("player_id").agg(
        F.max(F.col("txn_id") + F.col("total"))
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert "skew=true" in get_executed_plan(aggregated_df)


def test_row_level_mart_joins_spread_hot_keys_across_partitions(spark, large_dir):
    raw = dict(RawTables(spark, large_dir))
    for name, id_column, join_key in [
        ("crm_prescriptions", "script_id", "hcp_id"),
        ("game_matches", "match_id", "player_id"),
    ]:
        hot_key = F.when(F.xxhash64(id_column) % 3 == 0, raw[name].first()[join_key])
        # Repartition because hot keys are split by input partition and the sample is a single file.
        raw[name] = (
            raw[name].withColumn(join_key, F.coalesce(hot_key, join_key)).repartition(8)
        )
    sales, game = SalesTables(raw), GameTables(raw)

    with settings(spark, NO_SKEW_JOIN_SETTINGS):
        for joined_df in [
            marts.fact_scripts(sales.prescriptions, sales.doctors, sales.calls),
            early_matches(game.players, game.match_log, last_day=1000),
        ]:
            assert max_partition_fraction(joined_df) < 0.15


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skew_safe_join_does_not_shuffle_duplicate_hot_key_rows(spark, hot_key):
    df = spark.range(0, 30_000, 1, 10).selectExpr(
        f"int(if(id % 3 = 0, {hot_key}, id % 5000 + 10)) AS key",
        "if(id % 3 = 0, 0, id) AS row",
    )
    dim_df = spark.range(4000).selectExpr("nullif(id, 0) AS key", "id + 1 AS value")
    with settings(spark, NO_SKEW_JOIN_SETTINGS):
        result = skew_safe_join(df, dim_df, ["key"])
        baseline = lookup_join(df, dim_df, ["key"])
        assert_same_table(result.toArrow(), baseline.toArrow())
        assert sum_shuffle_writes(result, "Records") <= 20_000 + 4000
        assert (
            max_partition_fraction(result) < 0.1
            and max_partition_fraction(baseline) > 1 / 3
        )


@pytest.mark.parametrize(
    ("limit_bytes", "is_broadcast"), [(10_000, True), (100, False)]
)
def test_broadcast_if_small_respects_size_limit(spark, limit_bytes, is_broadcast):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        right_df = broadcast_if_small(spark.range(100), limit_bytes)
        plan = get_executed_plan(spark.range(500).join(right_df, "id"))
    assert ("BroadcastHashJoin" in plan) == is_broadcast


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("game_flow_balance", "txn_id txn_time amount"),
        ("game_active_day_sets", "player_id day_since_install"),
        ("game_item_rank", "match_id item_equipped won"),
        ("market_valuation_newey_west", "market_id index_date real_price pe10"),
    ],
)
def test_query_uses_single_scan_with_column_pruning(executed, name, columns):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", executed(name))
    assert re.findall(r"(\w+):", schema) == columns.split()


@pytest.mark.parametrize(
    ("name", "first_column"),
    [
        ("crm_kpi_slices", "script_id"),
        ("crm_script_histogram", "script_id"),
        ("game_churn_survival", "player_id"),
        ("game_item_balance", "match_id"),
        ("game_wallet_pressure", "txn_id"),
    ],
)
def test_reused_table_is_scanned_once(executed, name, first_column):
    assert executed(name).count(f"FileScan parquet [{first_column}") == 1


def test_player_dimension_scans_sessions_once(spark, executed):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert executed("game_dim_player").count("game_sessions.parquet") == 1


def test_top_wallets_reads_each_ledger_row_twice(spark, hot_ledger):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        len(top_wallets(hot_ledger.mapInArrow(count_rows, hot_ledger.schema)).collect())
        == 8
    )
    assert rows_read.value == 2 * 90_000


@pytest.mark.parametrize(
    "name", ["crm_clean_calls", "crm_fact_scripts", "game_item_balance"]
)
def test_deduplication_uses_hash_aggregate(executed, name):
    plan = executed(name)
    agg_pattern = r"Aggregate\(keys?=\[(call|script|match)_id"
    assert re.search(f"Hash{agg_pattern}", plan) and not re.search(
        f"Sort{agg_pattern}", plan
    )


def test_player_dimension_shuffles_matches_once_before_join(spark, sample_dir):
    with settings(spark, LARGE_DATA_SETTINGS):
        operators = get_downstream_operators(
            get_query_plan(spark, "game_dim_player", sample_dir), "match_id"
        )
    assert operators[: operators.index("SortMergeJoin")].count("Exchange") == 1


@pytest.mark.parametrize("name", ["crm_volume_leaders", "crm_fact_monthly"])
def test_prescriptions_are_aggregated_before_joining_doctors(spark, sample_dir, name):
    with settings(spark, LARGE_DATA_SETTINGS):
        operators = get_downstream_operators(
            get_query_plan(spark, name, sample_dir), "script_id"
        )
    dedup_and_sum_aggregate_phases = 4
    before_join = operators[: operators.index("SortMergeJoin")]
    assert before_join.count("HashAggregate") == dedup_and_sum_aggregate_phases


@pytest.mark.parametrize(
    "name", ["game_item_rank", "game_churn_survival", "crm_top_doctor_share"]
)
def test_single_partition_windows_sort_only_chunk_totals(spark, sample_dir, name):
    windows = re.findall(
        r"windowspecdefinition\((\w+)", get_query_plan(spark, name, sample_dir)
    )
    assert set(windows) == {"_chunk"}


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("crm_fact_monthly", "LessThanOrEqual(script_count,150)"),
        ("game_spender_comparison", "LessThanOrEqual(day_since_install,3)"),
        ("market_regime", "EqualTo(series_name,gauge)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, name, pushed):
    assert pushed in get_query_plan(spark, name, sample_dir)


@pytest.mark.parametrize(
    "name",
    [
        "market_forward_estimate",
        "market_kpi_by_decade",
        "market_return_histogram",
        "market_snapshot",
        "market_total_return",
        "market_valuation_backtest",
        "market_valuation_bootstrap",
        "market_valuation_newey_west",
        "market_valuation_regression",
    ],
)
def test_index_analysis_uses_single_shuffle(spark, sample_dir, name):
    exchanges = re.findall(
        r"Exchange (\w+\(\w+)", get_query_plan(spark, name, sample_dir)
    )
    assert exchanges == ["hashpartitioning(market_id"]


def test_monthly_fact_shuffles_index_once(spark, sample_dir):
    with settings(spark, LARGE_DATA_SETTINGS):
        operators = get_downstream_operators(
            get_query_plan(spark, "market_fact_monthly", sample_dir), "market_id"
        )
    assert operators.count("Exchange") == 1


@pytest.mark.parametrize("name", ["game_fact_daily", "market_monthly_panel"])
def test_timestamps_are_parsed_once_per_table(spark, sample_dir, name):
    plan = get_query_plan(spark, name, sample_dir)
    assert plan.count("as timestamp_ntz") == plan.count("FileScan")


@pytest.mark.parametrize(
    "name",
    [
        "crm_call_lag_effect",
        "crm_fact_scripts",
        "game_dim_player",
        "game_kpi_cards",
        "market_regime",
    ],
)
def test_large_joins_avoid_cartesian_products_broadcasts_and_python_udfs(
    spark, sample_dir, name
):
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = get_query_plan(spark, name, sample_dir)
    assert not re.search("Cartesian|Broadcast|EvalPython|InPandas|InArrow", plan)
