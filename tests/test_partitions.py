"""Test that partition sizes stay bounded when the session has too few shuffle partitions."""

import pytest
from pyspark.sql import functions as F

from tallyforge.operators.cleaning import deduplicate
from tallyforge.operators.neighbours import with_bounded_window
from tallyforge.operators.ordering import running_peaks, running_totals
from tallyforge.sources.workspace import write_and_read_parquet
from tests.helpers import collect_sorted_rows, settings, sum_shuffle_writes

ROWS = 1_500_000


@pytest.fixture(autouse=True)
def one_shuffle_partition(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield


def count_rows_by_partition(df, predicate):
    by_partition = df.withColumn("task", F.spark_partition_id()).groupBy("task")
    return by_partition.agg(
        F.count("*").alias("rows"), F.count_if(F.expr(predicate)).alias("right")
    )


def assert_correct_in_small_partitions(counts_df):
    counts = counts_df.collect()
    assert sum(row.right for row in counts) == sum(row.rows for row in counts) == ROWS
    assert max(row.rows for row in counts) <= 1_000_000


@pytest.mark.parametrize("flood", [0, 1_000_000])
def test_deduplicate_uses_small_partitions_and_combines_before_shuffle(
    spark, tmp_path, flood
):
    ids_df = spark.range(-flood, ROWS + 500, 1, 4).selectExpr(
        f"greatest(id, 0) % {ROWS} AS id"
    )
    ledger_df = ids_df.selectExpr("nullif(id, 0) AS id").withColumn(
        "amount", F.xxhash64("id")
    )
    deduplicated_df = deduplicate(
        write_and_read_parquet(ledger_df, str(tmp_path / "coin log")), ["id"]
    )
    counts_df = count_rows_by_partition(deduplicated_df, "amount = xxhash64(id)")
    assert_correct_in_small_partitions(counts_df)
    assert sum_shuffle_writes(counts_df, "Records") < ROWS + 1000


def test_bounded_window_uses_small_partitions(spark):
    def window_exprs(window):
        return {
            "earlier": F.lag("id", 2).over(window),
            "later": F.lead("id", 3).over(window),
        }

    actual_df = with_bounded_window(spark.range(ROWS), ["id"], window_exprs, [], 2, 3)
    expected_lag = "if(id >= 2, id - 2, NULL)"
    expected_lead = f"if(id + 3 < {ROWS}, id + 3, NULL)"
    assert_correct_in_small_partitions(
        count_rows_by_partition(
            actual_df, f"earlier <=> {expected_lag} AND later <=> {expected_lead}"
        )
    )


def test_running_totals_use_small_partitions(spark):
    df = spark.range(ROWS).withColumn("owner", F.col("id") % 2)
    numbered_df = running_totals(df, ["id"], {"place": F.lit(1)}, ["owner"])
    assert_correct_in_small_partitions(
        count_rows_by_partition(numbered_df, "place = id DIV 2 + 1")
    )


def test_running_peaks_are_correct_across_partitions(spark):
    df = spark.range(ROWS).withColumn("owner", F.col("id") % 2)
    peaks_df = running_peaks(df, ["id"], F.expr("if(id < 1000000, 1, -1)"), ["owner"])
    assert collect_sorted_rows(peaks_df) == [
        (owner, 750_000, 250_000, 500_000) for owner in (0, 1)
    ]
