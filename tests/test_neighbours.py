"""Test bounded windows over overlapping chunks against Spark's native window."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyforge.functions.series import relative_change, rolling_std
from tallyforge.operators.neighbours import with_bounded_window
from tests.comparison import assert_same_table
from tests.helpers import settings

ORDER_COLUMNS = ["step", "id"]


@pytest.fixture(scope="module")
def events(spark):
    """Build skewed events: a hot key with half the rows, a null key and many small groups."""
    return spark.range(0, 12_000, 1, 4).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN -1 WHEN id % 5 > 0 THEN id % 701 END AS owner",
        "nullif(xxhash64(id) % 300, 0) AS step",
        "nullif(xxhash64(id, 1) % 1000, 7) AS amount",
    )


def make_window_expressions(preceding, following):
    return lambda window: {
        "spread": rolling_std("amount", preceding + 1, window),
        "earlier": F.lag("id", preceding).over(window),
        "later": F.lead("id", following).over(window),
        "around": F.sum("amount").over(window.rowsBetween(-preceding, following)),
    }


@pytest.mark.parametrize(
    ("by", "back", "ahead"), [(["owner"], 11, 120), (["owner"], 0, 1), ([], 500, 0)]
)
def test_chunked_window_matches_native_window(events, by, back, ahead):
    window_exprs = make_window_expressions(back, ahead)
    expected_df = events.withColumns(
        window_exprs(Window.partitionBy(*by).orderBy(*ORDER_COLUMNS))
    )
    actual_df = with_bounded_window(
        events, ORDER_COLUMNS, window_exprs, by, back, ahead
    )
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def test_overlap_spans_small_and_empty_chunks(events):
    sparse_df = events.where("id % 194 = 0")
    window_exprs = make_window_expressions(9, 14)
    expected_df = sparse_df.withColumns(
        window_exprs(Window.partitionBy("owner").orderBy(*ORDER_COLUMNS))
    )
    actual_df = with_bounded_window(
        sparse_df, ORDER_COLUMNS, window_exprs, ["owner"], 9, 14, guide=events
    )
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def test_long_series_is_distributed_across_partitions(spark):
    def window_exprs(window):
        return {
            "growth": relative_change("id", window),
            "later": F.lead("id", 120).over(window),
        }

    conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        actual_df = with_bounded_window(
            spark.range(1, 100_001), ["id"], window_exprs, [], 1, 120
        )
        pdf = actual_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    assert pdf.task.value_counts(normalize=True).max() < 0.1
    assert (pdf.later - pdf.id).eq(120).sum() == 100_000 - 120
    assert pdf.growth.count() == 100_000 - 1
