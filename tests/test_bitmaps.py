"""Test ID bitmaps against Python sets and check that they reduce shuffle size."""

import random

from pyspark.sql import functions as F

from tallyforge.operators.bitmaps import count_members, build_id_bitmaps, union_bitmaps
from tallyforge.plans.game.audience import daily_active
from tallyforge.plans.game.tables import GameTables
from tallyforge.sources.tables import RawTables
from tests.helpers import collect_sorted_rows, sum_shuffle_writes, table


def test_bitmaps_and_unions_give_exact_distinct_counts(spark):
    rng = random.Random(0)
    boundary_ids = [None, -(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    ids = boundary_ids * 9 + [rng.randrange(-500, 500) for _ in range(3000)]
    rows = [
        (rng.randrange(6), member_id)
        for member_id in ids + [rng.getrandbits(63) for _ in ids]
    ]
    bitmaps_df = build_id_bitmaps(table(spark, "day int, id long", rows), "id", ["day"])

    def count_distinct_ids(days_per_group):
        pairs = {
            (day // days_per_group, member_id)
            for day, member_id in rows
            if member_id is not None
        }
        return [
            (n, sum(group == n for group, _ in pairs))
            for n in range(6 // days_per_group)
        ]

    assert collect_sorted_rows(
        bitmaps_df.groupBy("day").agg(count_members())
    ) == count_distinct_ids(1)
    merged_df = union_bitmaps(bitmaps_df, [F.expr("day DIV 3 AS half")])
    assert collect_sorted_rows(
        merged_df.groupBy("half").agg(count_members())
    ) == count_distinct_ids(3)


def test_daily_active_shuffles_less_than_count_distinct(spark, large_dir):
    sessions_df = GameTables(RawTables(spark, large_dir)).timed_session_log
    baseline_df = sessions_df.groupBy(F.to_date("session_time")).agg(
        F.count_distinct("player_id")
    )
    bitmap_counts_df = daily_active(sessions_df)
    assert collect_sorted_rows(bitmap_counts_df) == collect_sorted_rows(baseline_df)
    assert (
        sum_shuffle_writes(bitmap_counts_df, "Records")
        < sum_shuffle_writes(baseline_df, "Records") / 4
    )
    assert (
        sum_shuffle_writes(bitmap_counts_df, "Bytes")
        < sum_shuffle_writes(baseline_df, "Bytes") / 2
    )
