"""Test incremental totals and histories with overlapping, replayed and interrupted loads."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tallyforge.plans.crm.deliveries import PrescriptionTotals
from tallyforge.plans.market.history import MarketHistory
from tests.helpers import raw_table, count_rows_by_batch, collect_sorted_rows

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))

FIRST = [
    ("a", "H1", "P", str(JAN), 5),
    ("b", "H9", "P", str(JAN), 7),
    ("c", "H1", "P", str(FEB), 1),
]
SECOND_BATCH = [
    FIRST[2],
    *[("d", "H9", "P", str(JAN), 10)] * 2,
    ("e", "H1", "P", str(FEB), 999),
]
EXPECTED_AFTER_BOTH_BATCHES = [
    (JAN, None, "P", 2, 17, 2),
    (JAN, "R", "P", 1, 5, 1),
    (FEB, "R", "P", 1, 1, 1),
]


@pytest.fixture
def doctors(spark):
    return raw_table(spark, "crm_hcps", [("H1", None, None, "R")])


@pytest.fixture
def totals(spark, tmp_path, doctors):
    store = PrescriptionTotals(spark, tmp_path)
    store.load(raw_table(spark, "crm_prescriptions", FIRST), 1, doctors)
    return store


def test_overlapping_and_replayed_batches_are_deduplicated(
    spark, totals, doctors, tmp_path
):
    for rows, batch_id in [(SECOND_BATCH, 2), (SECOND_BATCH, 2), (FIRST, 3)]:
        totals.load(raw_table(spark, "crm_prescriptions", rows), batch_id, doctors)
        assert collect_sorted_rows(totals.read()) == EXPECTED_AFTER_BOTH_BATCHES
    for store_dir in (tmp_path / "prescriptions", tmp_path / "totals"):
        assert count_rows_by_batch(store_dir) == [3, 1]
        assert pq.read_table(max(store_dir.iterdir()))["script_month"].to_pylist() == [
            JAN
        ]


@pytest.mark.parametrize(("rows", "number"), [(SECOND_BATCH, 2), ([], 3)])
def test_next_load_recovers_interrupted_load(spark, totals, doctors, rows, number):
    totals.store_unseen(raw_table(spark, "crm_prescriptions", SECOND_BATCH), 2)
    totals.load(raw_table(spark, "crm_prescriptions", rows), number, doctors)
    assert collect_sorted_rows(totals.read()) == EXPECTED_AFTER_BOTH_BATCHES


def test_snapshot_during_partial_load_does_not_double_count(spark, totals, doctors):
    totals.store_unseen(raw_table(spark, "crm_prescriptions", SECOND_BATCH), 2)
    totals.snapshot()
    totals.load(raw_table(spark, "crm_prescriptions", FIRST), 3, doctors)
    assert collect_sorted_rows(totals.read()) == EXPECTED_AFTER_BOTH_BATCHES


def test_merge_upserts_entire_rows_and_is_idempotent(spark, tmp_path):
    def make_index_df(*rows):
        padded = [
            (1, str(month), price, None, None, None, None, real_price, None, None, cape)
            for month, price, real_price, cape in rows
        ]
        return raw_table(spark, "market_index", padded)

    history = MarketHistory(spark, tmp_path)
    history.create(make_index_df((JAN, 1.0, 0.0, 0.0), (FEB, 2.0, 5.0, 0.0)))
    updates_df = make_index_df((FEB, None, 0.0, 20.0), (MAR, 3.0, 0.0, None))
    expected = [
        (1, JAN, 1.0, None, None, "kept"),
        (1, FEB, None, None, 20.0, "updated"),
        (1, MAR, 3.0, None, None, "inserted"),
    ]
    for batch_df in (updates_df, updates_df, make_index_df()):
        history.merge(batch_df)
        assert collect_sorted_rows(history.read()) == expected

    history.snapshot()
    history.merge(make_index_df((MAR, 3.0, 6.0, None)))
    assert collect_sorted_rows(history.read()) == [
        *expected[:2],
        (1, MAR, 3.0, 6.0, None, "updated"),
    ]
    with pytest.raises(FileExistsError):
        history.create(updates_df)
