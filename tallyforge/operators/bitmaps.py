"""Exact, mergeable bitmaps of integer IDs, stored as DataFrames of 64-bit words.

A bitmap has one row per ``word`` (a range of 64 IDs), with a bit set in ``members`` for each ID
present. Sequential IDs share words, so up to 64 times fewer rows are shuffled than with raw IDs.
A weekly bitmap is the union of its daily bitmaps, so distinct counts at every grain need only one
scan of the events.

Spark's ``bitmap_construct_agg`` uses 4 kB per range, even for a single ID, and requires sort-based
aggregation. Words support hash aggregation and add at most 8 bytes per ID.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import total
from tallyforge.functions.columns import ColumnOrName

WORD, MEMBERS = "word", "members"


def build_id_bitmaps(
    df: DataFrame, id_col: str, by: Sequence[ColumnOrName]
) -> DataFrame:
    """Build a bitmap of the non-null IDs in each group."""
    id_value = F.col(id_col).cast("long")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), id_value.bitwiseAND(63).cast("int")
    )
    by_word = df.filter(id_value.isNotNull()).groupBy(
        *by, F.shiftright(id_value, 6).alias(WORD)
    )
    return by_word.agg(F.bit_or(bit_mask).alias(MEMBERS))


def union_bitmaps(bitmaps: DataFrame, by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the union of the bitmaps in each group."""
    return bitmaps.groupBy(*by, WORD).agg(bitmap_union_where().alias(MEMBERS))


def bitmap_union_where(condition: Column | None = None) -> Column:
    """Return an aggregate that ORs one word's bits across the rows matching ``condition``."""
    members = F.col(MEMBERS) if condition is None else F.when(condition, F.col(MEMBERS))
    return F.coalesce(F.bit_or(members), F.lit(0))


def count_members(members: ColumnOrName = MEMBERS) -> Column:
    """Return an aggregate that computes a bitmap's cardinality from its words."""
    return total(F.bit_count(members))


def without(members: Column, excluded: Column) -> Column:
    """Return the set difference of two words: ``members AND NOT excluded``."""
    return members.bitwiseAND(F.bitwise_not(excluded))
