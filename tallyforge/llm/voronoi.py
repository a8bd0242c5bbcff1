"""Exact set-similarity self-join under Jaccard distance, using recursive Voronoi partitioning.

Each set is assigned to the region of its nearest pivot (its home region). When the triangle
inequality cannot rule out a link across a region boundary, the set is also replicated to the other
region as a guest. Guests are only sent to regions with a smaller pivot ID and are never compared
with each other, so each pair is evaluated exactly once.

Member DataFrames have the columns ``region`` (the pivot's node ID), ``node``, ``load``,
``distance`` (to the pivot) and ``guest``. Set DataFrames have ``node``, ``copies`` and
``shingles``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.llm.arrays import (
    flatten_list_array,
    offsets_to_row_indices,
    run_start_mask,
)
from tallyforge.llm.components import LINK_STATS_SCHEMA, LinkAccumulator
from tallyforge.llm.frames import materialize
from tallyforge.llm.shingles import SimilarityConfig
from tallyforge.operators.joins import lookup_join, union_by_name

# A set's load is its shingle count, floored at this value to also bound the number of sets per task.
MIN_LOAD = 512
MAX_REGION_LOAD = 1024 * MIN_LOAD

_PIVOTS_PER_SPLIT = 8
_HOLDERS_PER_PART = 4096
_DENSE_COLUMNS = 2048
_CORE, _RIM, _GUEST = range(3)

# Pads distance thresholds to absorb rounding error. The final link check uses integer arithmetic.
_TOLERANCE = 1e-9


def assign_initial_regions(
    sets: DataFrame, index: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign sets to top-level regions. ``index`` contains the rare passages of each set.

    Unrelated texts are all at distance 1, so a few random pivots would make every set a candidate
    for every region. Instead, the smallest node ID in each index neighbourhood becomes a pivot, and
    a set is only compared with the pivots it is connected to through the index.
    """
    min_nodes = index.groupBy("passage").agg(F.min("node").alias("region"))
    candidates = materialize(
        lookup_join(index, min_nodes, ["passage"]).select("node", "region").distinct(),
        "nominees",
    )
    pivots = (
        candidates.groupBy("node")
        .agg(F.min("region").alias("region"))
        .select("region")
        .distinct()
    )
    node_pivot_pairs = (
        lookup_join(candidates, pivots.withColumn("elected", F.lit(True)), ["region"])
        .filter("elected AND node <> region")
        .select("node", "region")
        .union(pivots.select("region", "region"))
    )
    assignments = materialize(
        _add_pivot_distances(node_pivot_pairs, sets)
        .groupBy("node", "load")
        .agg(F.min(F.struct("distance", "region")).alias("nearest"))
        .select("nearest.region", "node", "load", "nearest.distance"),
        "homes",
    )

    guest_pairs = find_candidate_regions(index, assignments)
    extents = assignments.groupBy("region").agg(F.max("distance").alias("extent"))
    in_range = F.col("distance") <= F.col("extent") + similarity.radius + _TOLERANCE
    guests = (
        lookup_join(_add_pivot_distances(guest_pairs, sets), extents, ["region"])
        .filter(in_range)
        .drop("extent")
    )
    members = assignments.withColumn("guest", F.lit(False))
    return materialize(
        members.unionByName(guests.withColumn("guest", F.lit(True))), "regions"
    )


def find_candidate_regions(index: DataFrame, assignments: DataFrame) -> DataFrame:
    """Pair each ``node`` with every lower-ID ``region`` where the index cannot rule out a link.

    Filtering uses only sizes and counts, so shingles are never shuffled for pruned pairs.
    Frequent passages are salted by node, and their regions are replicated to every salt bucket.
    """
    assigned_index = index.join(
        assignments.select("node", F.col("region").alias("home")), "node"
    )
    n_salts = F.ceil(F.col("holders") / _HOLDERS_PER_PART)
    region_bounds = (
        assigned_index.groupBy("passage", "holders", F.col("home").alias("region"))
        .agg(F.min("size").alias("least_size"), F.max("reach").alias("most_reach"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    )
    return (
        assigned_index.withColumn("part", F.pmod(F.xxhash64("node"), n_salts))
        .join(region_bounds.drop("holders"), ["passage", "part"])
        .filter("region < home AND least_size <= reach AND size <= most_reach")
        .select("node", "region")
        .distinct()
    )


def split_regions(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig, max_load: int
) -> DataFrame:
    """Recursively split regions whose non-guest load exceeds ``max_load``, using new pivots.

    A split is accepted if it cuts the region's comparison cost by at least 25%. This fails when all
    sets are roughly equidistant, as with near-duplicates of one text. Such a region is left unsplit
    and its pivot is recentered.
    """
    finalized = members.limit(0)
    while True:
        oversized = _estimate_comparison_cost(members, ["region"]).filter(
            F.col("own_load") > max_load
        )
        if oversized.count() == 0:
            return finalized.unionByName(members)
        with_cost = lookup_join(members, oversized.select("region", "cost"), ["region"])
        parents = with_cost.filter(F.col("cost").isNotNull())
        subregions = materialize(
            _partition_by_pivot(parents, sets, similarity), "subregions"
        )
        accepted_splits = (
            _estimate_comparison_cost(subregions, ["parent", "parent_cost", "region"])
            .groupBy("parent", "parent_cost")
            .agg((F.sum("cost") <= 0.75 * F.col("parent_cost")).alias("stands"))
            .filter("stands")
        )
        accepted_splits = materialize(accepted_splits.select("parent"), "splits")
        unsplit = parents.join(
            accepted_splits, F.col("region") == F.col("parent"), "left_anti"
        )
        within_limit = with_cost.filter(F.col("cost").isNull())
        combined = union_by_name(
            [finalized, within_limit, _recenter_regions(unsplit, sets)]
        ).select(*members.columns)
        finalized = materialize(combined, "regions")
        members = subregions.join(accepted_splits, "parent", "left_semi").select(
            *members.columns
        )


def join_regions(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig, max_load: int
) -> DataFrame:
    """Return all links within regions as :data:`tallyforge.llm.components.LINK_STATS_SCHEMA` rows.

    Core sets (within half the similarity radius of their pivot) are all linked by the triangle
    inequality, so they are only counted. All other pairs are compared exactly. Regions above
    ``max_load`` are divided into slices, and each task compares two slices at a time.
    """
    in_core = F.col("distance") <= similarity.radius / 2 - _TOLERANCE
    zone = F.when(F.col("guest"), _GUEST).when(in_core, _CORE).otherwise(_RIM)
    with_zone = members.join(sets.select("node", "copies"), "node").withColumn(
        "zone", zone
    )

    def value_in_zone(zone: int, name: str) -> Column:
        return F.when(F.col("zone") == zone, F.col(name))

    zone_loads = [
        F.coalesce(F.sum(value_in_zone(zone, "load")), F.lit(0))
        for zone in (_CORE, _RIM, _GUEST)
    ]
    region_stats = with_zone.groupBy("region").agg(
        F.sum(value_in_zone(_CORE, "copies")).alias("core_copies"),
        F.min(value_in_zone(_CORE, "node")).alias("core_root"),
        (F.sum("load") <= max_load).alias("fits"),
        F.array(*(F.ceil(load / max_load) for load in zone_loads)).alias("slices"),
    )
    members_with_stats = materialize(
        lookup_join(with_zone, region_stats, ["region"]), "zones"
    )
    core_links = members_with_stats.filter(F.col("zone") == _CORE).selectExpr(
        "node", "core_copies - copies AS links", "core_root AS root"
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, similarity.percent)

    tiles = _replicate_to_tiles(members_with_stats, sets).groupBy(
        "region", "low", "high"
    )
    return core_links.unionByName(tiles.applyInArrow(compare, LINK_STATS_SCHEMA))


def _jaccard_distance(left: str, right: str) -> Column:
    union_size = F.array_size(F.array_union(left, right))
    return 2 - (F.array_size(left) + F.array_size(right)) / union_size


def _pivot_sets(sets: DataFrame) -> DataFrame:
    return sets.select(F.col("node").alias("region"), F.col("shingles").alias("pivot"))


def _add_pivot_distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``load`` and ``distance`` columns to (``node``, ``region``) pairs."""
    joined = pairs.join(sets, "node").join(_pivot_sets(sets), "region")
    load = F.greatest(F.size("shingles"), F.lit(MIN_LOAD)).cast("long").alias("load")
    return joined.select(
        "region", "node", load, _jaccard_distance("shingles", "pivot").alias("distance")
    )


def _estimate_comparison_cost(members: DataFrame, by: list[str]) -> DataFrame:
    """Return each region's non-guest load (``own_load``) and its comparison ``cost`` if unsplit."""
    own_load = F.sum(F.when(~F.col("guest"), F.col("load")))
    cost = own_load * (F.sum("load") - own_load / 2)
    return members.groupBy(*by).agg(own_load.alias("own_load"), cost.alias("cost"))


def _partition_by_pivot(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Partition each region's members around pivots sampled from its non-guest sets.

    If x is assigned to pivot p and linked to y, then y's distance to p exceeds the distance to its
    nearest pivot by at most twice the similarity radius. This bound determines which regions y is
    replicated to as a guest.
    """
    members = members.withColumnsRenamed({"region": "parent", "cost": "parent_cost"})
    sample_hash = F.xxhash64("node", "parent_cost")
    pivots = (
        members.filter("NOT guest")
        .groupBy("parent", F.pmod(sample_hash, _PIVOTS_PER_SPLIT))
        .agg(F.min_by("node", sample_hash).alias("region"))
        .select("parent", "region")
        .join(_pivot_sets(sets), "region")
    )
    nearest = F.min(F.struct("distance", "region")).over(
        Window.partitionBy("parent", "node")
    )
    return (
        members.join(sets, "node")
        .join(pivots, "parent")
        .withColumn("distance", _jaccard_distance("shingles", "pivot"))
        .drop("shingles", "pivot", "copies")
        .withColumn("nearest", nearest)
        .filter(
            F.col("distance")
            <= F.col("nearest.distance") + 2 * similarity.radius + _TOLERANCE
        )
        .filter("guest OR region <= nearest.region")
        .withColumn("guest", F.expr("guest OR region <> nearest.region"))
        .drop("nearest")
    )


def _recenter_regions(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Recompute distances from each region's consensus set: the shingles in most of its members.

    For near-duplicates, the consensus set is the original text. Its distance to each member is half
    the distance between members, which moves them into the core.
    """
    with_shingles = members.join(sets.select("node", "shingles"), "node")
    region_sizes = members.groupBy("region").agg(F.count("*").alias("size"))
    by_shingle = with_shingles.selectExpr(
        "region", "explode(shingles) AS shingle"
    ).groupBy("region", "shingle")
    consensus_sets = (
        lookup_join(by_shingle.count(), region_sizes, ["region"])
        .filter("2 * count > size")
        .groupBy("region")
        .agg(F.collect_list("shingle").alias("middle"))
    )
    distance = F.coalesce(_jaccard_distance("shingles", "middle"), "distance")
    return lookup_join(with_shingles, consensus_sets, ["region"]).withColumn(
        "distance", distance
    )


def _replicate_to_tiles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Replicate each set once per slice it is compared with. Slice order is core, rim, guest."""
    zone = F.col("zone")
    slice_counts = F.col("slices")
    zone_offsets = F.array(
        F.lit(0), slice_counts[_CORE], slice_counts[_CORE] + slice_counts[_RIM]
    )
    slice_id = zone_offsets[zone] + F.pmod(F.xxhash64("node"), slice_counts[zone])
    partner_slices = F.sequence(
        F.when(zone == _CORE, zone_offsets[_RIM]).otherwise(0),
        zone_offsets[_GUEST]
        + F.when(zone == _GUEST, 0).otherwise(slice_counts[_GUEST])
        - 1,
    )
    return (
        members.filter(slice_counts[_RIM] + slice_counts[_GUEST] > 0)
        .join(sets.select("node", "shingles"), "node")
        .withColumn("slice", F.when(F.col("fits"), 0).otherwise(slice_id))
        .withColumn(
            "partner",
            F.explode(F.when(F.col("fits"), F.lit([0])).otherwise(partner_slices)),
        )
        .withColumns(
            {"low": F.least("slice", "partner"), "high": F.greatest("slice", "partner")}
        )
        .select("region", "low", "high", "slice", "zone", "node", "copies", "shingles")
    )


def _compare_tile(tile: pa.Table, percent: int) -> pa.Table:
    slices = tile["slice"].to_numpy()
    zones = tile["zone"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(slices == low)
    right = np.flatnonzero(slices == high)
    shingles, offsets = flatten_list_array(tile["shingles"])
    sizes = np.diff(offsets)
    intersections = _count_intersections(shingles, offsets, left, right)
    is_linked = 100 * intersections >= percent * (
        sizes[left, None] + sizes[right] - intersections
    )
    is_linked &= (zones[left, None] != zones[right]) | (zones[right] == _RIM)
    rows, columns = np.nonzero(np.triu(is_linked, 1) if low == high else is_linked)
    accumulator = LinkAccumulator(tile["node"].to_numpy(), tile["copies"].to_numpy())
    accumulator.add(left[rows], right[columns])
    return accumulator.table()


def _count_intersections(
    shingles: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each left/right pair of sets by multiplying binary matrices."""
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = offsets_to_row_indices(bounds)[order][is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersections = np.zeros((len(left), len(right)))
    for offset in range(0, columns.max(initial=-1) + 1, _DENSE_COLUMNS):
        start, stop = np.searchsorted(columns, [offset, offset + _DENSE_COLUMNS])
        dense = np.zeros((len(bounds) - 1, columns[stop - 1] - offset + 1), np.float32)
        dense[rows[start:stop], columns[start:stop] - offset] = 1
        intersections += dense[left] @ dense[right].T
    return intersections
