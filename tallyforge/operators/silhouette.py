"""Silhouette scores (Rousseeuw, 1987) over standardized features, with guaranteed error bounds.

The exact score requires all pairwise distances. Instead, Spark aggregates each cluster into small
cells and compares every row with a tree of those cells to get lower and upper bounds on its score.
The number of cells visited per row depends on the precision and the number of features, not on the
size of the table.

Rows are hash-partitioned by ``block`` and cells by ``pack``, and each task processes one pair of
partitions. Nothing is collected or broadcast, and task size is independent of table or cluster size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.operators.cell_tree import CellTree, batch_nearby_points
from tallyforge.operators.joins import union_by_name
from tallyforge.sources.workspace import materialize, materialize_with_metrics

TOLERANCE = 0.003

# Approximate rows per task; each task compares them with up to four times as many cells.
TILE_SIZE = 1 << 16
_CELLS_PER_ROW = 4

# Each branch of up to 2 ** _BRANCH_BITS neighbouring cells stays in a single partition.
_BRANCH_BITS = 9

# Distances below this threshold are floating-point noise between identical points.
_SAME_POINT_TOLERANCE = 1e-7

_DISTANCE_SUMS_SCHEMA = (
    "other long, size double, least double, most double, n_cells long"
)


def silhouettes(
    points: DataFrame,
    features: Sequence[str],
    label_cols: Sequence[str],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute the silhouette score of every cluster in each of the integer ``label_cols``.

    Returns ``grouping`` (the column name), ``label``, ``n_rows`` and the mean ``silhouette``,
    which is null if a grouping has only one cluster. Distances are Euclidean, whereas Spark's
    ``ClusteringEvaluator`` squares them. Singleton clusters score 0.

    The result is the midpoint of the bounds from :func:`silhouette_bounds`, which are tightened
    until every cluster's error is within ``tolerance``. One iteration is usually enough. Each
    iteration scans ``points`` twice, so materialize it first.
    """
    precision = 0.9 * tolerance
    cell_width = _cell_width(tolerance)
    n_rows = F.sum("copies")
    lower, upper = (
        F.expr(f"sum({bound} * copies)") / n_rows for bound in ("lowest", "highest")
    )
    while True:
        scores = (
            silhouette_bounds(points, features, label_cols, precision, cell_width)
            .groupBy("grouping", "label")
            .agg(
                n_rows.alias("n_rows"),
                ((upper + lower) / 2).alias("silhouette"),
                ((upper - lower) / 2).alias("error"),
            )
        )
        scores, (max_error,) = materialize_with_metrics(scores, F.max("error"))
        if not max_error or max_error <= tolerance:
            return scores.drop("error")
        precision *= 0.75
        cell_width /= float(np.clip(1.2 * math.sqrt(max_error / tolerance), 1.5, 8))


def silhouette_bounds(
    points: DataFrame,
    features: Sequence[str],
    label_cols: Sequence[str],
    precision: float = TOLERANCE,
    cell_width: float | None = None,
    keys: Sequence[str] = (),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Compute the silhouette bounds, ``lowest`` and ``highest``, for each row and ``grouping``.

    Also returns the row's ``keys`` and ``label``, the nearest other cluster within those bounds
    (``neighbour``), and the number of cells visited (``n_cells``). Rows are deduplicated on
    features, label and keys, with their count in ``copies``. The bounds always hold, and are
    typically within ``precision`` of their midpoint. Leaf cells are ``cell_width`` wide at the
    origin and widen away from it. Features and labels must not be null.
    """
    labels = F.posexplode(F.array(*label_cols).cast("array<long>")).alias(
        "grouping", "label"
    )
    rows = points.select(
        *keys, F.array(*features).cast("array<double>").alias("point"), labels
    )
    deduplicated = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    indexed = materialize(
        deduplicated.withColumn("row", F.monotonically_increasing_id())
    )
    cells = _build_leaf_cells(rows, len(features), cell_width or _cell_width(precision))
    id_cols = ["grouping", "row", "label", "copies", *keys]
    cluster_distances = (
        _distance_sums(
            _assign_tiles(indexed, cells, len(label_cols), tile_size),
            id_cols,
            precision,
        )
        .repartition("row")
        .groupBy(*id_cols, "other")
        .agg(
            *(F.sum(name).alias(name) for name in ("size", "least", "most", "n_cells"))
        )
    )
    is_same_cluster = F.col("other") == F.col("label")

    def mean_inter_distance(bound: Column) -> Column:
        return F.when(~is_same_cluster, bound / F.col("size"))

    def compute_score(intra_bound: str, inter_bound: str) -> Column:
        intra_dist = F.max(
            F.when(is_same_cluster, F.try_divide(intra_bound, F.col("size") - 1))
        )
        inter_dist = F.min(mean_inter_distance(F.col(inter_bound)))
        max_dist = F.greatest(intra_dist, inter_dist)
        return (
            F.when(inter_dist.isNull(), None)
            .when(intra_dist.isNull() | (max_dist < _SAME_POINT_TOLERANCE), 0.0)
            .otherwise((inter_dist - intra_dist) / max_dist)
        )

    scored = cluster_distances.groupBy(*id_cols).agg(
        compute_score("most", "least").alias("lowest"),
        compute_score("least", "most").alias("highest"),
        F.min_by("other", mean_inter_distance(F.col("least") + F.col("most"))).alias(
            "neighbour"
        ),
        F.sum("n_cells").alias("n_cells"),
    )
    name = F.get(F.lit(list(label_cols)), F.col("grouping").cast("int"))
    return scored.withColumn("grouping", name).drop("row")


def _cell_width(precision: float) -> float:
    """Return a leaf cell width for the given precision; the error is quadratic in the width."""
    return 1.5 * math.sqrt(precision)


def _build_leaf_cells(rows: DataFrame, n_features: int, cell_width: float) -> DataFrame:
    """Aggregate clusters into cells: ``size``, mean ``point``, total ``variance``, ``branch``."""
    coords = [F.col("point")[axis] for axis in range(n_features)]
    grid_cols = {
        f"_place{i}": F.floor(F.asinh(coord) / cell_width)
        for i, coord in enumerate(coords)
    }
    branch_coords = (
        F.shiftright(name, _BRANCH_BITS // n_features) for name in grid_cols
    )
    return (
        rows.withColumns(grid_cols)
        .groupBy("grouping", "label", *grid_cols)
        .agg(
            F.count("*").alias("size"),
            F.array(*map(F.avg, coords)).alias("point"),
            sum(map(F.var_pop, coords)).alias("variance"),
            F.xxhash64("label", *branch_coords).alias("branch"),
        )
        .drop(*grid_cols)
    )


def _assign_tiles(
    rows: DataFrame, cells: DataFrame, n_groupings: int, tile_size: int
) -> DataFrame:
    """Partition rows and cells by ``tile`` so each row-cell pair in a grouping occurs once."""
    spark = rows.sparkSession
    cells, (n_cells, n_rows) = materialize_with_metrics(
        cells, F.count("*"), F.sum("size")
    )
    n_cores = spark.sparkContext.defaultParallelism
    rows_per_bucket = n_groupings * tile_size
    n_cell_buckets = (n_cells or 0) // (_CELLS_PER_ROW * rows_per_bucket) + 1
    n_row_buckets = max(
        (n_rows or 0) // rows_per_bucket + 1, n_cores // (n_groupings * n_cell_buckets)
    )

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    row_hash = F.xxhash64(
        F.col("point").cast("array<float>"), *rows.drop("row", "point").columns
    )
    row_keys = {
        "block": F.pmod(row_hash, n_row_buckets),
        "pack": explode_range(n_cell_buckets),
    }
    cell_keys = {
        "block": explode_range(n_row_buckets),
        "pack": F.pmod("branch", n_cell_buckets),
    }
    tile_id = (F.col("block") * n_cell_buckets + F.col("pack")) * n_groupings + F.col(
        "grouping"
    )
    combined = union_by_name([rows.withColumns(row_keys), cells.withColumns(cell_keys)])
    tiled = combined.withColumn("tile", tile_id.cast("int")).drop(
        "block", "pack", "branch"
    )
    max_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * n_cores
    )
    return tiled.repartitionById(
        min(n_row_buckets * n_cell_buckets * n_groupings, max_partitions), "tile"
    )


def _distance_sums(
    tiles: DataFrame, id_cols: Sequence[str], precision: float
) -> DataFrame:
    """Compute bounds on the distance sum per row, cell partition and ``other`` cluster."""

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.concat_batches(list(batches))
        points = tile["point"].flatten().to_numpy().reshape(len(tile), -1)
        labels, sizes, variances = (
            tile[name].to_numpy(zero_copy_only=False)
            for name in ("label", "size", "variance")
        )
        is_row = np.isnan(sizes)
        clusters = (
            np.flatnonzero(is_row & (labels == label))
            for label in np.unique(labels[is_row])
        )
        index_batches = [
            cluster[idx]
            for cluster in clusters
            for idx in batch_nearby_points(points[cluster])
        ]
        if not index_batches:
            return
        rows = tile.take(np.concatenate(index_batches))
        for other in np.unique(labels[~is_row]):
            cell_mask = ~is_row & (labels == other)
            tree = CellTree(sizes[cell_mask], points[cell_mask], variances[cell_mask])
            sums, n_cells = zip(
                *(tree.distance_sums(points[idx], precision) for idx in index_batches)
            )
            yield pa.record_batch(
                {name: rows[name] for name in id_cols}
                | {
                    "other": np.full(len(rows), other),
                    "size": np.full(len(rows), tree.size),
                }
                | dict(zip(("least", "most"), np.hstack(sums)))
                | {"n_cells": np.repeat(n_cells, list(map(len, index_batches)))}
            )

    schema = StructType(
        [
            *(tiles.schema[name] for name in id_cols),
            *StructType.fromDDL(_DISTANCE_SUMS_SCHEMA),
        ]
    )
    return tiles.groupBy("tile").applyInArrow(process_tile, schema)
