"""Find near-duplicate vectors with an exact epsilon grid order join (Boehm et al., 2001).

Unit vectors with cosine similarity of at least c lie within epsilon = sqrt(2 - 2c) of each other,
and projection never increases that distance. Vectors are therefore sorted by their cells in a grid
of width epsilon on the leading principal axes. Pairs of intervals of that sequence are then split
recursively, and pruned as soon as their bounding boxes are more than epsilon apart. Spark splits
until the intervals fit in a task, and each task continues down to small matrix products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.arrays import (
    flatten_list_array,
    matrix_to_list_array,
    ranges,
    reduce_rows,
    offsets_to_row_indices,
)
from tallyforge.llm.components import (
    LINK_STATS_SCHEMA,
    LinkAccumulator,
    merge_link_stats,
)
from tallyforge.llm.frames import materialize
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import running_totals

INTERVAL_ROWS = 2048

# Only vectors with the same label and length are compared.
_BLOCKING_KEYS = ["label", "width"]

# PCA uses at most this many leading dimensions, which bounds the size of the covariance matrix.
_MAX_PCA_DIMENSIONS = 1024
_FAN_OUT = 8
_LEAF_ROWS = 256

# Added to epsilon to absorb rounding error. Links are still decided by cosine similarity.
_TOLERANCE = 1e-6


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label: str | None = "label",
    grid_axes: int = 8,
    interval_rows: int = INTERVAL_ROWS,
) -> DataFrame:
    """Return each vector's id, ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows are linked if they have the same ``label`` (pass ``None`` to compare all) and a double
    precision cosine similarity of at least ``min_cosine``. ``n_links`` counts a row's direct links,
    ``component_id`` is the minimum id in its connected component, and ``kept`` marks the rows with
    that id. ``grid_axes`` and ``interval_rows`` affect only how the work is partitioned.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null
    or non-finite element. Vectors of different lengths are never linked. Identical vectors and
    duplicate rows are deduplicated before the join and count as linked to each other. A row with a
    null id is compared, but is kept only if all ids in its component are null. Other columns are
    ignored, and empty input returns no rows.
    """
    hashes = [F.xxhash64(F.lit(seed), vector_col) for seed in (1, 2)]
    rows = vectors.select(
        F.col(id_col).alias("id"),
        (F.col(label) if label else F.lit(0)).alias("label"),
        F.struct(*hashes, F.size(vector_col)).alias("digest"),
        F.col(vector_col).alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    points = materialize(
        rows.filter(is_valid)
        .groupBy("label", F.size("vector").alias("width"), "digest", "vector")
        .agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    link_stats = _grid_order_join(points, min_cosine, grid_axes, interval_rows)
    components = merge_link_stats(points.drop("vector"), link_stats)

    component_id = F.coalesce("component_id", "id")
    return lookup_join(rows.drop("vector"), components, ["label", "digest"]).select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def compute_principal_axes(points: DataFrame, n_axes: int) -> np.ndarray:
    """Return the top principal axes of the normalized ``vector`` values as orthonormal columns."""
    width = min(
        points.agg(F.max(F.size("vector"))).first()[0] or 1, _MAX_PCA_DIMENSIONS
    )

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_normalize_vectors(batch[0], width), np.ones(len(batch))]
            )
            moments += augmented.T @ augmented
        cells = np.flatnonzero(moments)
        yield pa.record_batch({"cell": cells, "sum": moments.ravel()[cells]})

    partial_moments = points.select("vector").mapInArrow(
        compute_moments, "cell long, sum double"
    )
    summed = partial_moments.groupBy("cell").agg(F.sum("sum").alias("sum")).toArrow()
    moments = np.zeros((width + 1, width + 1))
    moments.ravel()[summed["cell"].to_numpy()] = summed["sum"].to_numpy()
    sums = moments[-1, :-1]
    count = max(moments[-1, -1], 1)
    _, axes = np.linalg.eigh(moments[:-1, :-1] - np.outer(sums, sums) / count)
    return np.ascontiguousarray(axes[:, ::-1][:, :n_axes])


def find_candidate_interval_pairs(
    ordered: DataFrame, n_axes: int, epsilon: float
) -> DataFrame:
    """Return ``interval`` pairs ``low`` <= ``high`` whose bounding boxes are within ``epsilon``.

    Boxes are computed over the ``place`` coordinates. The search starts with each full sequence
    paired with itself. At every level, both intervals of each candidate pair are split into
    subintervals, and pairs more than ``epsilon`` apart are pruned.
    """

    def aggregate_per_axis(agg_func, name: str) -> Column:
        return F.array(*(agg_func(F.col(name)[axis]) for axis in range(n_axes))).alias(
            name
        )

    def merge_boxes(child_boxes: DataFrame, span: int) -> DataFrame:
        grouped = child_boxes.groupBy(
            *_BLOCKING_KEYS, F.expr(f"`interval` div {span}").alias("interval")
        )
        return grouped.agg(
            aggregate_per_axis(F.min, "least"), aggregate_per_axis(F.max, "most")
        )

    def squared_gap(min_col: str, max_col: str) -> Column:
        gaps = F.zip_with(
            min_col, max_col, lambda start, end: F.greatest(start - end, F.lit(0.0))
        )
        return F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap)

    coords = F.col("place")
    leaves = materialize(
        merge_boxes(ordered.withColumns({"least": coords, "most": coords}), 1), "boxes"
    )
    max_interval = leaves.agg(F.max("interval")).first()[0] or 0
    spans = [1]
    while spans[0] * _FAN_OUT <= max_interval:
        spans.insert(0, spans[0] * _FAN_OUT)

    pairs = leaves.filter("`interval` = 0").select(
        *_BLOCKING_KEYS, "interval", "interval"
    )
    pairs = pairs.toDF(*_BLOCKING_KEYS, "low", "high")
    distance = F.sqrt(
        squared_gap("low_least", "high_most") + squared_gap("high_least", "low_most")
    )
    for span in spans:
        boxes = merge_boxes(leaves, span)
        for side in ("low", "high"):
            children = F.sequence(
                F.col(side) * _FAN_OUT, (F.col(side) + 1) * _FAN_OUT - 1
            )
            side_boxes = boxes.toDF(
                *_BLOCKING_KEYS, side, f"{side}_least", f"{side}_most"
            )
            pairs = pairs.withColumn(side, F.explode(children)).join(
                side_boxes, [*_BLOCKING_KEYS, side]
            )
        candidates = pairs.filter("low <= high").filter(distance <= epsilon)
        pairs = materialize(
            candidates.select(*_BLOCKING_KEYS, "low", "high"), "interval-pairs"
        )
    return pairs


def _grid_order_join(
    points: DataFrame, min_cosine: float, grid_axes: int, interval_rows: int
) -> DataFrame:
    epsilon = math.sqrt(max(2 - 2 * min_cosine, 0)) + _TOLERANCE
    axes = compute_principal_axes(points, grid_axes)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return matrix_to_list_array(_normalize_vectors(vectors, len(axes)) @ axes)

    projected = materialize(
        points.select(*_BLOCKING_KEYS, "node", project("vector").alias("place")),
        "projections",
    )
    cells = [F.floor(F.col("place")[axis] / epsilon) for axis in range(axes.shape[1])]
    ordered = running_totals(
        projected, [*cells, "node"], {"position": F.lit(1)}, _BLOCKING_KEYS
    )
    ordered = ordered.withColumn(
        "interval", F.expr(f"(position - 1) div {interval_rows}")
    )
    ordered = materialize(ordered, "grid-order")

    pair_intervals = F.explode(F.array_distinct(F.array("low", "high")))
    pairs = find_candidate_interval_pairs(ordered, axes.shape[1], epsilon).withColumn(
        "interval", pair_intervals
    )
    members = ordered.join(points.select("node", "copies", "vector"), "node")

    def join_pair(pair: pa.Table) -> pa.Table:
        return _join_intervals(pair.sort_by("position"), min_cosine, epsilon)

    pair_groups = members.join(pairs, [*_BLOCKING_KEYS, "interval"]).groupBy(
        *_BLOCKING_KEYS, "low", "high"
    )
    return pair_groups.applyInArrow(join_pair, LINK_STATS_SCHEMA)


def _join_intervals(pair: pa.Table, min_cosine: float, epsilon: float) -> pa.Table:
    """Join two intervals, or self-join one, by bisecting until pairs are pruned or leaf-sized."""
    unit_vectors = _normalize_vectors(pair["vector"], pair["width"][0].as_py())
    coords = flatten_list_array(pair["place"])[0].reshape(len(pair), -1)
    accumulator = LinkAccumulator(pair["node"].to_numpy(), pair["copies"].to_numpy())

    def compare_leaves(left: np.ndarray, right: np.ndarray) -> None:
        is_linked = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        rows, columns = np.nonzero(
            np.triu(is_linked, 1) if left is right else is_linked
        )
        accumulator.add(left[rows], right[columns])

    def join_blocks(left: np.ndarray, right: np.ndarray) -> None:
        left_coords = coords[left]
        right_coords = coords[right]
        gaps = np.maximum(
            left_coords.min(axis=0) - right_coords.max(axis=0),
            right_coords.min(axis=0) - left_coords.max(axis=0),
        )
        if np.linalg.norm(gaps.clip(min=0)) > epsilon:
            return
        shorter, longer = sorted((left, right), key=len)
        if len(longer) <= _LEAF_ROWS:
            compare_leaves(left, right)
        else:
            for half in np.array_split(longer, 2):
                join_blocks(half, shorter)

    def self_join(rows: np.ndarray) -> None:
        if len(rows) <= _LEAF_ROWS:
            compare_leaves(rows, rows)
        else:
            first, second = np.array_split(rows, 2)
            self_join(first)
            self_join(second)
            join_blocks(first, second)

    in_low = pair["interval"].to_numpy() == pair["low"].to_numpy()
    if in_low.all():
        self_join(np.arange(len(pair)))
    else:
        join_blocks(np.flatnonzero(in_low), np.flatnonzero(~in_low))
    return accumulator.table()


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalize vectors without overflow, then truncate or zero-pad to ``width`` dimensions."""
    values, offsets = flatten_list_array(vectors)
    rows = offsets_to_row_indices(offsets)
    columns = ranges(0, np.diff(offsets))
    values = values.astype(np.float64)
    values /= reduce_rows(np.abs(values), offsets, np.maximum)[rows]
    values /= np.sqrt(reduce_rows(values * values, offsets))[rows]
    unit_vectors = np.zeros((len(vectors), width))
    in_range = columns < width
    unit_vectors[rows[in_range], columns[in_range]] = values[in_range]
    return unit_vectors
