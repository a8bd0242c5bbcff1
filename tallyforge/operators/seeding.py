"""K-means centre initialization using k-means|| (Bahmani et al., 2012).

Executors sample candidates over a few rounds, weighting each row by its squared distance to the
nearest existing candidate. Every row is then assigned to its nearest candidate. The driver collects
one cell per candidate, regardless of the number of rows and features, and initializes each k-means
run from those cells.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.sources.workspace import materialize

SAMPLING_ROUNDS = 3

# Oversample well beyond the paper's 2k, since more candidates mean fewer full scans per run.
_MIN_SAMPLES = 1000
_SAMPLES_PER_CLUSTER = 8

# Distances per batch, sized to fit in the CPU cache.
_DISTANCE_BATCH_SIZE = 1 << 17

# Iteration limit for refining centres on the cells; k-means then continues on the full dataset.
_MAX_REFINE_ITERATIONS = 100


@dataclass(frozen=True)
class Cells:
    """The count and mean of the rows assigned to each candidate."""

    sizes: np.ndarray
    means: np.ndarray


def samples_per_round(k: int) -> int:
    """Return the candidate limit for each of the ``SAMPLING_ROUNDS``, for up to k clusters."""
    return max(_MIN_SAMPLES, _SAMPLES_PER_CLUSTER * k)


def sample_cells(
    points: DataFrame, features: Sequence[str], k: int, seed: int
) -> Cells:
    """Sample candidates for up to k clusters and aggregate all rows by nearest candidate.

    Each round takes the rows with the smallest exponential random keys, using their weights as
    rates (Efraimidis and Spirakis, 2006). This bounds the sample size without a pass to compute the
    total weight. Keys are derived from hashes of the points rounded to single precision, so the
    sample is unaffected by partitioning, task retries or summation order during feature scaling.
    """
    point = F.array(*features).cast("array<double>").alias("point")
    distinct = materialize(points.groupBy(point).agg(F.count("*").alias("size")))
    candidates = []
    with_distance = distinct.withColumn("distance", F.lit(1.0))
    for round_index in range(SAMPLING_ROUNDS):
        hashed = F.xxhash64(
            F.lit(seed), F.lit(round_index), F.col("point").cast("array<float>")
        )
        uniform = (F.shiftrightunsigned(hashed, 12) + 0.5) / float(1 << 52)
        sort_key = -F.log(uniform) / (F.col("size") * F.col("distance"))
        sampled = (
            with_distance.filter("distance > 0")
            .orderBy(sort_key)
            .limit(samples_per_round(k))
        )
        candidates += sampled.select("point").toArrow()["point"].to_pylist()
        if not candidates:
            return Cells(np.zeros(0), np.zeros((0, len(features))))
        with_distance = _with_nearest_candidate(distinct, np.array(sorted(candidates)))

    sums = (
        F.sum(F.col("point")[axis] * F.col("size")) for axis in range(len(features))
    )
    cells = (
        with_distance.groupBy("nearest")
        .agg(F.sum("size"), *sums)
        .toArrow()
        .sort_by("nearest")
    )
    _, sizes, *totals = (column.to_numpy() for column in cells.columns)
    return Cells(sizes.astype(float), np.column_stack(totals) / sizes[:, None])


def init_centres(
    cells: Cells, k: int, n_init: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return initial centres for each run, dropping duplicates as they would converge alike."""
    initial = (
        _refine_centres(cells, _kmeans_plus_plus(cells, k, rng)) for _ in range(n_init)
    )
    sorted_centres = (np.unique(centres, axis=0) for centres in initial)
    return list({centres.tobytes(): centres for centres in sorted_centres}.values())


def _with_nearest_candidate(points: DataFrame, candidates: np.ndarray) -> DataFrame:
    """Add each ``point``'s ``nearest`` candidate and the squared ``distance`` to it."""
    step = max(_DISTANCE_BATCH_SIZE // len(candidates), 1)
    origin = np.median(candidates, axis=0)
    centred = candidates - origin
    half_sq_norms = np.square(centred).sum(axis=1) / 2

    def assign_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
            chunks = np.split(values - origin, range(step, len(batch), step))
            nearest = np.hstack(
                [(half_sq_norms - chunk @ centred.T).argmin(axis=1) for chunk in chunks]
            )
            distances = np.square(values - candidates[nearest]).sum(axis=1)
            with_nearest = batch.append_column("nearest", pa.array(nearest))
            yield with_nearest.append_column("distance", pa.array(distances))

    return points.mapInArrow(
        assign_nearest, f"{points.schema.toDDL()}, nearest long, distance double"
    )


def _squared_distances(cells: Cells, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance matrix, with shape (n_cells, n_centres)."""
    return sum(
        np.square(cell[:, None] - centre)
        for cell, centre in zip(cells.means.T, centres.T)
    )


def _kmeans_plus_plus(cells: Cells, k: int, rng: np.random.Generator) -> np.ndarray:
    """Run greedy k-means++ seeding (Arthur and Vassilvitskii, 2007) on the weighted cells."""
    selected = [rng.choice(cells.sizes.size, p=cells.sizes / cells.sizes.sum())]
    while len(selected) < k:
        min_sq_dist = _squared_distances(cells, cells.means[selected]).min(axis=1)
        weights = cells.sizes * min_sq_dist
        if not weights.any():
            break
        trials = rng.choice(weights.size, size=3, p=weights / weights.sum())
        costs = cells.sizes @ np.minimum(
            _squared_distances(cells, cells.means[trials]), min_sq_dist[:, None]
        )
        selected.append(trials[costs.argmin()])
    return cells.means[selected]


def _refine_centres(cells: Cells, centres: np.ndarray) -> np.ndarray:
    """Refine the initial centres by running Lloyd's algorithm on the weighted cells."""
    for _ in range(_MAX_REFINE_ITERATIONS):
        is_nearest = (
            _squared_distances(cells, centres).argmin(axis=1)
            == np.arange(len(centres))[:, None]
        )
        weights = is_nearest * cells.sizes
        sizes = weights.sum(axis=1, keepdims=True)
        means = np.divide(
            weights @ cells.means, sizes, out=centres.copy(), where=sizes > 0
        )
        if np.array_equal(means, centres):
            break
        centres = means
    return centres
