"""K-means with multiple initializations over standardized features.

With Spark ML, ten initializations for each of five k values would take thousands of passes over the
data. Here, all runs for all k share each pass. They are initialized from one candidate set sampled
on the executors (:mod:`tallyforge.operators.seeding`), so they need only a few passes over the full
dataset to converge. The run with the lowest exact inertia is selected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.columns import array_literal
from tallyforge.functions.numbers import FLOAT_TOLERANCE
from tallyforge.operators.seeding import sample_cells, init_centres

# A run converges when its total squared centre shift is at most this fraction of cluster variance.
_CONVERGENCE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class KMeansResult:
    """Cluster centres and their inertia (within-cluster sum of squares)."""

    centres: np.ndarray
    inertia: float


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of each row's nearest centre, breaking ties by lowest index."""
    if len(centres) < 2:
        return F.lit(0)

    def build_candidate_sql(index: int, centre: list[float]) -> str:
        diffs = (f"(`{name}` - {value!r}D)" for name, value in zip(features, centre))
        sq_distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
        return f"struct({sq_distance} AS distance, {index} AS centre)"

    candidates = (
        build_candidate_sql(*indexed_centre)
        for indexed_centre in enumerate(centres.tolist())
    )
    return F.expr(f"least({', '.join(candidates)}).centre")


def kmeans(
    points: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    n_init: int = 10,
    seed: int = 42,
    max_passes: int = 300,
) -> dict[int, KMeansResult]:
    """Fit k-means for each k and return the best of ``n_init`` seeded initializations.

    Lloyd's algorithm scans ``points`` once per pass, usually a handful of times, so materialize it
    first. Features must not be null. Fewer than k distinct rows yield fewer than k clusters.
    Raises ``ArithmeticError`` if any run has not converged after ``max_passes``.
    """
    cells = sample_cells(points, features, max(k_values), seed)
    if not cells.sizes.size:
        return {k: KMeansResult(cells.means, 0.0) for k in k_values}
    active_runs = [
        (k, centres)
        for k in k_values
        for centres in init_centres(cells, k, n_init, np.random.default_rng([seed, k]))
    ]
    best: dict[int, KMeansResult] = {}
    for _ in range(max_passes):
        updates = zip(
            active_runs,
            _run_lloyd_iteration(
                points, features, [centres for _, centres in active_runs]
            ),
        )
        active_runs = []
        for (k, centres), (means, inertia) in updates:
            variance = max(inertia / cells.sizes.sum(), FLOAT_TOLERANCE**2)
            if np.square(means - centres).sum() > _CONVERGENCE_TOLERANCE * variance:
                active_runs.append((k, means))
            elif k not in best or inertia < best[k].inertia * (1 - FLOAT_TOLERANCE):
                best[k] = KMeansResult(centres, inertia)
        if not active_runs:
            return best
    raise ArithmeticError(f"k-means has not converged after {max_passes} passes")


def _run_lloyd_iteration(
    points: DataFrame, features: Sequence[str], centres_by_run: Sequence[np.ndarray]
) -> list[tuple[np.ndarray, float]]:
    """Run one Lloyd iteration and return the updated centres and inertia for each run."""

    def build_candidate_sql(index: int) -> str:
        centre = f"get(_centres, {index})"
        diffs = (f"(`{name}` - {centre}[{axis}])" for axis, name in enumerate(features))
        sq_distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
        return f"struct(coalesce({sq_distance}, double('inf')) AS distance, {index} AS centre)"

    # Pass the centres as data instead of inlining them, so every pass reuses the same compiled stage.
    exploded_runs = F.posexplode(
        array_literal([centres.tolist() for centres in centres_by_run], depth=3)
    )
    candidates = map(build_candidate_sql, range(max(2, *map(len, centres_by_run))))
    cluster_stats = (
        points.select(*features, exploded_runs.alias("start", "_centres"))
        .groupBy(
            "start", F.expr(f"least({', '.join(candidates)}).centre").alias("cluster")
        )
        .agg(
            F.array(*map(F.avg, features)).alias("mean"),
            (F.count("*") * sum(map(F.var_pop, features))).alias("squares"),
        )
    )
    means = [centres.copy() for centres in centres_by_run]
    inertias = [0.0] * len(centres_by_run)
    for row in sorted(cluster_stats.collect()):
        means[row.start][row.cluster] = row.mean
        inertias[row.start] += row.squares
    return list(zip(means, inertias))
