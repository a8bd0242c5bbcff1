"""Segment doctors by prescription volume, potential and call response for sales targeting.

All functions start from the doctor activity table with ``potential_filled``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import total
from tallyforge.functions.numbers import safe_divide, round_half_even
from tallyforge.operators.clustering import kmeans, nearest_centre
from tallyforge.operators.features import standardize
from tallyforge.operators.joins import union_by_name
from tallyforge.operators.silhouette import TOLERANCE, silhouette_bounds, silhouettes
from tallyforge.sources.workspace import materialize

Z_SCORES = {
    "z_scripts": "total_scripts",
    "z_potential": "potential_filled",
    "z_scripts_per_call": "scripts_per_call",
}
FEATURES = list(Z_SCORES)

# Segment names used by the sales team.
CHAMPIONS = "Champions (protect)"
GROWTH_TARGET = "High-potential growth (TARGET)"
LOW_PRIORITY = "Low priority (maintain)"
MID_TIER = "Steady mid-tier (nurture)"
SEGMENT_NAMES = (CHAMPIONS, GROWTH_TARGET, MID_TIER, LOW_PRIORITY)

# Potential score thresholds between the rule-based bands.
BAND_EDGES = (25, 50, 75)


def standardized_features(activity: DataFrame) -> DataFrame:
    """Add z-scores for the three features so that no feature's scale dominates distances.

    The input is materialized first, without ``hcp_name``, to make subsequent passes cheap.
    """
    return standardize(materialize(activity.drop("hcp_name")), Z_SCORES)


def segment_doctors(
    activity: DataFrame, k: int = 4, n_init: int = 10, seed: int = 42
) -> DataFrame:
    """Add a k-means ``segment`` (0-based, by descending mean scripts) and ``segment_name``."""
    return _assign_segments(activity, k, n_init, seed).drop(*FEATURES)


def segment_silhouettes(
    activity: DataFrame, k: int = 4, n_init: int = 10, seed: int = 42
) -> DataFrame:
    """Return each doctor's silhouette score, its error bound and the nearest other segment.

    A score near or below 0 marks a borderline doctor, whom a rep could treat as ``next_segment``.
    """
    points = _assign_segments(activity, k, n_init, seed)
    keys = ["hcp_id", "segment_name"]
    lower_bound = F.col("lowest")
    upper_bound = F.col("highest")
    return silhouette_bounds(points, FEATURES, ["segment"], keys=keys).select(
        "hcp_id",
        F.col("label").cast("int").alias("segment"),
        "segment_name",
        ((upper_bound + lower_bound) / 2).alias("silhouette"),
        ((upper_bound - lower_bound) / 2).alias("max_error"),
        F.col("neighbour").cast("int").alias("next_segment"),
    )


def name_segments(profiles: Sequence[Row]) -> list[str]:
    """Name segments by their mean ``scripts`` and ``potential``, breaking ties by input order.

    The segment with the fewest mean scripts is always low priority. If it also qualifies as the
    growth target, no growth target is assigned.
    """
    segments = range(len(profiles))
    lowest_volume = min(
        segments, key=lambda index: profiles[index].scripts, default=None
    )
    highest_volume = max(
        segments, key=lambda index: profiles[index].scripts, default=None
    )
    candidates = (index for index in segments if index != highest_volume)
    growth_target = max(
        candidates, key=lambda index: profiles[index].potential, default=None
    )
    names = {
        highest_volume: CHAMPIONS,
        growth_target: GROWTH_TARGET,
        lowest_volume: LOW_PRIORITY,
    }
    return [names.get(index, MID_TIER) for index in segments]


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and means, with ``chart_order`` by descending ``max_scripts``."""
    profiles = segmented.groupBy("segment", "segment_name").agg(
        F.count("*").alias("n_doctors"),
        F.avg("total_scripts").alias("avg_scripts"),
        F.avg("potential_filled").alias("avg_potential"),
        F.avg("scripts_per_call").alias("avg_scripts_per_call"),
        F.avg("n_calls").alias("avg_calls"),
        safe_divide(F.sum("total_scripts"), F.sum("n_calls")).alias(
            "pooled_scripts_per_call"
        ),
        F.max("total_scripts").alias("max_scripts"),
    )
    rank_window = Window.orderBy(F.desc("max_scripts"), "segment")
    return profiles.withColumn("chart_order", F.row_number().over(rank_window))


def segment_dashboard(segmented: DataFrame) -> DataFrame:
    """Aggregate doctors, scripts and calls by segment name, overall and per ``region``.

    Segments with the same name are merged, and names with no doctors in a slice report 0. Doctors
    with a null region count only towards the overall totals.
    """
    segment_totals = materialize(
        segmented.groupBy("region", "segment_name").agg(
            F.count("*").alias("n_doctors"),
            F.sum("total_scripts").alias("total_scripts"),
            F.sum("n_calls").alias("total_calls"),
        )
    )

    def aggregate_segment(name: str) -> Column:
        in_segment = F.col("segment_name") == name
        measures = (
            total(measure, in_segment).alias(measure)
            for measure in segment_totals.columns[2:]
        )
        return F.struct(F.lit(name).alias("segment_name"), *measures)

    by_name = F.array(*map(aggregate_segment, SEGMENT_NAMES)).alias("by_name")
    regions = segment_totals.dropna(subset="region").groupBy("region").agg(by_name)
    slice_by = F.when(F.isnull("region"), "all").otherwise("region").alias("slice_by")
    slices = union_by_name([segment_totals.agg(by_name), regions]).select(
        slice_by, "region", F.inline("by_name")
    )
    return slices.withColumns(
        {
            "avg_scripts": safe_divide("total_scripts", "n_doctors"),
            "scripts_per_call": safe_divide("total_scripts", "total_calls"),
        }
    )


def compare_segment_counts(
    activity: DataFrame,
    k_values: Sequence[int] = range(2, 7),
    n_init: int = 10,
    seed: int = 42,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute inertia and silhouette score for each k, and flag the k with the best silhouette."""
    points = _prepare_points(activity)
    models = kmeans(points, FEATURES, k_values, n_init, seed)
    clusters = {str(k): nearest_centre(FEATURES, models[k].centres) for k in k_values}
    inertias = F.map_from_arrays(
        F.lit(list(k_values)), F.lit([models[k].inertia for k in k_values])
    )
    # Floating-point sums vary slightly between runs, so round the metrics to keep them stable.
    mean_score = safe_divide(
        F.sum(F.col("silhouette") * F.col("n_rows")), F.sum("n_rows")
    )
    scores = (
        silhouettes(points.withColumns(clusters), FEATURES, list(clusters), tolerance)
        .groupBy(F.col("grouping").cast("int").alias("k"))
        .agg(F.round(mean_score, 6).alias("silhouette"))
    )
    rank_window = Window.orderBy(F.desc("silhouette"), "k")
    return scores.select(
        "k",
        F.round(inertias[F.col("k")], 4).alias("inertia"),
        "silhouette",
        (F.row_number().over(rank_window) == 1).alias("is_best"),
    )


def potential_band(edges: Sequence[float] = BAND_EDGES) -> Column:
    """Bucket ``potential_filled`` by the number of ``edges`` at or below it; nulls stay null."""
    return sum((F.col("potential_filled") >= edge).cast("int") for edge in edges)


def potential_band_silhouette(
    activity: DataFrame, edges: Sequence[float] = BAND_EDGES
) -> DataFrame:
    """Compute the silhouette score of each potential band as a baseline for k-means segments."""
    band = F.coalesce(potential_band(edges), F.lit(len(edges)))
    return silhouettes(
        _prepare_points(activity).withColumn("band", band), FEATURES, ["band"]
    ).select(
        F.col("label").cast("int").alias("band"),
        F.col("n_rows").alias("n_doctors"),
        "silhouette",
    )


def _assign_segments(activity: DataFrame, k: int, n_init: int, seed: int) -> DataFrame:
    points = _prepare_points(activity)
    cluster = nearest_centre(
        FEATURES, kmeans(points, FEATURES, [k], n_init, seed)[k].centres
    )
    clustered = points.withColumn("cluster", cluster)
    means = clustered.groupBy("cluster").agg(
        F.avg("total_scripts").alias("exact_scripts"),
        round_half_even(F.avg("total_scripts"), 1).alias("scripts"),
        F.coalesce(round_half_even(F.avg("potential_filled"), 1), F.lit(0.0)).alias(
            "potential"
        ),
    )
    profiles = sorted(
        means.collect(), key=lambda row: (-row.exact_scripts, row.cluster)
    )
    cluster_order = F.lit([row.cluster for row in profiles]).cast("array<int>")
    names = F.lit(name_segments(profiles)).cast("array<string>")
    segment = F.array_position(cluster_order, F.col("cluster")).cast("int") - 1
    segmented = clustered.withColumns(
        {"segment": segment, "segment_name": F.get(names, segment)}
    )
    return segmented.drop("cluster")


def _prepare_points(activity: DataFrame) -> DataFrame:
    """Standardize the features for clustering. An all-null feature is filled with 0."""
    return standardized_features(activity).fillna(0.0, FEATURES)
