"""Tests for clustering and silhouette scores against brute-force reference implementations."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from tallyforge.operators.clustering import kmeans
from tallyforge.operators.seeding import (
    SAMPLING_ROUNDS,
    sample_cells,
    samples_per_round,
)
from tallyforge.operators.silhouette import TOLERANCE, silhouette_bounds, silhouettes
from tallyforge.plans.crm import expected_sql, queries, segments
from tallyforge.plans.crm.tables import INPUTS
from tests.awkward_tables import arrow_table
from tests.comparison import run_duckdb
from tests.helpers import collect_sorted_rows, table

FEATURE_COLUMNS = ["x", "y", "z"]


def exact_silhouettes(points, labels):
    groups, group_indices, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    scores = np.zeros(len(points))
    for i, point in enumerate(points):
        distance_sums = np.bincount(
            group_indices, np.linalg.norm(points - point, axis=1)
        )
        if sizes[group_indices[i]] > 1:
            intra_distance = distance_sums[group_indices[i]] / (
                sizes[group_indices[i]] - 1
            )
            inter_distance = np.delete(distance_sums / sizes, group_indices[i]).min()
            scores[i] = (inter_distance - intra_distance) / max(
                intra_distance, inter_distance
            )
    return scores, {group: scores[labels == group].mean() for group in groups}


def nearest(points, centroids):
    return np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def compute_inertia(points, labels):
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def best_labels(points, k, starts=40):
    rng, candidates = np.random.default_rng(k), []
    for _ in range(starts):
        labels, previous_labels = (
            nearest(points, rng.choice(points, k, replace=False)),
            None,
        )
        while not np.array_equal(labels, previous_labels):
            labels, previous_labels = (
                nearest(points, compute_centroids(points, labels)),
                labels,
            )
        candidates.append(labels)
    return min(candidates, key=lambda labels: compute_inertia(points, labels))


def make_points_df(spark, points, **labels):
    return spark.createDataFrame(
        pa.table({**dict(zip(FEATURE_COLUMNS, points.T)), **labels})
    )


@pytest.fixture(scope="module")
def extreme_dir(large_dir, tmp_path_factory):
    """Copy the large dataset, making one doctor an outlier with 30 million extra scripts."""
    tables = {name: pq.read_table(f"{large_dir}/{name}.parquet") for name in INPUTS}
    hcp_id = tables["crm_hcps"]["hcp_id"][0].as_py()
    prescriptions = tables["crm_prescriptions"]
    rows = [(f"extra{n}", hcp_id, "P", "2024-01-01", 150) for n in range(200_000)]
    extra_prescriptions = arrow_table("crm_prescriptions", rows).cast(
        prescriptions.schema
    )
    tables["crm_prescriptions"] = pa.concat_tables([prescriptions, extra_prescriptions])
    data_dir = tmp_path_factory.mktemp("extreme")
    for name, content in tables.items():
        pq.write_table(content, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(
    scope="module", params=["sample_dir", "awkward_dir", "large_dir", "extreme_dir"]
)
def folder(request):
    return request.getfixturevalue(request.param)


def expected_doctors(data_dir):
    activity = run_duckdb(expected_sql.DOCTOR_ACTIVITY, data_dir).to_pandas()
    features = run_duckdb(expected_sql.STANDARDIZED_FEATURES, data_dir).to_pandas()
    return activity.merge(features).sort_values("hcp_id", ignore_index=True)


def test_segments_converge_near_best_inertia_and_match_profiles(spark, folder):
    doctors = expected_doctors(folder)
    actual = (
        queries.crm_doctor_segments(spark, folder)
        .orderBy("hcp_id")
        .toArrow()
        .to_pandas()
    )
    points = doctors[segments.FEATURES].to_numpy()
    labels = actual.segment.to_numpy()
    for actual_column, expected_column in [
        *((name, name) for name in ("hcp_id", "specialty", "region", "decile")),
        ("potential_score", "potential_filled"),
        ("hcp_total_scripts", "total_scripts"),
        ("hcp_total_calls", "n_calls"),
    ]:
        assert actual[actual_column].equals(doctors[expected_column])
    assert (nearest(points, compute_centroids(points, labels)) == labels).mean() >= 0.99
    assert compute_inertia(points, labels) <= 1.05 * compute_inertia(
        points, best_labels(points, 4)
    )

    profiles = (
        queries.crm_segment_profiles(spark, folder)
        .orderBy("segment")
        .toArrow()
        .to_pandas()
    )
    by_segment = doctors.groupby(labels)
    assert list(profiles.segment) == [0, 1, 2, 3]
    assert profiles.avg_scripts.is_monotonic_decreasing
    assert list(profiles.segment_name) == list(
        actual.groupby("segment").segment_name.first()
    )
    assert list(profiles.n_doctors) == list(by_segment.size())
    max_scripts_rank = by_segment.total_scripts.max().rank(
        method="first", ascending=False
    )
    assert list(profiles.chart_order) == list(max_scripts_rank)
    np.testing.assert_allclose(
        profiles[["avg_scripts", "avg_potential", "avg_scripts_per_call", "avg_calls"]],
        by_segment[
            ["total_scripts", "potential_filled", "scripts_per_call", "n_calls"]
        ].mean(),
    )


def precise_silhouettes(spark, points, models):
    labels = {str(k): nearest(points, model.centres) for k, model in models.items()}
    scores = silhouettes(
        make_points_df(spark, points, **labels),
        FEATURE_COLUMNS,
        list(labels),
        tolerance=1e-5,
    )
    weighted_scores = scores.withColumn(
        "share", scores.silhouette * scores.n_rows / len(points)
    )
    return weighted_scores.groupBy("grouping").sum("share").collect()


def test_segment_count_metrics_match_reference_for_each_k(spark, folder):
    points = expected_doctors(folder)[segments.FEATURES].to_numpy()
    actual = sorted(queries.crm_select_segment_count(spark, folder).collect())
    models = kmeans(make_points_df(spark, points), FEATURE_COLUMNS, range(2, 7))
    precise_scores = dict(precise_silhouettes(spark, points, models))
    assert [row.k for row in actual] == [2, 3, 4, 5, 6]
    assert [row for row in actual if row.is_best] == [
        max(actual, key=lambda row: row.silhouette)
    ]
    for row in actual:
        labels = nearest(points, models[row.k].centres)
        assert row.inertia == pytest.approx(compute_inertia(points, labels), abs=1e-3)
        assert row.inertia <= 1.05 * compute_inertia(points, best_labels(points, row.k))
        scores, _ = exact_silhouettes(points, labels)
        assert row.silhouette == pytest.approx(scores.mean(), abs=TOLERANCE)
        assert precise_scores[str(row.k)] == pytest.approx(scores.mean(), abs=1e-5)


@pytest.mark.parametrize("data", ["awkward_dir", "large_dir", "extreme_dir"])
def test_band_silhouettes_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    doctors = expected_doctors(data_dir)
    bands = np.digitize(doctors.potential_filled, [25, 50, 75])
    _, expected = exact_silhouettes(doctors[segments.FEATURES].to_numpy(), bands)
    actual = queries.crm_grouping_silhouette(spark, data_dir).collect()
    assert {row.band: row.n_doctors for row in actual} == dict(
        enumerate(np.bincount(bands))
    )
    assert {row.band: row.silhouette for row in actual} == pytest.approx(
        expected, abs=0.003
    )


@pytest.mark.parametrize("outlier", [0, 1e6])
def test_grid_adapts_to_skewed_points(spark, outlier):
    points = np.random.default_rng(5).lognormal(size=(3000, 3))
    points[0] += outlier
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.digitize(points[:, 0], np.quantile(points[:, 0], [0.4, 0.9]))
    df = make_points_df(spark, points, label=labels)

    actual = silhouettes(df, FEATURE_COLUMNS, ["label"], tolerance=0.01).select(
        "label", "silhouette"
    )
    assert dict(actual.collect()) == pytest.approx(
        exact_silhouettes(points, labels)[1], abs=0.01
    )

    model = kmeans(df, FEATURE_COLUMNS, [4])[4]
    clusters = nearest(points, model.centres)
    assert (
        nearest(points, compute_centroids(points, clusters)) == clusters
    ).mean() >= 0.99
    assert model.inertia <= 1.05 * compute_inertia(
        points, best_labels(points, 4, starts=10)
    )


@pytest.mark.parametrize(("precision", "tile_size"), [(0.1, 1 << 16), (0.003, 100)])
def test_silhouette_bounds_contain_exact_scores_for_any_tile_size(
    spark, precision, tile_size
):
    points = np.random.default_rng(7).normal(size=(1500, 3))
    points[:500] = points[0]
    labels = np.digitize(points[:, 0], [-1, 0.5])
    labels[-1] = 9
    df = make_points_df(spark, points, label=labels, id=np.arange(1500))
    bounds_df = silhouette_bounds(
        df, FEATURE_COLUMNS, ["label"], precision, keys=["id"], tile_size=tile_size
    )
    bounds = bounds_df.toArrow().sort_by("id").to_pandas()
    exact = exact_silhouettes(points, labels)[0]
    assert (bounds.lowest <= exact + 1e-7).all() and (
        exact - 1e-7 <= bounds.highest
    ).all()
    assert (bounds.highest - bounds.lowest).mean() / 2 <= precision


def test_cells_per_row_stay_bounded_as_row_count_grows(spark):
    def avg_cells_per_row(n_rows):
        points = np.random.default_rng(8).normal(size=(n_rows, 3))
        df = make_points_df(spark, points, label=np.digitize(points[:, 0], [0]))
        return (
            silhouette_bounds(df, FEATURE_COLUMNS, ["label"], 0.02)
            .groupBy()
            .avg("n_cells")
            .first()[0]
        )

    assert avg_cells_per_row(100_000) < min(1.2 * avg_cells_per_row(10_000), 1000)


def test_doctor_silhouettes_are_within_reported_error(spark, sample_dir):
    points = expected_doctors(sample_dir)[segments.FEATURES].to_numpy()
    actual = (
        queries.crm_segment_fit(spark, sample_dir)
        .toArrow()
        .sort_by("hcp_id")
        .to_pandas()
    )
    labels = actual.segment.to_numpy()
    errors = (actual.silhouette - exact_silhouettes(points, labels)[0]).abs()
    assert (errors <= actual.max_error + 1e-7).all() and actual.max_error.max() < 0.02
    for point, label, next_label in zip(points, labels, actual.next_segment):
        means = np.bincount(
            labels, np.linalg.norm(points - point, axis=1)
        ) / np.bincount(labels)
        assert (
            next_label != label
            and means[next_label] <= 1.01 * np.delete(means, label).min()
        )


def test_high_dimensional_seeding_finds_rare_cluster_with_few_candidates(spark):
    rng = np.random.default_rng(9)
    columns = [f"x{n}" for n in range(10)]
    true_labels = np.repeat(np.arange(7), [9000, 6000, 3000, 1000, 500, 490, 10])
    points = (rng.normal(0, 4, (7, 10)) * np.c_[[1] * 6 + [30]])[true_labels]
    points += rng.normal(size=points.shape)
    points_df = spark.createDataFrame(pa.table(dict(zip(columns, points.T))))

    cells, repartitioned_cells = (
        sample_cells(df, columns, 7, seed=1)
        for df in (points_df, points_df.repartition(5))
    )
    assert len(cells.sizes) == SAMPLING_ROUNDS * samples_per_round(
        7
    ) and cells.sizes.sum() == len(points)
    np.testing.assert_allclose(cells.means, repartitioned_cells.means)
    assert kmeans(points_df, columns, [7])[7].inertia <= 1.001 * compute_inertia(
        points, true_labels
    )


def test_kmeans_raises_when_not_converged(spark):
    df = make_points_df(spark, np.random.default_rng(6).normal(size=(50, 3)))
    with pytest.raises(ArithmeticError, match="not converged"):
        kmeans(df, FEATURE_COLUMNS, [4], max_passes=0)


def test_dashboard_merges_segments_by_name_and_includes_empty_segments(spark):
    champions, growth, mid_tier, low_priority = segments.SEGMENT_NAMES
    rows = [
        ("N", 1, mid_tier, 10, 2),
        ("N", 2, mid_tier, 20, 1),
        (None, 0, champions, 90, 0),
    ]
    schema = "region string, segment int, segment_name string, total_scripts long, n_calls long"
    empty_metrics = (0, 0, 0, None, None)
    merged_metrics = (2, 30, 3, 15.0, 10.0)
    assert collect_sorted_rows(
        segments.segment_dashboard(table(spark, schema, rows))
    ) == [
        ("all", None, champions, 1, 90, 0, 90.0, None),
        *(("all", None, name, *empty_metrics) for name in (growth, low_priority)),
        ("all", None, mid_tier, *merged_metrics),
        *(
            ("region", "N", name, *empty_metrics)
            for name in (champions, growth, low_priority)
        ),
        ("region", "N", mid_tier, *merged_metrics),
    ]


def test_dashboard_totals_match_doctor_dimension(spark, sample_dir):
    doctors_df = queries.crm_doctor_segments(spark, sample_dir).dropna(subset="region")
    regional_df = queries.crm_segment_dashboard(spark, sample_dir).where(
        "slice_by = 'region'"
    )
    actual_df = regional_df.where("n_doctors > 0").select(
        "region", "segment_name", "total_scripts"
    )
    expected_df = doctors_df.groupBy("region", "segment_name").sum("hcp_total_scripts")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_degenerate_groupings_score_zero_or_null(spark):
    df = table(
        spark, "x double, twins int, one int", [(0.1, 0, 7), (0.1, 0, 7), (0.1, 1, 7)]
    )
    assert collect_sorted_rows(silhouettes(df, ["x"], ["twins", "one"])) == [
        ("one", 7, 3, None),
        ("twins", 0, 2, 0.0),
        ("twins", 1, 1, 0.0),
    ]
    assert len(kmeans(df, ["x"], [4])[4].centres) == 1


def test_empty_input_returns_no_segments(spark, empty_dir):
    assert queries.crm_segment_profiles(spark, empty_dir).collect() == []
    assert queries.crm_select_segment_count(spark, empty_dir).collect() == []


def test_identical_doctors_with_null_potential_form_one_segment(spark, degenerate_dir):
    doctors_df = queries.crm_doctor_segments(spark, degenerate_dir)
    assert (
        collect_sorted_rows(doctors_df.select("potential_score", "segment"))
        == [(None, 0)] * 2
    )
    assert collect_sorted_rows(
        queries.crm_grouping_silhouette(spark, degenerate_dir)
    ) == [(3, 2, None)]


@pytest.mark.parametrize(
    ("potentials", "second", "third"),
    [
        ((90, 40, 70, 10), segments.MID_TIER, segments.GROWTH_TARGET),
        ((10, 70, 70, 10), segments.GROWTH_TARGET, segments.MID_TIER),
        ((10, 40, 70, 90), segments.MID_TIER, segments.MID_TIER),
    ],
)
def test_later_naming_rules_override_earlier_ones(potentials, second, third):
    profiles = [
        Row(scripts=400 - 100 * n, potential=value)
        for n, value in enumerate(potentials)
    ]
    expected_names = [segments.CHAMPIONS, second, third, segments.LOW_PRIORITY]
    assert segments.name_segments(profiles) == expected_names
