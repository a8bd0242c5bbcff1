"""Test the train/test split, payer models and evaluation metrics against exact NumPy solutions."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tallyforge.operators.features import dummy_levels, standardize, stratified_split
from tallyforge.operators.models import (
    evaluate_scores,
    fit_logistic,
    load_model,
    save_model,
)
from tallyforge.plans.game import expected_sql, payer_models, queries
from tallyforge.plans.game.players import EARLY_FEATURES
from tests.awkward_tables import make_edge_case_rows, write_tables
from tests.comparison import run_duckdb
from tests.helpers import collect_sorted_rows, table


def fit_reference_logistic(design, labels):
    """Fit class-balanced L2 logistic regression by damped Newton steps; the intercept is last."""
    weights = len(labels) / 2 / np.bincount(labels)[labels]
    ridge = np.r_[np.ones(design.shape[1] - 1), 0]

    def loss(beta):
        return (
            weights @ np.logaddexp(0, (1 - 2 * labels) * (design @ beta))
            + ridge @ beta**2 / 2
        )

    beta = np.zeros(design.shape[1])
    for _ in range(100):
        probs = sigmoid(design @ beta)
        gradient = design.T @ (weights * (probs - labels)) + ridge * beta
        hessian = design.T * (weights * probs * (1 - probs)) @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        beta = min((beta - step / 2**halvings for halvings in range(30)), key=loss)
    return beta


def sigmoid(margin):
    return np.exp(-np.logaddexp(0, -margin))


def expected_design_matrix(data_dir):
    players = (
        run_duckdb(expected_sql.DIM_PLAYER, data_dir).sort_by("player_id").to_pandas()
    )
    predictors = players[[*EARLY_FEATURES, *payer_models.CATEGORIES]]
    return players, pd.get_dummies(predictors, drop_first=True).assign(
        constant=1
    ).astype(float)


def collect_sorted_by_player(df):
    return df.toArrow().sort_by("player_id").to_pandas()


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_stratified_split_is_exact_deterministic_and_uniform_over_ids(spark):
    df = spark.range(5003).withColumn("label", (F.col("id") < 405).cast("int"))
    split = collect_sorted_rows(stratified_split(df, "label", "id"))
    test_ids = np.array(
        [row_id for row_id, _, split_name in split if split_name == "test"]
    )
    assert len(split) == 5003
    assert ((test_ids < 405).sum(), (test_ids >= 405).sum()) == (122, 1379)
    assert np.histogram(test_ids, bins=5)[0] == pytest.approx([300] * 5, abs=50)
    assert (
        collect_sorted_rows(stratified_split(df.repartition(7), "label", "id")) == split
    )
    assert collect_sorted_rows(stratified_split(df, "label", "id", seed=1)) != split


def test_scores_and_report_match_reference_fit_on_training_set(spark, folder):
    players, design = expected_design_matrix(folder)
    scores = collect_sorted_by_player(queries.game_payer_scores(spark, folder))
    split = collect_sorted_by_player(queries.game_stratified_split(spark, folder))
    assert scores[split.columns].equals(split)
    assert scores.is_payer.equals(players.is_payer)
    for _, class_rows in scores.groupby("is_payer"):
        assert abs((class_rows.split == "test").sum() - 0.3 * len(class_rows)) < 1

    is_train = scores.split == "train"
    beta = fit_reference_logistic(
        design[is_train].to_numpy(), scores.is_payer[is_train].to_numpy()
    )
    np.testing.assert_allclose(scores.probability, sigmoid(design @ beta), atol=1e-5)
    assert list(scores.predicted) == list(scores.probability > 0.5)

    report = queries.game_payer_model_report(spark, folder).first()
    non_payers, payers = (
        group.probability.to_numpy()
        for _, group in scores[~is_train].groupby("is_payer")
    )
    assert report.asDict() == pytest.approx(
        {
            "n_players": len(players),
            "base_rate": players.is_payer.mean(),
            "true_pos": (payers > 0.5).sum(),
            "false_pos": (non_payers > 0.5).sum(),
            "true_neg": (non_payers <= 0.5).sum(),
            "false_neg": (payers <= 0.5).sum(),
            "accuracy": (scores.predicted == scores.is_payer)[~is_train].mean(),
            "auc": (1 + np.sign(payers[:, None] - non_payers)).mean() / 2,
        }
    )


def test_odds_ratios_match_reference_fit_on_all_rows(spark, folder):
    players, design = expected_design_matrix(folder)
    beta = fit_reference_logistic(design.to_numpy(), players.is_payer.to_numpy())
    expected = sorted(zip(np.exp(beta[:-1]), design.columns), reverse=True)
    actual = queries.game_payer_odds_ratios(spark, folder).orderBy("position").collect()
    assert actual == [
        (name, pytest.approx(odds_ratio, rel=1e-4), rank, rank <= 6)
        for rank, (odds_ratio, name) in enumerate(expected, start=1)
    ]


def make_player_activity(spark, bots):
    """Generate 2,000 players, overriding the first rows with ``(sessions, minutes, label)`` bots."""
    rng = np.random.default_rng(4)
    sessions = rng.poisson(3, 2000).astype(float)
    minutes = sessions * rng.uniform(5, 20, 2000)
    labels = (rng.random(2000) < sigmoid(sessions - 6)).astype(int)
    for i, bot in enumerate(bots):
        sessions[i], minutes[i], labels[i] = bot
    columns = {"sessions": sessions, "minutes": minutes, "unused": np.zeros(2000)}
    df = spark.createDataFrame(pa.table({**columns, "label": labels})).coalesce(2)
    return df, {name: F.col(name) for name in columns}, list(columns.values()), labels


@pytest.mark.parametrize(
    "bots",
    [[(1e5, 1e6, 0)], [(1e5, 1e6, 1)], [(9e7, 3e2, 1), (2e3, 4e7, 0), (5e5, 8e6, 1)]],
)
def test_logistic_fit_converges_with_extreme_outliers(spark, bots):
    df, features, columns, labels = make_player_activity(spark, bots)
    model = fit_logistic(df, "label", features)
    beta = fit_reference_logistic(np.column_stack([*columns, np.ones(2000)]), labels)
    assert [*model.coefficients.values(), model.intercept] == pytest.approx(
        beta, abs=1e-4
    )


def test_logistic_fit_matches_spark_ml_without_outliers(spark):
    df, features, _, labels = make_player_activity(spark, bots=[])
    class_size = F.get(F.lit(np.bincount(labels).tolist()), F.col("label").cast("int"))
    weighted_df = df.withColumns(
        {"features": array_to_vector(F.array(*features)), "weight": 1000 / class_size}
    )
    spark_ml_model = LogisticRegression(
        weightCol="weight", regParam=1 / 2000, standardization=False, tol=1e-12
    ).fit(weighted_df)
    model = fit_logistic(df, "label", features)
    assert [*model.coefficients.values(), model.intercept] == pytest.approx(
        [*spark_ml_model.coefficients.toArray(), spark_ml_model.intercept], abs=1e-4
    )
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_logistic(df, "label", features, max_passes=2)


@pytest.mark.parametrize("data", ["awkward_dir", "large_dir"])
def test_lifetime_value_model_is_as_accurate_as_least_squares(spark, request, data):
    data_dir = request.getfixturevalue(data)
    players, design = expected_design_matrix(data_dir)
    predictions = collect_sorted_by_player(
        queries.game_lifetime_value_model(spark, data_dir)
    )
    spend = predictions.lifetime_usd
    is_train = predictions.split == "train"
    np.testing.assert_allclose(spend, players.lifetime_usd)
    assert (
        predictions.predicted_usd.groupby([design[name] for name in design])
        .nunique()
        .eq(1)
        .all()
    )

    ols_predictions = (
        design @ np.linalg.lstsq(design[is_train], spend[is_train], rcond=None)[0]
    )
    squared_errors = (predictions.predicted_usd - spend) ** 2
    assert (
        squared_errors[is_train].mean()
        <= 1.0001 * ((ols_predictions - spend) ** 2)[is_train].mean()
    )
    if len(players) >= 10_000:
        assert (
            squared_errors[~is_train].mean()
            < ((spend[is_train].mean() - spend) ** 2)[~is_train].mean()
        )


def test_no_classifier_is_fitted_without_payers(spark, tmp_path):
    data_dir = write_tables(tmp_path, {**make_edge_case_rows(), "game_purchases": []})
    scores_df = queries.game_payer_scores(spark, data_dir)
    assert (
        collect_sorted_rows(scores_df.select("probability", "predicted"))
        == [(None, None)] * 60
    )
    assert payer_models.payer_model_report(scores_df).first() == (
        60,
        0,
        0,
        0,
        18,
        0,
        1,
        None,
    )
    assert queries.game_payer_odds_ratios(spark, data_dir).collect() == []
    ltv_df = queries.game_lifetime_value_model(spark, data_dir)
    assert collect_sorted_rows(ltv_df.select("predicted_usd")) == [(0.0,)] * 60


def test_auc_gives_half_credit_for_tied_scores(spark):
    df = table(
        spark,
        "label int, score int",
        [(1, 3), (1, 2), (0, 2), (0, 1), (0, 1), (1, None)],
    )
    metrics = evaluate_scores(df, "label", "score", F.col("score") >= 2).first()
    assert tuple(metrics) == pytest.approx((5, 0.4, 2, 1, 2, 0, 0.8, 5.5 / 6))


def test_standardize_zeroes_constant_columns_and_preserves_all_null_columns(spark):
    df = table(spark, "a int, b double, c double", [(1, 0.1, None), (3, 0.1, None)])
    standardized_df = standardize(df, {"za": "a", "zb": "b", "zc": "c"}).select(
        "za", "zb", "zc"
    )
    assert collect_sorted_rows(standardized_df) == [(-1.0, 0.0, None), (1.0, 0.0, None)]


@pytest.mark.parametrize("dense_levels", [5, 0], ids=["one wide category", "two"])
def test_fit_with_joined_coefficients_converges_and_collects_only_a_small_matrix(
    spark, monkeypatch, tmp_path, dense_levels
):
    rng, n = np.random.default_rng(8), 3000
    shop = rng.integers(0, 4, n)
    town = rng.integers(0, 90, n)
    x = rng.normal(size=n)
    labels = (rng.random(n) < sigmoid(x + shop / 3 + np.sin(town) - 2)).astype(int)
    predictors = pd.DataFrame(
        {"x": x, "shop": shop.astype(str), "town": town.astype(str)}
    )
    predictors.loc[:20, "town"] = None
    design = (
        pd.get_dummies(predictors, drop_first=True).assign(constant=1).to_numpy(float)
    )
    train_df = spark.createDataFrame(
        pa.table(predictors.assign(label=labels, player_id=range(n)))
    )

    collected, to_arrow = [], type(train_df).toArrow
    with monkeypatch.context() as patch:
        patch.setattr(
            type(train_df),
            "toArrow",
            lambda df: collected.append(to_arrow(df)) or collected[-1],
        )
        levels = dummy_levels(train_df, ["shop", "town"])
        model = fit_logistic(
            train_df.coalesce(2), "label", {"x": train_df.x}, levels, 20, dense_levels
        )
    assert max(map(len, collected)) < 25

    save_model(spark, model, tmp_path / "model")
    actual = collect_sorted_by_player(
        load_model(spark, tmp_path / "model").with_probability(train_df)
    ).probability
    np.testing.assert_allclose(
        actual, sigmoid(design @ fit_reference_logistic(design, labels)), atol=1e-5
    )


def test_all_models_support_high_cardinality_channels(spark):
    rng, n = np.random.default_rng(7), 15_000
    sessions = rng.poisson(3, n)
    is_payer = rng.random(n) < sigmoid(sessions - 5.0)
    players = pd.DataFrame(
        {
            "player_id": np.arange(n),
            "platform": rng.choice(["Desktop", "Phone", "Tablet"], n),
            "acquisition_channel": [f"ad {i % 5000:04}" for i in range(n)],
            "early_sessions": sessions,
            "early_playmin": sessions * rng.uniform(5, 20, n),
            "early_matches": rng.poisson(2, n),
            "is_payer": is_payer.astype(np.int32),
            "lifetime_usd": is_payer * rng.uniform(1, 50, n),
        }
    )
    features_df = spark.createDataFrame(pa.table(players))

    dummies = (
        payer_models.one_hot_features(features_df).where("player_id = 4999").collect()
    )
    assert len(dummies) == 2 + 4999
    assert "acquisition_channel_ad 4999" in [
        row.feature for row in dummies if row.value
    ]

    # At the optimum, each dummy's coefficient equals the sum of its rows' weighted residuals.
    odds_ratios = (
        payer_models.payer_odds_ratios(features_df)
        .toArrow()
        .to_pandas()
        .set_index("feature")
    )
    assert (
        len(odds_ratios) == 3 + 2 + 4999
        and odds_ratios.odds_ratio["early_sessions"] > 2
    )
    scores = collect_sorted_by_player(payer_models.payer_scores(features_df)).merge(
        players
    )
    train = scores[scores.split == "train"]
    weights = len(train) / 2 / train.groupby("is_payer").is_payer.transform("size")
    residuals = weights * (train.is_payer - train.probability)
    channel_coefficients = residuals.groupby(train.acquisition_channel).transform("sum")
    base_logits = np.log(train.probability / (1 - train.probability))
    base_logits -= channel_coefficients * (train.acquisition_channel != "ad 0000")
    base_design = pd.get_dummies(train[[*EARLY_FEATURES, "platform"]]).astype(float)
    assert (
        np.abs(
            base_logits
            - base_design @ np.linalg.lstsq(base_design, base_logits, rcond=None)[0]
        ).max()
        < 1e-6
    )

    predictions = collect_sorted_by_player(
        payer_models.lifetime_values(features_df)
    ).merge(train)
    channel_means = predictions.groupby("acquisition_channel").lifetime_usd.transform(
        "mean"
    )
    squared_errors = (predictions.predicted_usd - predictions.lifetime_usd) ** 2
    assert (
        squared_errors.mean()
        <= ((channel_means - predictions.lifetime_usd) ** 2).mean()
    )
