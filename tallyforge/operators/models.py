"""Linear and logistic regression, with exact binary classification metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import total
from tallyforge.functions.numbers import safe_divide
from tallyforge.operators.joins import skew_safe_join, union_by_name
from tallyforge.operators.newton import MAX_DENSE_LEVELS, DesignMatrix, RowLoss
from tallyforge.operators.ordering import cumulative_counts, running_totals
from tallyforge.sources.workspace import materialize

_WEIGHTS_SCHEMA = "dimension string, label string, feature string, weight double"


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with numeric and categorical features.

    ``weights`` holds the intercept and the numeric coefficients. ``levels`` holds the ``weight`` of
    each ``label`` of the ``categories`` in a DataFrame, so their cardinality is unbounded. Labels
    missing from it, such as a category's reference level, contribute 0.
    """

    features: Mapping[str, Column]
    weights: np.ndarray
    categories: Sequence[str]
    levels: DataFrame

    @property
    def intercept(self) -> float:
        """The margin when all features are 0."""
        return float(self.weights[0])

    @property
    def coefficients(self) -> dict[str, float]:
        """The weights of the numeric features, by name."""
        return dict(zip(self.features, self.weights[1:].tolist()))

    def with_margin(self, df: DataFrame, name: str = "margin") -> DataFrame:
        """Add a margin column: the intercept plus the weighted sum of the features."""
        terms = (
            weight * self.features[feature]
            for feature, weight in self.coefficients.items()
        )
        scored = df.withColumn(name, sum(terms, F.lit(self.intercept)))
        for category in self.categories:
            lookup = self.levels.filter(F.col("dimension") == category).select(
                "label", "weight"
            )
            joined = skew_safe_join(
                scored, lookup.toDF(category, "_weight"), [category], guide=df
            )
            scored = joined.withColumn(
                name, F.col(name) + F.zeroifnull("_weight")
            ).drop("_weight")
        return scored

    def with_probability(self, df: DataFrame, name: str = "probability") -> DataFrame:
        """Add the positive-class probability predicted by a logistic model."""
        return self.with_margin(df, name).withColumn(
            name, 1 / (1 + F.exp(-F.col(name)))
        )

    def table(self) -> DataFrame:
        """Return all weights as a DataFrame.

        Numeric features have a null ``dimension``; the intercept also has a null ``feature``.
        """
        numeric = {
            "feature": pa.array([None, *self.features], pa.string()),
            "weight": self.weights,
        }
        return union_by_name(
            [self.levels, self.levels.sparkSession.createDataFrame(pa.table(numeric))]
        )


def save_model(spark: SparkSession, model: LinearModel | None, path: str) -> None:
    """Write model weights as Parquet to a new path, or an empty table if ``model`` is ``None``."""
    (model.table() if model else _empty_weights(spark)).write.parquet(str(path))


def load_model(spark: SparkSession, path: str) -> LinearModel | None:
    """Load a saved model, mapping each numeric feature to the column of the same name."""
    weights_df = spark.read.schema(_WEIGHTS_SCHEMA).parquet(str(path))
    is_numeric = F.isnull("dimension")
    numeric_entry = F.when(is_numeric, F.struct("feature", "weight")).alias("number")
    summary_rows = weights_df.select("dimension", numeric_entry).distinct().collect()
    numeric_weights = dict(row.number for row in summary_rows if row.number)
    if not numeric_weights:
        return None
    feature_names = sorted(filter(None, numeric_weights))
    return LinearModel(
        features={name: F.col(name) for name in feature_names},
        weights=np.array([numeric_weights[name] for name in (None, *feature_names)]),
        categories=sorted(row.dimension for row in summary_rows if not row.number),
        levels=weights_df.filter(~is_numeric),
    )


def fit_logistic(
    train_df: DataFrame,
    label_col: str,
    features: Mapping[str, Column],
    levels: DataFrame | None = None,
    max_passes: int = 500,
    max_dense_levels: int = MAX_DENSE_LEVELS,
) -> LinearModel | None:
    """Fit class-balanced logistic regression on a 0/1 label; return ``None`` if a class is missing.

    Minimises the total log loss, with each row weighted by ``n / (2 * class count)``, plus an L2
    penalty of half the squared coefficients of the unscaled features. The intercept is not
    penalised. ``levels`` come from :func:`tallyforge.operators.features.dummy_levels`, and each
    gets a weight.

    Newton's method usually converges in under ten passes. Spark ML's solvers handle extreme
    outliers, such as bot activity, poorly: L-BFGS takes hundreds of passes or stalls, and IRLS has
    no step halving and can diverge. ``train_df`` is read twice, so materialize it if it is
    expensive to compute.
    """
    is_positive = F.col(label_col) == 1
    n, n_positive = train_df.agg(F.count("*"), F.count_if(is_positive)).first()
    if n_positive in (0, n):
        return None

    def log_loss(margin: Column, sign: Column) -> tuple[Column, Column, Column]:
        weight = n / 2 / F.when(sign > 0, n_positive).otherwise(n - n_positive)
        loss = F.greatest(-sign * margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
        error_prob = 1 / (1 + F.exp(sign * margin))
        return (
            weight * loss,
            -weight * sign * error_prob,
            weight / (2 + 2 * F.cosh(margin)),
        )

    levels = levels or _empty_weights(train_df.sparkSession).drop("weight")
    sign = F.when(is_positive, 1.0).otherwise(-1.0)
    design = DesignMatrix(
        train_df, sign, [F.lit(1.0), *features.values()], levels, max_dense_levels
    )
    return _fit_linear_model(design, features, levels, log_loss, 1.0, max_passes)


def fit_least_squares(
    train_df: DataFrame,
    label_col: str,
    features: Mapping[str, Column],
    levels: DataFrame | None = None,
    max_passes: int = 500,
) -> LinearModel:
    """Fit least-squares regression, with a tiny ridge penalty to handle collinear features."""

    def squared_loss(margin: Column, target: Column) -> tuple[Column, Column, Column]:
        error = margin - target
        return error * error / 2, error, F.lit(1.0)

    levels = levels or _empty_weights(train_df.sparkSession).drop("weight")
    design = DesignMatrix(
        train_df, F.col(label_col), [F.lit(1.0), *features.values()], levels
    )
    return _fit_linear_model(
        design, features, levels, squared_loss, 1e-9 * train_df.count(), max_passes
    )


def odds_ratios(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return the ``odds_ratio`` and descending rank (``position``) of each logistic ``feature``."""
    weights = (model.table() if model else _empty_weights(spark)).dropna(
        subset="feature"
    )
    ratios = materialize(weights.select("feature", F.exp("weight").alias("odds_ratio")))
    ranked = running_totals(
        ratios, [-F.col("odds_ratio"), "feature"], {"position": F.lit(1)}
    )
    return ranked.withColumn("position", F.col("position").cast("int"))


def evaluate_scores(
    df: DataFrame, label_col: str, score_col: str, prediction: Column
) -> DataFrame:
    """Evaluate a score and its boolean prediction against a 0/1 label.

    Returns one row with ``n_rows``, ``base_rate``, the confusion matrix counts, ``accuracy`` and
    the exact ``auc``: the probability that a positive scores higher than a negative, with ties
    counting as half. AUC is computed from a cumulative count of negatives over the distinct scores,
    which avoids both pairwise comparison and binning error. Rows with a null score are excluded.
    """
    is_positive = F.col(label_col) == 1
    counts = {
        "positives": F.count_if(is_positive),
        "negatives": F.count_if(~is_positive),
        "hits": F.count_if(prediction & is_positive),
        "false_alarms": F.count_if(prediction & ~is_positive),
    }
    positives = total("positives")
    negatives = total("negatives")
    true_pos = total("hits")
    true_neg = negatives - total("false_alarms")
    u_statistic = F.sum(
        F.col("positives") * (F.col("negatives_through") - F.col("negatives") / 2)
    )
    return cumulative_counts(df, score_col, counts).agg(
        (positives + negatives).alias("n_rows"),
        safe_divide(positives, positives + negatives).alias("base_rate"),
        true_pos.alias("true_pos"),
        (negatives - true_neg).alias("false_pos"),
        true_neg.alias("true_neg"),
        (positives - true_pos).alias("false_neg"),
        safe_divide(true_pos + true_neg, positives + negatives).alias("accuracy"),
        safe_divide(u_statistic, positives.cast("double") * negatives).alias("auc"),
    )


def _fit_linear_model(
    design: DesignMatrix,
    features: Mapping[str, Column],
    levels: DataFrame,
    loss_fn: RowLoss,
    ridge: float,
    max_passes: int,
) -> LinearModel:
    weights = design.minimise(loss_fn, ridge, max_passes)
    joined = levels.join(design.level_weights(weights), ["dimension", "label"], "left")
    numeric = weights.dense[: 1 + len(features)]
    categorical = materialize(joined.fillna(0, "weight"))
    return LinearModel(features, numeric, design.categories, categorical)


def _empty_weights(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], _WEIGHTS_SCHEMA).limit(0)
