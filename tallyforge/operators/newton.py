"""Newton's method for linear models with categorical features of any cardinality.

Numeric features and the levels of low-cardinality (*narrow*) categories make up the *dense*
weights. Spark aggregates their Hessian into one small matrix, and only that is collected to the
driver. The weights of a high-cardinality (*wide*) category stay in a DataFrame that is joined to
the training rows. Each row has only one level per category, so the category's Hessian block is
diagonal and Spark eliminates it level by level (a Schur complement). With one wide category this
gives the exact Newton step; multiple wide categories are updated in round-robin order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, combinations_with_replacement, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import total
from tallyforge.functions.columns import array_literal
from tallyforge.operators.joins import skew_safe_join, union_by_name
from tallyforge.sources.workspace import materialize

# Maximum number of levels in the dense weights, across all narrow categories.
MAX_DENSE_LEVELS = 256

# A fit has converged once a step's predicted improvement is below this fraction of the initial loss.
_CONVERGENCE_TOLERANCE = 1e-12

# The aggregated matrix extends the dense Hessian by two rows and columns: the gradient and the loss.
_SLOPE, _LOSS = -1, -2

# Maps a row's margin and target to its loss and the loss's first and second derivatives.
RowLoss = Callable[[Column, Column], tuple[Column, Column, Column]]


@dataclass(frozen=True)
class Weights:
    """The dense weights, plus a DataFrame of ``label`` and ``weight`` for each wide category."""

    dense: np.ndarray
    wide: Mapping[str, DataFrame]


@dataclass(frozen=True)
class _NewtonStep:
    """The result of one Newton iteration.

    ``loss`` is the loss at the current weights, ``promise`` is the predicted improvement (the
    squared Newton decrement), and ``taken`` returns the updated weights for a given step size.
    """

    loss: float
    promise: float
    taken: Callable[[float], Weights]


class DesignMatrix:
    """Encoded training data, reused on every pass. ``levels`` are the categories' dummy levels.

    The first of ``numeric_cols`` must be the constant 1 (the intercept, which is not penalised).
    """

    def __init__(
        self,
        rows: DataFrame,
        target: Column,
        numeric_cols: Sequence[Column],
        levels: DataFrame,
        max_dense_levels: int = MAX_DENSE_LEVELS,
    ):
        level_counts = sorted(
            (n, name) for name, n in levels.groupBy("dimension").count().collect()
        )
        n_narrow = sum(
            acc <= max_dense_levels for acc in accumulate(n for n, _ in level_counts)
        )
        self.categories = [name for _, name in level_counts]
        self._narrow, self._wide = (
            sorted(self.categories[:n_narrow]),
            self.categories[n_narrow:],
        )
        narrow_df = levels.filter(F.col("dimension").isin(self._narrow)).select(
            "dimension", "label"
        )
        self._dense_levels = sorted(map(tuple, narrow_df.collect()))
        self._width, self._size = len(numeric_cols), len(numeric_cols) + len(
            self._dense_levels
        )

        def encode(name: str) -> Column:
            labels = [
                label for dimension, label in self._dense_levels if dimension == name
            ]
            offset = self._width + self._dense_levels.index((name, labels[0]))
            position = F.nullif(F.array_position(F.lit(labels), F.col(name)), F.lit(0))
            return (offset + position - 1).alias(name)

        features = (
            column.cast("double").alias(f"_x{n}")
            for n, column in enumerate(numeric_cols)
        )
        rows = rows.select(
            target.alias("_y"), *features, *map(encode, self._narrow), *self._wide
        )
        for name in self._wide:
            lookup = levels.filter(F.col("dimension") == name).select("label", "label")
            joined = skew_safe_join(rows, lookup.toDF(name, "_level"), [name])
            rows = joined.withColumn(name, F.col("_level")).drop("_level")
        self._rows = materialize(rows)

    def minimise(self, loss_fn: RowLoss, ridge: float, max_passes: int) -> Weights:
        """Return the weights that minimise the total loss plus ``ridge / 2 * sum(weights ** 2)``.

        The step size is halved whenever the loss increases. Raises ``ArithmeticError`` if the fit
        does not converge within ``max_passes``.
        """
        schedule = cycle(self._wide or [None])
        weights = Weights(np.zeros(self._size), {})
        active = next(schedule)
        accepted = None
        tolerance = None
        step_size = 1.0
        n_converged = 0
        for _ in range(max_passes):
            step = self._step(weights, active, loss_fn, ridge)
            tolerance = (
                _CONVERGENCE_TOLERANCE * step.loss if tolerance is None else tolerance
            )
            if accepted and step.loss > accepted.loss + tolerance:
                step_size /= 2
            else:
                active = next(schedule)
                accepted = step
                step_size = 1.0
                n_converged = n_converged + 1 if step.promise <= tolerance else 0
            weights = accepted.taken(step_size)
            if n_converged >= max(len(self._wide), 1):
                return weights
        raise ArithmeticError(f"the fit has not converged after {max_passes} passes")

    def level_weights(self, weights: Weights) -> DataFrame:
        """Return the ``weight`` per ``dimension`` and ``label``, omitting levels that have none."""
        dense = {
            "dimension": pa.array(
                [name for name, _ in self._dense_levels], pa.string()
            ),
            "label": pa.array([label for _, label in self._dense_levels], pa.string()),
            "weight": weights.dense[self._width :],
        }
        wide_dfs = (
            df.withColumn("dimension", F.lit(name)) for name, df in weights.wide.items()
        )
        return union_by_name(
            [self._rows.sparkSession.createDataFrame(pa.table(dense)), *wide_dfs]
        )

    def _step(
        self, weights: Weights, active: str | None, loss_fn: RowLoss, ridge: float
    ) -> _NewtonStep:
        """Compute the step for the dense weights and the ``active`` wide category in one pass."""
        sums = self._sums(weights, active, loss_fn)
        penalty = _upper_triangle_entries(
            [(_LOSS, _LOSS, f"{ridge!r}D * weight * weight / 2")]
        )
        entries = [df.select(penalty) for df in weights.wide.values()]
        if active:
            sums = materialize(sums)
            level_terms = materialize(self._links(sums, ridge))
            entries.append(_schur_complement_terms(level_terms))
        entries.append(sums.select(_upper_triangle_entries(self._dense_entries())))
        summed = (
            union_by_name(entries)
            .dropna(subset=["i", "j"])
            .groupBy("i", "j")
            .sum("value")
            .toArrow()
        )
        i, j, values = (column.to_numpy() for column in summed.columns)
        matrix = np.zeros((self._size + 2, self._size + 2))
        matrix[i, j] = matrix[j, i] = values

        ridge_diag = ridge * (np.arange(self._size) > 0)
        gradient = matrix[_SLOPE, :-2] + ridge_diag * weights.dense
        dense_step = _solve_scaled(matrix[:-2, :-2] + np.diag(ridge_diag), gradient)

        def apply_step(step_size: float) -> Weights:
            updated = (
                {active: _update_level_weights(level_terms, dense_step, step_size)}
                if active
                else {}
            )
            return Weights(
                weights.dense - step_size * dense_step, {**weights.wide, **updated}
            )

        loss = matrix[_LOSS, _LOSS] + ridge_diag @ np.square(weights.dense) / 2
        return _NewtonStep(
            loss, gradient @ dense_step - matrix[_SLOPE, _SLOPE], apply_step
        )

    def _sums(
        self, weights: Weights, active: str | None, loss_fn: RowLoss
    ) -> DataFrame:
        """Sum the loss and its derivatives, grouped by the narrow and ``active`` categories."""
        df, indices = self._rows, range(self._width)
        for name, lookup in weights.wide.items():
            df = skew_safe_join(
                df, lookup.toDF(name, f"_weight_{name}"), [name], guide=self._rows
            )
        wide_terms = {name: f"coalesce(`_weight_{name}`, 0)" for name in weights.wide}
        terms = [f"_x{n} * _dense[{n}]" for n in indices] + list(wide_terms.values())
        terms += [f"coalesce(get(_dense, int(`{name}`)), 0)" for name in self._narrow]
        # Pass the weights as data instead of inlining them, so every pass reuses the compiled stage.
        df = df.withColumn(
            "_dense", F.explode(array_literal([weights.dense.tolist()], 2))
        )
        df = df.withColumn("_margin", F.expr(" + ".join(terms)))
        loss_cols = zip(
            ("_loss", "_slope", "_bend"), loss_fn(F.col("_margin"), F.col("_y"))
        )

        sums = [
            "sum(_loss) AS _loss",
            *(f"sum(_slope * _x{n}) AS _slope{n}" for n in indices),
        ]
        pairs = combinations_with_replacement(indices, 2)
        sums += [f"sum(_bend * _x{a} * _x{b}) AS _bend{a}_{b}" for a, b in pairs]
        level_keys = (
            [f"`{active}` AS label", f"{wide_terms.get(active, '0D')} AS weight"]
            if active
            else []
        )
        grouped = df.withColumns(dict(loss_cols)).groupBy(
            *self._narrow, *map(F.expr, level_keys)
        )
        return grouped.agg(*map(F.expr, sums))

    def _features(self) -> list[tuple[str, int]]:
        """Return each dense feature's weight index (as SQL) and the index of its value column."""
        numeric_features = [(str(index), index) for index in range(self._width)]
        return numeric_features + [(f"`{name}`", 0) for name in self._narrow]

    def _dense_entries(self) -> list[tuple]:
        features = self._features()
        gradient = ((_SLOPE, index, f"_slope{n}") for index, n in features)
        pairs = combinations_with_replacement(features, 2)
        hessian = ((i, j, f"_bend{min(a, b)}_{max(a, b)}") for (i, a), (j, b) in pairs)
        return [(_LOSS, _LOSS, "_loss"), *gradient, *hessian]

    def _links(self, sums: DataFrame, ridge: float) -> DataFrame:
        """Return each level's Hessian diagonal (``own``) and gradient and cross terms (``links``)."""
        cross_terms = ((index, index, f"_bend0_{n}") for index, n in self._features())
        entries = _upper_triangle_entries([(_SLOPE, _SLOPE, "_slope0"), *cross_terms])
        ridge_gradient = F.when(
            F.col("i") == _SLOPE, ridge * F.col("weight")
        ).otherwise(0)
        return (
            sums.select("label", "weight", entries)
            .dropna(subset=["label", "i"])
            .groupBy("label", "weight", "i")
            .agg((F.sum("value") + ridge_gradient).alias("value"))
            .groupBy("label", "weight")
            .agg(
                (total("value", F.col("i") == 0) + ridge).alias("own"),
                F.collect_list(F.struct("i", "value")).alias("links"),
            )
        )


def _upper_triangle_entries(entries: Sequence[tuple]) -> Column:
    """Explode a symmetric matrix's upper-triangle entries into ``(i, j, value)`` rows.

    Entries are SQL expressions. A reference level has no weight, so its index is null.
    """
    structs = (
        f"struct(int({i}) AS i, int({j}) AS j, {value} AS value)"
        for i, j, value in entries
    )
    return F.expr(f"inline(array({', '.join(structs)}))")


def _schur_complement_terms(level_terms: DataFrame) -> DataFrame:
    """Return the corrections to the dense matrix that result from eliminating each level."""
    pairs = level_terms.withColumn("a", F.explode("links")).withColumn(
        "b", F.explode("links")
    )
    return pairs.filter("a.i <= b.i").select(
        _upper_triangle_entries([("a.i", "b.i", "-a.value * b.value / own")])
    )


def _update_level_weights(
    level_terms: DataFrame, dense_step: np.ndarray, step_size: float
) -> DataFrame:
    """Return the updated level weights by back-substituting ``dense_step``."""
    factors = array_literal([1.0, *(-dense_step).tolist()])

    def add_term(acc: Column, entry: Column) -> Column:
        return acc + entry["value"] * F.get(factors, entry["i"] - _SLOPE)

    step = F.aggregate("links", F.lit(0.0), add_term) / F.col("own")
    return level_terms.select(
        "label", (F.col("weight") - step_size * step).alias("weight")
    )


def _solve_scaled(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve the Newton system with diagonal scaling, as feature magnitudes may vary widely."""
    scales = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
    inverse = np.linalg.pinv(hessian / np.outer(scales, scales), hermitian=True)
    return inverse @ (gradient / scales) / scales
