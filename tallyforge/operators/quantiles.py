"""Exact quantiles by selection: bracket each one with a sketch, then select by rank within it.

Spark's ``median`` and ``percentile`` hold all distinct values of a group in one task's memory. This
module shuffles only sketches, counts and the few values inside each bracket, with no full sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.columns import ColumnOrName, as_column
from tallyforge.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    skew_safe_join,
    lookup_join,
    size_in_bytes,
)
from tallyforge.sources.workspace import materialize_with_metrics

# Maximum number of values collected per group and quantile.
BRACKET_ROWS = 100_000

# The sketch's relative rank error is at most 1 / _ACCURACY. Brackets allow for three times that.
_ACCURACY = 10_000
_MARGIN = 3 / _ACCURACY

# An oversized bracket is split into this many intervals, of which about four are kept.
_GRID_STEPS = 1000


def exact_quantiles(
    df: DataFrame,
    value: ColumnOrName,
    quantiles: Mapping[str, Fraction],
    by: Sequence[str] = (),
    bracket_rows: int = BRACKET_ROWS,
) -> DataFrame:
    """Return the value count ``n`` and each of the named ``quantiles`` per group.

    Quantiles are linearly interpolated, as in SQL's ``percentile_cont``. Null and NaN are ignored.
    Groups with no values are omitted; without ``by``, the result always has one row.

    ``df`` is read twice and must be deterministic. A group of over 100 million rows may need
    additional passes, each of which narrows its brackets by a factor of about 200.
    """
    if not all(0 <= quantile <= 1 for quantile in quantiles.values()):
        raise ValueError("shares must lie between 0 and 1")
    values = df.select(*by, as_column(value).cast("double").alias("_value")).dropna(
        subset="_value"
    )
    targets = {
        name: _QuantileBracket(i, quantiles[name]) for i, name in enumerate(quantiles)
    }

    def aggregate(input_df: DataFrame, exprs: list[Column]) -> DataFrame:
        return input_df.groupBy(*by).agg(*exprs)

    probabilities = [p for target in targets.values() for p in target.first_ends()]
    sketch = F.percentile_approx("_value", probabilities, _ACCURACY)
    brackets = aggregate(
        values, [col for target in targets.values() for col in target.first(sketch)]
    )
    while True:
        count_exprs = (F.max(target.most_rows) for target in targets.values())
        brackets, (size, *max_counts) = materialize_with_metrics(
            brackets, size_in_bytes(), *count_exprs
        )
        if by and (size or 0) > BROADCAST_LIMIT_BYTES:
            joined = skew_safe_join(values, brackets, by)
        else:
            joined = lookup_join(values, F.broadcast(brackets) if by else brackets, by)
        if all((n_rows or 0) <= bracket_rows for n_rows in max_counts):
            quantile_cols = (
                target.selected().alias(name) for name, target in targets.items()
            )
            return aggregate(joined, [F.count("*").alias("n"), *quantile_cols])
        brackets = aggregate(
            joined, [col for target in targets.values() for col in target.narrowed()]
        )


class _QuantileBracket:
    """Aggregate expressions that narrow down and select one quantile.

    A bracket consists of a lower bound, an upper bound and a maximum count of rows strictly between
    them. Rows equal to a bound are only counted, so heavily duplicated values add no cost.
    """

    def __init__(self, number: int, quantile: Fraction):
        self._number, self._share = number, quantile
        self._names = [f"_{field}{number}" for field in ("low", "high", "most_rows")]
        low, high, self.most_rows = map(F.col, self._names)
        value = F.col("_value")
        self._low, self._high = F.max(low), F.max(high)
        self._inside = F.when((value > low) & (value < high), value)
        self._under = F.count_if(value < low)
        self._through_low = F.count_if(value <= low)
        self._through_high = F.count_if(value <= high)

        # `_way` is the interpolation weight between the two 0-based ranks in `_places`.
        rank_numerator = f"(count(*) - 1) * {quantile.numerator}"
        self._way = (
            F.expr(f"{rank_numerator} % {quantile.denominator}") / quantile.denominator
        )
        lower_rank = F.expr(f"{rank_numerator} DIV {quantile.denominator}")
        self._places = lower_rank, lower_rank + (self._way > 0).cast("long")

    def first_ends(self) -> list[float]:
        """Return the lower and upper probabilities at which to query the initial sketch."""
        return [
            max(float(self._share) - _MARGIN, 0.0),
            min(float(self._share) + _MARGIN, 1.0),
        ]

    def first(self, sketch: Column) -> list[Column]:
        """Return the initial bracket, or the group's full range if the margin is under 3 rows."""
        n = F.count("*")
        return self._bracket(
            F.when(n < _ACCURACY, F.min("_value")).otherwise(sketch[2 * self._number]),
            F.when(n < _ACCURACY, F.max("_value")).otherwise(
                sketch[2 * self._number + 1]
            ),
            F.when(n < _ACCURACY, n).otherwise(n * 2 * (_MARGIN + 1 / _ACCURACY)),
        )

    def narrowed(self) -> list[Column]:
        """Return the next bracket from a sketch of this one's values, padded by one grid step."""
        probabilities = F.expr(
            f"array({', '.join(f'{n / _GRID_STEPS}D' for n in range(_GRID_STEPS + 1))})"
        )
        grid = F.percentile_approx(self._inside, probabilities, _ACCURACY)
        n_inside = F.greatest(F.count(self._inside), F.lit(1))

        def to_grid_index(rank: Column, offset: int) -> Column:
            index = F.floor(_GRID_STEPS * (rank - self._through_low + 0.5) / n_inside)
            return F.least(
                F.greatest(index + offset, F.lit(-1)), F.lit(_GRID_STEPS + 1)
            ).cast("int")

        start = to_grid_index(self._places[0], -1)
        end = to_grid_index(self._places[1], 2)
        return self._bracket(
            F.coalesce(F.get(grid, F.least(start, F.lit(_GRID_STEPS))), self._low),
            F.coalesce(F.get(grid, F.greatest(end, F.lit(0))), self._high),
            n_inside * (end - start + 1) / _GRID_STEPS,
        )

    def selected(self) -> Column:
        """Return the exact quantile, failing the job if the counts place it outside the bracket."""
        sorted_values = F.sort_array(F.collect_list(self._inside))

        def value_at(rank: Column) -> Column:
            interior_value = F.get(
                sorted_values, (rank - self._through_low).try_cast("int")
            )
            boundary_value = F.when(rank < self._through_low, self._low).otherwise(
                self._high
            )
            return F.coalesce(interior_value, boundary_value)

        lower, upper = map(value_at, self._places)
        interpolated = lower * (1 - self._way) + upper * self._way
        out_of_bounds = (self._places[0] < self._under) | (
            self._places[1] >= self._through_high
        )
        return (
            F.when(F.count("*") == 0, None)
            .when(
                out_of_bounds,
                F.raise_error("a quantile left its bracket; did the table change?"),
            )
            .when(lower == upper, lower)
            .otherwise(interpolated)
        )

    def _bracket(self, *exprs: Column) -> list[Column]:
        return [expr.alias(name) for expr, name in zip(exprs, self._names)]
