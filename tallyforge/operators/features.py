"""Feature preparation: standardization, dummy encoding and train/test splitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.numbers import has_variation
from tallyforge.functions.series import cumulative_window, whole
from tallyforge.operators.joins import broadcast_if_small
from tallyforge.operators.summaries import explode_dimensions
from tallyforge.sources.workspace import materialize

_LEVELS_PER_BLOCK = 1000

# Number of high-order hash bits that determine a key's bucket in a stratified split.
_BUCKET_BITS = 16


def standardize(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add z-scores using the population standard deviation; ``columns`` maps outputs to inputs.

    Constant columns score 0 and nulls are preserved. Statistics are computed in one eager pass.
    """

    def compute_stats(input_col: str) -> Column:
        stddev = F.when(
            has_variation(F.min(input_col), F.max(input_col)), F.stddev_pop(input_col)
        )
        return F.struct(F.avg(input_col), stddev)

    def z_score(value: Column, mean: float | None, stddev: float | None) -> Column:
        return (value - mean) / stddev if stddev else F.when(value.isNotNull(), 0.0)

    stats = dict(zip(columns, df.agg(*map(compute_stats, columns.values())).first()))
    return df.withColumns(
        {name: z_score(F.col(columns[name]), *stats[name]) for name in columns}
    )


def dummy_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the levels of categorical columns as ``dimension`` (column), ``label`` and ``feature``.

    Features are named ``<column>_<level>``. Nulls and each column's baseline (its first level by
    code point) are excluded. There is no limit on cardinality.
    """
    labels = explode_dimensions(df.select(*columns), {name: name for name in columns})
    levels = materialize(labels.select("dimension", "label").distinct())
    baselines = levels.groupBy("dimension").agg(F.min("label").alias("label"))
    encoded_levels = levels.join(
        F.broadcast(baselines), ["dimension", "label"], "left_anti"
    )
    return materialize(
        encoded_levels.withColumn("feature", F.concat_ws("_", "dimension", "label"))
    )


def one_hot_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One-hot encode in long format: one row per input row and ``feature``, with a 0/1 ``value``.

    Levels are hashed into blocks so that the join scales to any cardinality.
    """
    levels = dummy_levels(df, columns)
    n_blocks = levels.count() // _LEVELS_PER_BLOCK + 1
    level_blocks = levels.withColumn("_block", F.pmod(F.hash("feature"), n_blocks))
    replicated = df.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    row_label = F.map_from_arrays(F.lit(list(columns)), F.array(*columns))[
        F.col("dimension")
    ]
    value = row_label.eqNullSafe(F.col("label")).cast("int").alias("value")
    return replicated.join(broadcast_if_small(level_blocks), "_block").select(
        *df.columns, "feature", value
    )


def stratified_split(
    df: DataFrame,
    label: str,
    key: str,
    test_fraction: Fraction = Fraction(3, 10),
    seed: int = 42,
) -> DataFrame:
    """Add ``split``: ``test`` for ``test_fraction`` of each class (to the nearest row), else ``train``.

    Rows are ordered by a seeded hash of their unique ``key``, so the split depends only on the keys
    and, unlike ``sampleBy``, gives exact proportions. The high-order hash bits distribute each class
    evenly over a fixed number of buckets. Row numbers are computed only within a bucket, and
    cumulative bucket sizes determine the remaining test quota for each.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    bucket_cols = [label, "_bucket"]
    bucketed = df.withColumn("_bucket", F.shiftright(key_hash, 64 - _BUCKET_BITS))

    class_window = Window.partitionBy(label).orderBy("_bucket")
    class_size = F.sum("count").over(whole(class_window))
    quota = F.round(class_size * test_fraction.numerator / test_fraction.denominator)
    offset = F.sum("count").over(cumulative_window(class_window)) - F.col("count")
    bucket_quotas = (
        bucketed.groupBy(*bucket_cols)
        .count()
        .select(*bucket_cols, (quota - offset).alias("_places"))
    )

    row_number = F.row_number().over(
        Window.partitionBy(*bucket_cols).orderBy(key_hash, key)
    )
    split = F.when(row_number <= F.col("_places"), "test").otherwise("train")
    return bucketed.join(bucket_quotas, bucket_cols, "left").select(
        *df.columns, split.alias("split")
    )
