"""Exact hard negative mining for contrastive training, using per-slot top-k selection.

Each positive of an anchor defines a score window below its own score, and these windows overlap.
Their upper bounds split the score range into disjoint slots, so each candidate belongs to exactly
one slot. Tasks keep the top k candidates per slot. A window's negatives are then the top k across
its own slot and all lower-scoring slots, filtered by the window's lower bound.

Anchors and rows are both hash-partitioned into blocks, and each task scores one tile (a pair of
blocks). Nothing is broadcast or collected, and frequent labels or vectors do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.llm.arrays import (
    flatten_list_array,
    ranges,
    offsets_to_row_indices,
    run_start_mask,
)
from tallyforge.llm.frames import materialize
from tallyforge.operators.joins import union_by_name
from tallyforge.sources.workspace import scratch_folder

BLOCK_COMPONENTS = 1 << 21

_MAX_SCORES_PER_BATCH = 1 << 20
_ANCHORS_PER_BLOCK = 1 << 15
_CANDIDATE_SCHEMA = "anchor long, slot long, score long, id long"


class MiningConfig(NamedTuple):
    """Settings for hard negative mining.

    positives: number of top-scoring rows with the same label to select per anchor.
    negatives: number of top-scoring rows with a different label to select per positive.
    lowest_percent, highest_percent: bounds on a negative's score, as a percentage of the
        positive's. Rows above the window are likely false negatives; rows below it are too easy.
    scale: each component x is quantized to ``floor(scale * x)`` so that all scores are integers.
    """

    positives: int = 5
    negatives: int = 3
    lowest_percent: int = 50
    highest_percent: int = 95
    scale: int = 256


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    id_col: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Mine training triplets for the rows matching ``is_anchor`` by exhaustive search.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score``
    and ``negative_score``. Scores are inner products with the anchor, ranked in descending order
    with ties broken by the smaller id. A positive with an empty window (including any with a score
    below zero) produces no rows. ``block_components`` limits task memory without affecting results.

    A row is excluded if its integer id, label, vector or any component is null, or if a component
    is non-finite or large enough for scores to overflow 64 bits. Short or empty vectors are
    zero-padded. Duplicate rows are treated as distinct, so they are positives of each other. Other
    columns are ignored, and empty input returns no rows.
    """
    if min(config.positives, config.negatives, config.scale) < 1:
        raise ValueError(
            f"{config} needs a positive, a negative and a scale of 1 or more"
        )
    if not 0 <= config.lowest_percent < config.highest_percent <= 100:
        raise ValueError(f"{config} needs a window that rises within 0 to 100 percent")
    with scratch_folder(embeddings.sparkSession) as scratch:
        selected = embeddings.select(
            F.col(id_col).cast("long"), vector, label, is_anchor
        )
        valid_rows = _usable(
            selected.toDF("id", "vector", "label", "is_anchor"), config.scale
        )
        rows = materialize(
            valid_rows.withColumn("row", F.monotonically_increasing_id()),
            "rows",
            scratch,
        )
        anchors, search = rows.filter("is_anchor"), _build_tiled_search(
            rows, block_components
        )

        positive_candidates = search(
            anchors,
            lambda tile: _find_positive_candidates(_Tile(tile, config.scale), config),
        )
        windows = _build_score_windows(
            _top_k_per_slot(positive_candidates, config.positives), config
        )
        anchors = materialize(anchors.join(windows, "row"), "anchors", scratch)

        negative_candidates = search(
            anchors,
            lambda tile: _find_negative_candidates(_Tile(tile, config.scale), config),
        )
        top_negatives = _top_k_per_slot(negative_candidates, config.negatives)
        return materialize(
            _merge_window_candidates(
                anchors.join(top_negatives, "row"), config.negatives
            ),
            "hard-negatives",
        )


def _usable(rows: DataFrame, scale: int) -> DataFrame:
    """Filter out rows with nulls, non-finite components or vectors that could overflow a score.

    Spark orders NaN above infinity, so a single upper bound excludes NaN, infinity and overflow.
    """
    abs_extremes = (
        F.abs(extreme_fn("vector").cast("double"))
        for extreme_fn in (F.array_min, F.array_max)
    )
    max_magnitude = scale * F.greatest(*abs_extremes, F.lit(0.0)) + 1
    has_no_nulls = F.array_size(F.array_compact("vector")) == F.array_size("vector")
    fits_int64 = max_magnitude * max_magnitude * F.array_size("vector") < 2.0**62
    return rows.filter(
        F.isnotnull("id") & F.isnotnull("label") & has_no_nulls & fits_int64
    )


def _build_tiled_search(
    rows: DataFrame, block_components: int
) -> Callable[[DataFrame, Callable[[pa.Table], Iterator[np.ndarray]]], DataFrame]:
    """Build a function that compares anchors with all ``rows`` and returns per-tile candidates."""
    stats = rows.agg(
        F.count("*"), F.count_if("is_anchor"), F.max(F.array_size("vector"))
    )
    n_rows, n_anchors, max_dim = stats.first()
    rows_per_block = max(block_components // (max_dim or 1), 1)
    n_anchor_blocks = n_anchors // min(rows_per_block, _ANCHORS_PER_BLOCK) + 1
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_row_blocks = max(
        n_rows // rows_per_block + 1, math.ceil(parallelism / n_anchor_blocks)
    )

    def hash_to_block(n_blocks: int) -> Column:
        return F.pmod(F.xxhash64("row"), n_blocks)

    def explode_blocks(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1)))

    def search(
        anchors: DataFrame, find_candidates: Callable[[pa.Table], Iterator[np.ndarray]]
    ) -> DataFrame:
        def process_tile(tile: pa.Table) -> pa.Table:
            candidates = np.hstack([np.zeros((4, 0), np.int64), *find_candidates(tile)])
            return pa.table(list(candidates), ["anchor", "slot", "score", "id"])

        queries = anchors.withColumns(
            {
                "down": hash_to_block(n_anchor_blocks),
                "across": explode_blocks(n_row_blocks),
            }
        )
        corpus = rows.withColumns(
            {
                "is_anchor": F.lit(False),
                "down": explode_blocks(n_anchor_blocks),
                "across": hash_to_block(n_row_blocks),
            }
        )
        tiles = union_by_name([queries, corpus]).groupBy("down", "across")
        return tiles.applyInArrow(process_tile, _CANDIDATE_SCHEMA)

    return search


def _top_k_per_slot(candidates: DataFrame, k: int) -> DataFrame:
    """Return each anchor's ``row`` with its top k per slot in ``best``, by descending score.

    Spark also applies the limit before the shuffle, so a task's tiles are combined map-side.
    """
    rank_window = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    top_k = candidates.withColumn("place", F.row_number().over(rank_window)).filter(
        f"place <= {k}"
    )
    entry = F.struct((-F.col("score")).alias("order"), "id", "score", "slot")
    by_anchor = top_k.groupBy(F.col("anchor").alias("row"))
    return by_anchor.agg(F.sort_array(F.collect_list(entry)).alias("best"))


def _build_score_windows(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Build each anchor's score ``windows`` in descending order, with inclusive integer bounds."""

    def build_window(positive: Column) -> Column:
        one_percent = positive["score"].cast("decimal(21,2)") / 100
        return F.struct(
            positive["id"].alias("id"),
            positive["score"].alias("score"),
            F.ceil(one_percent * config.lowest_percent).cast("long").alias("lower"),
            F.floor(one_percent * config.highest_percent).cast("long").alias("upper"),
        )

    windows = F.filter(
        F.transform("best", build_window),
        lambda window: window["lower"] <= window["upper"],
    )
    return positives.select("row", windows.alias("windows")).filter("size(windows) > 0")


def _merge_window_candidates(anchors: DataFrame, k: int) -> DataFrame:
    """Select each window's top k negatives from its own slot and all lower-scoring slots.

    ``best`` is already sorted, with lower-scoring slots following the window's own.
    """
    suffix = F.filter("best", lambda negative: negative["slot"] >= F.col("slot"))
    in_window = F.filter(
        F.slice(suffix, 1, k),
        lambda negative: negative["score"] >= F.col("positive.lower"),
    )
    return (
        anchors.select("id", "best", F.posexplode("windows").alias("slot", "positive"))
        .select("id", "positive", F.posexplode(in_window).alias("place", "negative"))
        .select(
            F.col("id").alias("anchor_id"),
            F.col("positive.id").alias("positive_id"),
            (F.col("place") + 1).alias("rank"),
            F.col("negative.id").alias("negative_id"),
            F.col("positive.score").alias("positive_score"),
            F.col("negative.score").alias("negative_score"),
        )
    )


class _Tile:
    """A block of anchors paired with a block of rows to score them against."""

    def __init__(self, table: pa.Table, scale: int):
        is_anchor = table["is_anchor"].to_numpy()

        def split_by_anchor(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return values[is_anchor], values[~is_anchor]

        components, offsets = flatten_list_array(table["vector"])
        vectors = np.zeros((len(table), np.diff(offsets).max()))
        indices = offsets_to_row_indices(offsets), ranges(0, np.diff(offsets))
        vectors[indices] = np.floor(components.astype(np.float64) * scale)
        # Matrix multiplication is much faster in float64 than int64, and exact below this bound.
        if np.einsum("ij,ij->i", vectors, vectors).max() >= 2.0**52:
            vectors = vectors.astype(np.int64)
        labels = pc.index_in(table["label"], table["label"].unique()).to_numpy()

        self.anchors = table.filter(table["is_anchor"])
        self._anchor_vectors, self._vectors = split_by_anchor(vectors)
        self._anchor_labels, self._labels = split_by_anchor(labels)
        self.anchor_rows, self.rows = split_by_anchor(table["row"].to_numpy())
        self._ids = split_by_anchor(table["id"].to_numpy())[1]

    def strips(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of anchor indices, their scores against all rows, and a same-label mask."""
        if not len(self.rows):
            return
        batch_size = max(_MAX_SCORES_PER_BATCH // len(self.rows), 1)
        for start in range(0, len(self.anchors), batch_size):
            anchor_idx = np.arange(start, min(start + batch_size, len(self.anchors)))
            scores = (self._anchor_vectors[anchor_idx] @ self._vectors.T).astype(
                np.int64
            )
            yield anchor_idx, scores, self._anchor_labels[
                anchor_idx, None
            ] == self._labels

    def combine(
        self,
        anchor_idx: np.ndarray,
        slots: np.ndarray,
        scores: np.ndarray,
        row_idx: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return the top k per anchor and slot as stacked anchor, slot, score and id arrays."""
        candidates = np.stack(
            [self.anchor_rows[anchor_idx], slots, scores, self._ids[row_idx]]
        )
        candidates = candidates[:, np.lexsort((candidates[3], -scores, anchor_idx))]
        positions = np.arange(candidates.shape[1])
        group_starts = np.maximum.accumulate(
            positions * (run_start_mask(candidates[0]) | run_start_mask(candidates[1]))
        )
        return candidates[:, positions - group_starts < k]


def _find_positive_candidates(
    tile: _Tile, config: MiningConfig
) -> Iterator[np.ndarray]:
    k = min(config.positives, len(tile.rows))
    for anchor_idx, scores, same_label in tile.strips():
        eligible = same_label & (tile.anchor_rows[anchor_idx, None] != tile.rows)
        scores[~eligible] = np.iinfo(np.int64).min
        kth_best = np.partition(scores, -k, axis=1)[:, [-k]]
        batch_idx, row_idx = np.nonzero(eligible & (scores >= kth_best))
        yield tile.combine(
            anchor_idx[batch_idx],
            np.zeros_like(batch_idx),
            scores[batch_idx, row_idx],
            row_idx,
            k,
        )


def _find_negative_candidates(
    tile: _Tile, config: MiningConfig
) -> Iterator[np.ndarray]:
    windows = tile.anchors["windows"].combine_chunks()
    window_counts = windows.value_lengths().to_numpy()
    flat_windows = windows.flatten()
    min_scores = flat_windows.field("lower").to_numpy()[np.cumsum(window_counts) - 1]
    upper_bounds = np.full(
        (len(window_counts), config.positives), np.iinfo(np.int64).min
    )
    upper_bounds[np.arange(config.positives) < window_counts[:, None]] = (
        flat_windows.field("upper").to_numpy()
    )
    for anchor_idx, scores, same_label in tile.strips():
        in_range = (scores >= min_scores[anchor_idx, None]) & (
            scores <= upper_bounds[anchor_idx, :1]
        )
        batch_idx, row_idx = np.nonzero(in_range & ~same_label)
        candidate_scores = scores[batch_idx, row_idx]
        slots = (
            sum(
                upper[batch_idx] >= candidate_scores
                for upper in upper_bounds[anchor_idx].T
            )
            - 1
        )
        yield tile.combine(
            anchor_idx[batch_idx], slots, candidate_scores, row_idx, config.negatives
        )
