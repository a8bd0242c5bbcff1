"""Toxicity scoring with a convolutional network, and flagging with per-language thresholds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import total
from tallyforge.functions.series import cumulative_window
from tallyforge.llm.arrays import GOLDEN_RATIO_64, flatten_list_array, to_list_array
from tallyforge.llm.convolution import Network, HashedTexts, TrainingConfig, fit_network
from tallyforge.llm.frames import carried, restore_columns, row_key, materialize, share
from tallyforge.llm.texts import (
    Columns,
    build_byte_class_table,
    map_texts,
    split_words,
    text_or_empty,
)
from tallyforge.operators.joins import broadcast_if_small, lookup_join
from tallyforge.sources.workspace import scratch_folder

DEFAULT_THRESHOLD = 0.7

# Words with a common prefix this long share one of their two buckets, grouping inflected forms.
_STEM_BYTES = 6

# Convolution activations use about 20 times as much memory as the input block.
_BLOCK_BYTES = 1 << 18

_THRESHOLD_STEPS = 100
_WORD_BYTES = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"


def hash_words(texts: pa.Array, buckets: int) -> HashedTexts:
    """Hash each lowercased alphanumeric word to two buckets: one for the word, one for its stem."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
    )
    words = split_words(normalized, _WORD_BYTES)
    stems = words._replace(lengths=np.minimum(words.lengths, _STEM_BYTES))
    hashes = np.column_stack(
        [words.hashes(), stems.hashes() * GOLDEN_RATIO_64]
    ) >> np.uint64(32)
    return HashedTexts(
        (hashes * np.uint64(buckets) >> np.uint64(32)).astype(np.int32), words.bounds
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    id_col: str = "doc_id",
    text: str = "text",
    max_training_rows: int = 20_000,
    max_training_bytes: int = 48 << 20,
    config: TrainingConfig = TrainingConfig(),
) -> Network:
    """Train the network on labelled documents, sampled by ID hash up to the row and byte limits.

    Only the sample is broadcast or collected, and no other text is shuffled. Labels other than 0
    and 1 and rows with a null ID are ignored, conflicting labels for an ID are averaged, and rows
    are deduplicated. Null texts are treated as empty. Texts are never truncated; those larger than
    ``max_training_bytes`` are excluded. Other columns are ignored. With no training examples, the
    model scores every text 0.5.
    """

    def extract_features(texts: pa.Array) -> Columns:
        buckets, offsets = hash_words(texts, config.buckets)
        return {"buckets": to_list_array(buckets.ravel(), 2 * offsets)}

    keyed = docs.select(
        row_key(id_col, text).alias("key"), text_or_empty(text).alias("text")
    )
    sizes = keyed.select(
        "key", "key.id", F.octet_length("text").alias("size")
    ).distinct()
    eligible = sizes.filter(F.col("size") <= max_training_bytes)
    labelled = eligible.join(_aggregate_valid_labels(labels, label, id_col), "id")
    with scratch_folder(docs.sparkSession) as scratch:
        sample = _sample_by_hash(
            materialize(labelled, "labelled", scratch),
            max_training_rows,
            max_training_bytes,
        )
        features = map_texts("text", extract_features, "buckets array<int>")["buckets"]
        examples = (
            keyed.join(F.broadcast(sample), "key")
            .select("place", "label", "text")
            .distinct()
            .select("place", "label", features.alias("buckets"))
            .toArrow()
            .sort_by("place")
        )
    buckets, offsets = flatten_list_array(examples["buckets"])
    texts = HashedTexts(buckets.reshape(-1, 2), offsets // 2)
    return fit_network(texts, examples["label"].to_numpy(), config)


def score_toxicity(docs: DataFrame, model: Network, text: str = "text") -> DataFrame:
    """Add a ``score`` column from 0 to 1, where higher means more likely to be toxic.

    The score depends only on the text, which is never truncated. Null and empty texts get the same
    score. All rows are preserved, including duplicates, an existing ``score`` column is
    overwritten, and empty input produces empty output. No shuffle is required.
    """
    get_model = share(docs.sparkSession, model)
    buckets = len(model.embeddings)

    def score_block(texts: pa.Array) -> Columns:
        return {"score": get_model().probabilities(hash_words(texts, buckets))}

    return docs.withColumn(
        "score", map_texts(text, score_block, "score double", _BLOCK_BYTES)["score"]
    )


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    id_col: str = "doc_id",
    lang: str = "lang",
    min_examples: int = 10,
    default: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Find the ``threshold`` per ``lang`` that maximizes ``f1`` over all labelled rows.

    The model is less confident in underrepresented languages, where a global threshold would have
    lower recall. Thresholds are searched in steps of 0.01. Ties go to the threshold closest to
    ``default``, then to the higher one.

    Languages with fewer than ``min_examples`` of either class are omitted, so empty input produces
    no rows. Null is treated as its own language. Labels are handled as in training, rows with a
    null ``score`` and all other columns are ignored, and rows are deduplicated.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS)
    binned = (
        scored.select(id_col, lang, score_bin)
        .toDF("id", "lang", "step")
        .dropna(subset="step")
    )
    histogram = (
        binned.distinct()
        .join(_aggregate_valid_labels(labels, label, id_col), "id")
        .groupBy("lang", "step")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    )
    is_flagged = F.col("step") >= F.col("cut")
    f1 = F.try_divide(
        2 * total("toxic", is_flagged), total("n", is_flagged) + total("toxic")
    )
    candidates = (
        histogram.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            f1.alias("f1"),
            F.least(total("toxic"), total("n") - total("toxic")).alias("fewer"),
        )
        .filter(F.col("fewer") >= min_examples)
    )
    ranking_key = F.struct("f1", -F.abs(F.col("threshold") - default), "threshold")
    best = candidates.groupBy("lang").agg(F.max(ranking_key).alias("best"))
    return best.select("lang", "best.threshold", "best.f1")


def flag_toxic(
    scored: DataFrame,
    thresholds: DataFrame,
    lang: str = "lang",
    default: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add the per-language ``threshold`` and a ``flagged`` column (``score >= threshold``).

    Languages missing from ``thresholds`` use ``default``, and null scores are not flagged. All rows
    are preserved, including duplicates, and existing output columns are overwritten.
    """
    rows = scored.select(*carried(scored), F.col(lang).alias("lang"), "score")
    threshold = F.coalesce("threshold", F.lit(default))
    new_columns = {
        "threshold": threshold,
        "flagged": (F.col("score") >= threshold).eqNullSafe(True),
    }
    threshold_lookup = broadcast_if_small(thresholds.select("lang", "threshold"))
    return lookup_join(rows, threshold_lookup, ["lang"]).select(
        *restore_columns(scored, new_columns)
    )


def _aggregate_valid_labels(labels: DataFrame, label: str, id_col: str) -> DataFrame:
    rows = labels.select(
        F.col(id_col).alias("id"), F.col(label).cast("double").alias("label")
    )
    return (
        rows.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )


def _sample_by_hash(labelled: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample rows in ID hash order up to both limits, adding the row number as ``place``."""
    id_hash = F.xxhash64("id")
    sample_fraction = (2 * max_rows + 100) / max(labelled.count(), 1)
    candidates = labelled.filter(id_hash / 2.0**64 + 0.5 <= sample_fraction).orderBy(
        id_hash, "key"
    )
    window = cumulative_window(Window.orderBy(id_hash, "key"))
    running_totals = {
        "place": F.count("*").over(window),
        "used": F.sum("size").over(window),
    }
    return (
        candidates.limit(max_rows)
        .withColumns(running_totals)
        .filter(F.col("used") <= max_bytes)
    )
