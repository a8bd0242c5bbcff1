"""Document quality classifier using gradient-boosted trees on document-level text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_list_array,
    matrix_to_list_array,
    reduce_rows,
    offsets_to_row_indices,
    run_start_mask,
)
from tallyforge.llm.boosting import BoostingConfig, Forest, fit_forest
from tallyforge.llm.frames import materialize, share
from tallyforge.llm.texts import (
    NOT_SPACE,
    build_byte_class_table,
    map_texts,
    split_words,
    utf8_bytes,
)

# Byte classes whose proportion of each text is a feature. The first matching class takes priority.
_BYTE_CLASS_PATTERNS = {
    "lower_case": rb"[a-z]",
    "upper_case": rb"[A-Z]",
    "digit": rb"[0-9]",
    "space": rb"\s",
    "punctuation": rb"[.,;:?'\"()-]",
    "exclamation": rb"!",
    "symbol": rb"[\x00-\x7F]",
    "non_ascii": rb"[\x80-\xFF]",
}
_BYTE_CLASS_LOOKUP = build_byte_class_table(*_BYTE_CLASS_PATTERNS.values())
_NOT_LINE_BREAK = build_byte_class_table(rb"[^\r\n]")
_IS_LETTER = np.frombuffer(build_byte_class_table(rb"[A-Za-z\x80-\xFF]"), bool)
_ENDS_SENTENCE = np.frombuffer(build_byte_class_table(rb"[.?!\"]"), bool)


def compute_document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute length, composition and repetition features for a batch; all 0 for empty texts."""
    return (
        _compute_byte_statistics(texts)
        | _compute_word_statistics(texts)
        | _compute_line_statistics(texts)
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_training_rows: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train the model on at most ``max_training_rows`` labelled documents, sampled by id hash.

    No more rows than that are broadcast or collected, and the corpus is not shuffled. Labels other
    than 0 and 1 and rows with a null id are ignored, conflicting labels for an id are averaged, and
    duplicate rows count once. With no training examples, the model scores every text 0.5.
    """
    labels_by_id = (
        labels.filter(F.col(label_col).cast("double").isin(0, 1))
        .select(
            F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
        )
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select(F.col(id_col).alias("id")).distinct(), "id", "left_semi")
    )
    sampled_labels = _sample_by_hash(
        materialize(labels_by_id, "labels"), max_training_rows
    )
    features = map_texts(
        "text",
        lambda texts: {"x": matrix_to_list_array(_build_feature_matrix(texts))},
        "x array<double>",
    )
    examples = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .select("id", "label", features["x"].alias("x"))
        .distinct()
        .orderBy(F.xxhash64("id"), "id", "x")
        .limit(max_training_rows)
        .toArrow()
    )
    n_features = len(compute_document_statistics(pa.array([""])))
    feature_matrix = flatten_list_array(examples["x"])[0].reshape(-1, n_features)
    return fit_forest(feature_matrix, examples["label"].to_numpy(), config)


def score_quality(
    docs: DataFrame, model: Forest, threshold: float = 0.3, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= threshold``).

    Texts are not truncated, nulls are treated as empty, and identical texts get the same score. All
    rows are preserved, and existing columns with these names are overwritten. Requires no shuffle.
    """
    get_model = share(docs.sparkSession, model)
    prediction = map_texts(
        text_col,
        lambda texts: {"p": get_model().probabilities(_build_feature_matrix(texts))},
        "p double",
    )
    score = prediction["p"]
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def _sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest ``id`` hashes, sorting only about twice as many."""
    id_hash = F.xxhash64("id")
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "id")
        .limit(size)
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_document_statistics(texts).values())).astype(
        np.float64
    )


def _compute_byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = utf8_bytes(texts)
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_LOOKUP), np.uint8)
    n_classes = len(_BYTE_CLASS_PATTERNS)
    counts = np.bincount(
        offsets_to_row_indices(offsets) * n_classes + (byte_classes - 1),
        minlength=len(texts) * n_classes,
    )
    fractions = {
        f"{name}_share": _divide_by_item_count(counts[class_index::n_classes], offsets)
        for class_index, name in enumerate(_BYTE_CLASS_PATTERNS)
    }
    return {"n_bytes": np.diff(offsets), **fractions}


def _compute_word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(pc.ascii_lower(texts), NOT_SPACE)
    hashes, offsets = words.hashes(), words.bounds
    prev_hashes = np.roll(hashes, 1) * ~run_start_mask(offsets_to_row_indices(offsets))
    n_distinct, max_counts = _distinct_and_max_counts(hashes, offsets)
    return {
        "n_words": np.diff(offsets),
        "longest_word": reduce_rows(words.lengths, offsets, np.maximum),
        "mean_word_length": _mean(words.lengths, offsets),
        "short_word_share": _mean(words.lengths <= 3, offsets),
        "lettered_word_share": _mean(_IS_LETTER[words.data[words.starts]], offsets),
        "stutter_share": _mean(hashes == prev_hashes, offsets),
        "distinct_word_share": _divide_by_item_count(n_distinct, offsets),
        "commonest_word_share": _divide_by_item_count(max_counts, offsets),
        "distinct_pair_share": _divide_by_item_count(
            _distinct_and_max_counts(prev_hashes * GOLDEN_RATIO_64 + hashes, offsets)[
                0
            ],
            offsets,
        ),
    }


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = split_words(texts, _NOT_LINE_BREAK)
    last_bytes = lines.data[lines.starts + lines.lengths - 1]
    offsets = lines.bounds
    return {
        "n_lines": np.diff(offsets),
        "mean_line_length": _mean(lines.lengths, offsets),
        "finished_line_share": _mean(_ENDS_SENTENCE[last_bytes], offsets),
        "distinct_line_share": _divide_by_item_count(
            _distinct_and_max_counts(lines.hashes(), offsets)[0], offsets
        ),
    }


def _distinct_and_max_counts(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct hashes and the count of its most frequent hash."""
    row_index_bits = np.uint64(16)
    keys = (
        offsets_to_row_indices(offsets).view(np.uint64)
        << (np.uint64(64) - row_index_bits)
        | hashes >> row_index_bits
    )
    run_starts = np.flatnonzero(run_start_mask(np.sort(keys)))
    distinct_offsets = np.searchsorted(run_starts, offsets)
    counts = np.diff(run_starts, append=len(keys))
    return np.diff(distinct_offsets), reduce_rows(counts, distinct_offsets, np.maximum)


def _mean(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _divide_by_item_count(reduce_rows(values, offsets), offsets)


def _divide_by_item_count(totals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return totals / np.maximum(np.diff(offsets), 1)
