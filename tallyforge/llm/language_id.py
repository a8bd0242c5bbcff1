"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.arrays import lengths_to_offsets, reduce_rows
from tallyforge.llm.frames import carried, restore_columns, materialize, share
from tallyforge.llm.texts import Columns, blocks, code_points, map_texts, text_or_empty
from tallyforge.operators.joins import lookup_join, union_by_name

UNDETERMINED = "und"

# Maximum number of matrix cells held by a task or broadcast at once (32 MB).
MATRIX_CELLS = 1 << 23

# Several times the number of languages in the world. Exceeding it indicates the wrong label column.
MAX_LANGUAGES = 1 << 15

_SPACE = np.uint32(ord(" "))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Per-block prediction: the top language's joint log-probability and name, whether it beats the
# uniform baseline, and the total probability of the block's languages relative to the top one.
_PREDICTION_SCHEMA = "joint double, lang_pred string, familiar boolean, mass double"


class LanguageBlock(NamedTuple):
    """Log-priors and a log-likelihood matrix (language x n-gram bucket) for a language subset."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int


class LanguageModel(NamedTuple):
    """Sorted languages and their materialized n-gram counts (``n`` per matrix ``cell``)."""

    languages: list[str]
    log_priors: np.ndarray
    counts: DataFrame
    max_order: int
    buckets: int
    smoothing: float

    def blocks(self) -> Iterator[LanguageBlock]:
        """Yield the log-likelihood matrix in blocks of whole rows sized to fit ``MATRIX_CELLS``."""
        for block_slice in _language_block_slices(len(self.languages), self.buckets):
            languages = self.languages[block_slice]
            first_cell = block_slice.start * self.buckets
            counts = np.full((len(languages), self.buckets), float(self.smoothing))
            block_counts = self.counts.filter(
                F.col("cell").between(first_cell, first_cell + counts.size - 1)
            ).toArrow()
            counts.ravel()[
                block_counts["cell"].to_numpy() - first_cell
            ] += block_counts["n"].to_numpy()
            counts /= counts.sum(axis=1, keepdims=True)
            log_probs = np.log(counts, dtype=np.float32)
            yield LanguageBlock(
                languages, self.log_priors[block_slice], log_probs, self.max_order
            )


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_order: int = 4,
    buckets: int = 1 << 18,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model by counting n-grams of 1 to ``max_order`` characters in the labelled texts.

    Each task pre-aggregates its texts into one matrix block and emits only the nonzero cells, so
    large languages do not cause skew. Each language gets the full number of ``buckets``, regardless
    of the number of languages. Rows with a null label or text are skipped, long texts are not
    truncated, and duplicate rows are each counted. Other columns are ignored, and empty input
    returns a model with no languages.
    """
    labelled = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"), text_or_empty(text).alias("text")
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{lang} has over {MAX_LANGUAGES} values, more than there are languages"
        )

    def count_block_ngrams(block_slice: slice) -> DataFrame:
        languages = list(doc_counts)[block_slice]

        def count_partition_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(languages) * buckets, np.int64)
            for batch in batches:
                first_cells = (
                    pc.index_in(batch["lang"], pa.array(languages)).to_numpy() * buckets
                )
                for rows in blocks(batch["text"]):
                    chars, offsets = _normalize_letters(batch["text"][rows])
                    cell_offsets = np.repeat(first_cells[rows], np.diff(offsets))
                    for bucket_ids in _iter_ngram_buckets(chars, max_order, buckets):
                        np.add.at(totals, cell_offsets + bucket_ids, 1)
            cells = np.flatnonzero(totals)
            yield pa.record_batch(
                {"cell": block_slice.start * buckets + cells, "n": totals[cells]}
            )

        return labelled.filter(F.col("lang").isin(languages)).mapInArrow(
            count_partition_ngrams, "cell long, n long"
        )

    partial_counts = union_by_name(
        map(count_block_ngrams, _language_block_slices(len(doc_counts), buckets))
    )
    counts = materialize(
        partial_counts.groupBy("cell").agg(F.sum("n").alias("n")), "ngram-counts"
    )
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageModel(
        list(doc_counts), np.log(priors), counts, max_order, buckets, smoothing
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add each text's most likely language (``lang_pred``) and its posterior (``score``).

    The posterior only compares the trained languages, so it is close to 1 even for text in an
    unknown language. The score is therefore set to 0 if the text's likelihood under the predicted
    language does not beat a uniform n-gram baseline.

    Text that is null or has no letters gets ``und`` and a score of 0, as does all text if the model
    has no languages. Ties go to the first language by name. All rows are preserved, including
    duplicates, and existing ``lang_pred`` and ``score`` columns are overwritten. Long texts are not
    truncated. The first language block is scored map-side. Each additional block rescans the input,
    and only its predictions are materialized and joined back.
    """
    prediction_cols = {name: F.col(name) for name in ("lang_pred", "score")}
    return _predict_languages(docs, model, text).select(
        *restore_columns(docs, prediction_cols)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, that :func:`identify_languages` assigns to one of ``languages``.

    All trained languages are allowed by default. Texts that are undetermined or score below
    ``min_score`` are dropped, including those in a script the model was not trained on.
    """
    predicted_lang = F.col("lang_pred")
    is_allowed = (predicted_lang != UNDETERMINED) & (
        languages is None or predicted_lang.isin(list(languages))
    )
    filtered_docs = _predict_languages(docs, model, text).filter(
        is_allowed & (F.col("score") >= min_score)
    )
    return filtered_docs.select(*restore_columns(docs))


def _predict_languages(docs: DataFrame, model: LanguageModel, text: str) -> DataFrame:
    """Return the passthrough columns with ``lang_pred`` and ``score`` merged across all blocks."""
    predictions = (
        _build_prediction_column(docs.sparkSession, block, text)
        for block in model.blocks()
    )
    digest = F.unhex(F.sha2(text_or_empty(text), 256)).alias("digest")
    rows = docs.select(*carried(docs), digest, next(predictions))
    remaining_dfs = [
        materialize(
            docs.select(digest, prediction, F.lit(block_idx).alias("block")),
            "language-guesses",
        )
        for block_idx, prediction in enumerate(predictions)
    ]
    if remaining_dfs:
        ordered_predictions = F.sort_array(F.collect_set(F.struct("block", "guess")))[
            "guess"
        ]
        predictions_by_digest = (
            union_by_name(remaining_dfs)
            .groupBy("digest")
            .agg(ordered_predictions.alias("others"))
        )
        merged = F.aggregate("others", F.col("guess"), _merge_predictions)
        rows = lookup_join(rows, predictions_by_digest, ["digest"]).withColumn(
            "guess", merged
        )
    score = F.when(F.col("guess.familiar"), 1 / F.col("guess.mass")).otherwise(0.0)
    return rows.withColumns({"lang_pred": F.col("guess.lang_pred"), "score": score})


def _merge_predictions(earlier: Column, later: Column) -> Column:
    best = F.when(later["joint"] > earlier["joint"], later).otherwise(earlier)
    rescaled_masses = (
        pred["mass"] * F.exp(pred["joint"] - best["joint"]) for pred in (earlier, later)
    )
    return best.withField("mass", sum(rescaled_masses))


def _build_prediction_column(
    spark: SparkSession, block: LanguageBlock, text: str
) -> Column:
    get_block = share(spark, block)
    return map_texts(
        text, lambda texts: _predict(get_block(), texts), _PREDICTION_SCHEMA
    ).alias("guess")


def _predict(block: LanguageBlock, texts: pa.Array) -> Columns:
    """Predict each text's most likely language within one block.

    Multiplies the sparse n-gram counts (column indices per row) by the log-likelihood matrix.
    """
    if not block.languages:
        defaults = {
            "joint": 0.0,
            "lang_pred": UNDETERMINED,
            "familiar": False,
            "mass": 1.0,
        }
        return {name: np.full(len(texts), value) for name, value in defaults.items()}
    chars, offsets = _normalize_letters(texts)
    buckets = block.log_probabilities.shape[1]
    log_joint = np.repeat(block.log_priors[:, None], len(texts), axis=1)
    for bucket_ids in _iter_ngram_buckets(chars, block.max_order, buckets):
        for lang_idx, weights in enumerate(block.log_probabilities):
            log_joint[lang_idx] += reduce_rows(
                weights.take(bucket_ids), offsets, dtype=np.float64
            )
    best_idx = log_joint.argmax(axis=0)
    max_log_joint = log_joint.max(axis=0)
    uniform_baseline = -np.log(buckets) * block.max_order * np.diff(offsets)
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    return {
        "joint": max_log_joint,
        "lang_pred": np.where(
            has_letter, np.array(block.languages)[best_idx], UNDETERMINED
        ),
        "familiar": has_letter
        & (max_log_joint - block.log_priors[best_idx] > uniform_baseline),
        "mass": np.exp(log_joint - max_log_joint).sum(axis=0),
    }


def _language_block_slices(n_languages: int, buckets: int) -> list[slice]:
    block_size = max(MATRIX_CELLS // buckets, 1)
    return [
        slice(start, start + block_size)
        for start in range(0, max(n_languages, 1), block_size)
    ]


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and row offsets of the lowercased words, each followed by one space.

    ASCII digits and punctuation carry no language signal, so they are treated as separators.
    """
    chars, offsets = code_points(pc.utf8_lower(texts))
    chars = np.insert(chars, offsets[1:], _SPACE)
    offsets = offsets + np.arange(len(offsets))
    in_word = (chars > 127) | ((chars >= ord("a")) & (chars <= ord("z")))
    keep_mask = in_word | np.roll(in_word, 1)
    return np.where(in_word, chars, _SPACE)[keep_mask], lengths_to_offsets(
        reduce_rows(keep_mask, offsets)
    )


def _iter_ngram_buckets(
    chars: np.ndarray, max_order: int, buckets: int
) -> Iterator[np.ndarray]:
    """For each order, yield the hash buckets of the n-grams ending at each position.

    N-grams are truncated at the start of the word.
    """
    continues_word = np.roll(chars != _SPACE, 1)
    hashes = np.zeros_like(chars)
    for order in range(max_order):
        hashes = (
            np.roll(hashes, 1) * continues_word + chars + np.uint32(order << 21)
        ) * _HASH_MULTIPLIER
        yield (hashes.astype(np.int64) * buckets) >> 32
