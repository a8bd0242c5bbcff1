"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

The target and background bigram models use the same vocabulary and smoothing, so any difference in
loss comes from their training corpora. Both use absolute discounting with a discount of one:

    P(w | v) = (max(count(v w) - 1, 0) + followers(v) * P(w)) / count(v)

Here followers(v) is the number of distinct words seen after v, and P(w) is add-one smoothed. A
bigram seen only once is fully discounted, so a document gains little from being in the training
data. Duplicates do reinforce each other, so deduplicate first if they should not penalize a text.

The vocabulary grows with the corpora, so only its common words are broadcast. In a bigram, a common
word is encoded as its index in that list. Any other word is encoded as its hash, which makes the
bigram "open": a join is needed to tell a rare in-vocabulary word from an unknown one. Bigrams with
no hashed word are "closed". A bigram's "gain" is its loss reduction relative to backing off.

Throughout, arrays have the target model in row 0 and the background model in row 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import total
from tallyforge.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    reduce_rows,
    run_start_mask,
)
from tallyforge.llm.frames import materialize, share
from tallyforge.llm.packets import PACKET_SCHEMA, pack, sum_by_key, sum_lookups
from tallyforge.llm.texts import (
    Columns,
    blocks,
    build_byte_class_table,
    map_texts,
    split_words,
    text_or_empty,
)
from tallyforge.operators.joins import lookup_join, union_by_name
from tallyforge.sources.workspace import scratch_folder

MODELS = ("target", "background")

# Minimum count in either corpus for a word to enter the vocabulary, regardless of corpus size.
MIN_COUNT = 2

_BIGRAM_COLUMNS = ("context", "word")

# Tokens are runs of letters and digits, and runs of ASCII punctuation.
_TOKEN_BYTES = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]", rb"[!-~]")

# Losses are summed in fixed point at this resolution, so results do not depend on summation order.
_BITS_PER_UNIT = 2.0**-20

# Number of words or bigrams a task buffers before it emits partial counts.
_TALLY_KEYS = 1 << 22

# Bytes of input text per shard when aggregating counts.
_SHARD_BYTES = 8 << 20


class BackoffModel(NamedTuple):
    """Backoff parameters of both models, indexed by common ``words``, unknown word, then text start.

    ``word_bits`` is a word's unigram loss. ``context_bits`` is the backoff penalty of the preceding
    word. Their sum is the loss of a bigram that has no gain.
    """

    words: pd.Index
    word_bits: np.ndarray
    context_bits: np.ndarray
    followers: np.ndarray


class CommonBigrams(NamedTuple):
    """The most frequent bigrams and their fixed-point gains under each model."""

    pairs: pd.Index
    gains: np.ndarray


class ModelPair(NamedTuple):
    """Target and background models. The three DataFrames are materialized and grow with the corpora.

    ``rare_words`` holds the rest of the vocabulary, with each entry's gain over the unknown word
    both as a word and as a context. ``unknown_pairs`` holds the gains of bigrams that contain the
    unknown word, and ``rare_pairs`` those of all other uncommon bigrams.
    """

    backoff: BackoffModel
    common_pairs: CommonBigrams
    rare_words: DataFrame
    rare_pairs: DataFrame
    unknown_pairs: DataFrame


def train_model_pair(
    target: DataFrame,
    background: DataFrame,
    text: str = "text",
    min_share: float = 1e-6,
) -> ModelPair:
    """Train target and background models from the unigram and bigram counts of both corpora.

    The vocabulary is all words that occur at least twice in either corpus; the rest map to a single
    unknown word. ``min_share`` does not affect scores: words and bigrams with at least that relative
    frequency in either corpus (at most ``2 / min_share`` of each) are broadcast, the rest joined.

    Null texts are treated as empty, long texts are not truncated, and duplicate rows count each
    time. Other columns are ignored. An empty corpus gives a uniform model.
    """
    labeled_dfs = (
        docs.select(text_or_empty(text), F.lit(is_target), F.lit(not is_target)).toDF(
            "text", *MODELS
        )
        for docs, is_target in ((target, True), (background, False))
    )
    return _train(union_by_name(labeled_dfs), min_share)


def train_on_flagged_corpus(
    docs: DataFrame, is_target: Column, text: str = "text", min_share: float = 1e-6
) -> ModelPair:
    """Train as :func:`train_model_pair` does, with the target as a subset of the background.

    The corpus is read once for both models. Rows where ``is_target`` is null are background only.
    """
    labeled_df = docs.select(
        text_or_empty(text), is_target.eqNullSafe(True), F.lit(True)
    )
    return _train(labeled_df.toDF("text", *MODELS), min_share)


def _train(corpora: DataFrame, min_share: float) -> ModelPair:
    """Train both models from ``corpora``, which has ``text`` and one membership flag per model."""
    n_shards = corpora.agg(total(F.octet_length("text"))).first()[0] // _SHARD_BYTES + 1
    with scratch_folder(corpora.sparkSession) as scratch:
        word_counts = materialize(
            _count_keys(corpora, _tokens, n_shards), "word-counts", scratch
        )
        in_vocab = F.greatest(*MODELS) >= MIN_COUNT
        corpus_stats = word_counts.agg(
            F.array(*map(total, MODELS)),
            F.array(*(total(F.when(~in_vocab, F.col(name))) for name in MODELS)),
            F.count_if(in_vocab),
        )
        n_tokens, n_unknown, vocab_size = corpus_stats.first()
        is_common = F.lit(False)
        for name, corpus_size in zip(MODELS, n_tokens):
            is_common |= F.col(name) >= max(MIN_COUNT, min_share * corpus_size)
        words, common_counts = _collect_as_arrays(word_counts.where(is_common))
        rare_counts = word_counts.where(in_vocab & ~is_common)
        unknown_id = len(words)

        closed_df, open_df = _count_bigrams(
            corpora, words, rare_counts, n_shards, scratch
        )
        contexts = union_by_name([closed_df, open_df]).groupBy(
            F.col("context").alias("key")
        )
        contexts = contexts.agg(
            *(F.sum(name).alias(f"{name}_seen") for name in MODELS),
            *(
                F.count_if(F.col(name) > 0).alias(f"{name}_followers")
                for name in MODELS
            ),
        )
        contexts = materialize(contexts, "contexts", scratch)
        smoothed_totals = np.array(n_tokens) + vocab_size + 1
        word_bits = np.log2(
            smoothed_totals[:, None] / (np.column_stack([common_counts, n_unknown]) + 1)
        )
        backoff = _build_backoff_model(
            words,
            word_bits,
            *_collect_as_arrays(contexts.where(~_is_hash("key", unknown_id))),
        )
        rare_words = materialize(
            _compute_rare_word_stats(rare_counts, contexts, smoothed_totals, backoff),
            "words",
        )

        has_gain = F.greatest(*MODELS) > 1
        common_gains = _compute_bigram_gains(
            closed_df.where(is_common), backoff
        ).select("key", *MODELS)
        unhashed_df = union_by_name(
            [closed_df.where(~is_common), open_df.where(~_has_hashed_word(unknown_id))]
        )
        other_gains = [
            _compute_bigram_gains(unhashed_df.where(has_gain), backoff),
            _compute_bigram_gains(
                open_df.where(has_gain & _has_hashed_word(unknown_id)),
                backoff,
                rare_words,
            ),
        ]
        gains = materialize(union_by_name(other_gains), "pair-gains")
        has_unknown = F.col("with_unknown")
        gain_dfs = (
            gains.where(condition).drop("with_unknown")
            for condition in (~has_unknown, has_unknown)
        )
        return ModelPair(
            backoff,
            CommonBigrams(*_collect_as_arrays(common_gains)),
            rare_words,
            *gain_dfs,
        )


def score_documents(
    docs: DataFrame, models: ModelPair, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each document's id, ``n_tokens``, ``target_bits``, ``background_bits`` and ``score``.

    The bits columns are each model's mean loss per token. The score is target minus background, so
    lower means closer to the target. Common words and bigrams are looked up map-side. Only the rest
    are joined with the model tables, so frequent keys do not skew the joins.

    A text that is null or has no tokens gets 0 tokens and null bits and score. Every row is scored
    independently and in full, even with a null or duplicate id, and identical texts get identical
    scores. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    get_backoff = share(spark, models.backoff)
    get_common_bigrams = share(spark, models.common_pairs)
    array_fields = ", ".join(
        f"{name} array<long>" for name in ("rare", *_BIGRAM_COLUMNS)
    )
    schema = f"n_tokens long, target long, background long, {array_fields}"
    losses = map_texts(
        text,
        lambda texts: _compute_base_losses(texts, get_backoff(), get_common_bigrams()),
        schema,
    )
    losses_df = docs.select(F.col(id_col).alias("id"), losses.alias("losses")).select(
        "id", "losses.*"
    )
    losses_df = materialize(
        losses_df.withColumn("row", F.monotonically_increasing_id()), "losses"
    )
    gains_df = _lookup_gains(losses_df, models).toDF(
        "row", *(f"{name}_gain" for name in MODELS)
    )

    def mean_bits(name: str) -> Column:
        net_loss = F.col(name) - F.coalesce(f"{name}_gain", F.lit(0))
        return F.try_divide(net_loss * _BITS_PER_UNIT, "n_tokens")

    return losses_df.join(gains_df, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        *(mean_bits(name).alias(f"{name}_bits") for name in MODELS),
        (mean_bits("target") - mean_bits("background")).alias("score"),
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = split_words(pc.utf8_lower(texts), _TOKEN_BYTES)
    return tokens.hashes().view(np.int64), tokens.bounds


def _extract_bigrams(
    texts: pa.Array, words: pd.Index
) -> tuple[np.ndarray, np.ndarray, Columns, np.ndarray]:
    """Return each token's bigram key, a mask of open bigrams, their columns, and the text offsets.

    A key packs a bigram into one integer, with every uncommon word mapped to the unknown word.
    """
    hashes, offsets = _tokens(texts)

    def lag_within_text(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[offsets[:-1][np.diff(offsets) > 0]] = len(words) + 1
        return shifted

    indices = words.get_indexer(hashes)
    word_ids = np.where(indices < 0, len(words), indices)
    codes = np.where(indices < 0, hashes, indices)
    context_ids = lag_within_text(word_ids)
    is_open = (context_ids == len(words)) | (word_ids == len(words))
    open_columns = {"context": lag_within_text(codes)[is_open], "word": codes[is_open]}
    return context_ids * (len(words) + 2) + word_ids, is_open, open_columns, offsets


def _is_hash(name: str, unknown_id: int) -> Column:
    return ~F.col(name).between(0, unknown_id + 1)


def _has_hashed_word(unknown_id: int) -> Column:
    return _is_hash("context", unknown_id) | _is_hash("word", unknown_id)


def _bigram_key(unknown_id: int) -> Column:
    """Combine ``context`` and ``word`` into one integer key, hashed if either of them is a hash."""
    packed = F.col("context") * (unknown_id + 2) + F.col("word")
    return F.when(_has_hashed_word(unknown_id), F.xxhash64(*_BIGRAM_COLUMNS)).otherwise(
        packed
    )


def _has_unknown(unknown_id: int) -> Column:
    return (F.col("context") == unknown_id) | (F.col("word") == unknown_id)


def _resolve_hashed_words(
    bigrams: DataFrame, rare_words: DataFrame, entry: Column, unknown_id: int
) -> DataFrame:
    """Join open bigrams with ``rare_words``, replacing unmatched hashes with the unknown word.

    Adds ``of_context`` and ``of_word``, which hold ``entry`` if that side is a rare word, else null.
    """

    def join_rare_words(rows: DataFrame, join_key: Column, name: str) -> DataFrame:
        lookup_df = rare_words.select(F.col("key").alias("hash"), entry.alias(name))
        return rows.join(lookup_df, join_key == F.col("hash"), "left").drop("hash")

    context, word = map(F.col, _BIGRAM_COLUMNS)
    context_hashed, word_hashed = (
        _is_hash(side, unknown_id) for side in _BIGRAM_COLUMNS
    )
    one_hash_df = join_rare_words(
        bigrams.where(context_hashed != word_hashed),
        F.when(context_hashed, context).otherwise(word),
        "entry",
    )
    entry_columns = {
        f"of_{side}": F.when(_is_hash(side, unknown_id), F.col("entry"))
        for side in _BIGRAM_COLUMNS
    }
    two_hash_df = join_rare_words(
        join_rare_words(
            bigrams.where(context_hashed & word_hashed), context, "of_context"
        ),
        word,
        "of_word",
    )

    def resolve_code(side: str) -> Column:
        is_unknown = _is_hash(side, unknown_id) & F.col(f"of_{side}").isNull()
        return F.when(is_unknown, unknown_id).otherwise(F.col(side))

    joined_df = union_by_name(
        [one_hash_df.withColumns(entry_columns).drop("entry"), two_hash_df]
    )
    return joined_df.withColumns({side: resolve_code(side) for side in _BIGRAM_COLUMNS})


def _iter_flagged_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield blocks of texts with their membership flags for both models."""
    for batch in batches:
        flags = np.array(
            [batch[name].to_numpy(zero_copy_only=False) for name in MODELS]
        )
        for rows in blocks(batch["text"]):
            yield batch["text"][rows], flags[:, rows]


def _count_keys(
    corpora: DataFrame,
    extract_keys: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    n_shards: int,
) -> DataFrame:
    """Count each ``key`` per corpus. ``extract_keys`` returns a block's keys and text offsets."""

    def flush_counts(
        buffer: list[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        keys, flags = map(np.hstack, zip(*buffer))
        buffer.clear()
        distinct_keys = np.sort(keys)
        distinct_keys = distinct_keys[run_start_mask(distinct_keys)]
        cumulative_counts = (
            np.searchsorted(np.sort(keys[mask]), distinct_keys, "right")
            for mask in flags
        )
        return pack(
            [
                distinct_keys,
                *(np.diff(cumulative, prepend=0) for cumulative in cumulative_counts),
            ],
            n_shards,
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for texts, flags in _iter_flagged_blocks(batches):
            keys, offsets = extract_keys(texts)
            buffer.append((keys, np.repeat(flags, np.diff(offsets), axis=1)))
            if sum(len(keys) for keys, _ in buffer) >= _TALLY_KEYS:
                yield from flush_counts(buffer)
        if buffer:
            yield from flush_counts(buffer)

    return sum_by_key(
        corpora.mapInArrow(count_partition, PACKET_SCHEMA), n_shards, ["key", *MODELS]
    )


def _sum_by(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in MODELS))


def _count_bigrams(
    corpora: DataFrame, words: pd.Index, rare: DataFrame, n_shards: int, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the counts of closed bigrams and of open bigrams, by ``context`` and ``word``."""
    spark, n_ids = rare.sparkSession, len(words) + 2
    broadcast_words = spark.sparkContext.broadcast(words)

    def extract_open_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts, flags in _iter_flagged_blocks(batches):
            _, is_open, open_columns, offsets = _extract_bigrams(
                texts, broadcast_words.value
            )
            counts = np.repeat(
                flags.astype(np.int64), reduce_rows(is_open, offsets), axis=1
            )
            yield pa.record_batch(open_columns | dict(zip(MODELS, counts)))

    def extract_closed_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        bigrams, is_open, _, offsets = _extract_bigrams(texts, broadcast_words.value)
        return bigrams[~is_open], lengths_to_offsets(reduce_rows(~is_open, offsets))

    with scratch_folder(spark) as scratch:
        schema = ", ".join(f"{name} long" for name in (*_BIGRAM_COLUMNS, *MODELS))
        unresolved_df = materialize(
            corpora.mapInArrow(extract_open_bigrams, schema), "listed", scratch
        )
        resolved_df = _resolve_hashed_words(
            unresolved_df, rare, F.lit(True), len(words)
        )
        open_df = materialize(
            _sum_by(resolved_df, *_BIGRAM_COLUMNS), "open-pairs", folder
        )
    closed_df = materialize(
        _count_keys(corpora, extract_closed_bigrams, n_shards), "closed-pairs", folder
    )
    bigram_columns = (
        F.expr(f"key div {n_ids}").alias("context"),
        (F.col("key") % n_ids).alias("word"),
    )
    return closed_df.select(*bigram_columns, *MODELS), open_df


def _collect_as_arrays(df: DataFrame) -> tuple[pd.Index, np.ndarray]:
    """Collect a bounded-size DataFrame as its sorted keys and an array with a row per value column."""
    keys, *columns = (
        column.to_numpy() for column in df.toArrow().sort_by("key").columns
    )
    return pd.Index(keys), np.array(columns)


def _build_backoff_model(
    words: pd.Index, word_bits: np.ndarray, context_ids: pd.Index, counts: np.ndarray
) -> BackoffModel:
    context_counts, followers = np.ones((2, len(MODELS), len(words) + 2))
    context_counts[:, context_ids], followers[:, context_ids] = np.split(
        np.maximum(counts, 1), 2
    )
    return BackoffModel(
        words, word_bits, np.log2(context_counts / followers), followers
    )


def _compute_rare_word_stats(
    counts: DataFrame,
    contexts: DataFrame,
    smoothed_totals: np.ndarray,
    backoff: BackoffModel,
) -> DataFrame:
    """Compute each rare word's unigram probability, follower count and gains over the unknown word."""

    def gain_over_unknown(common_bits: np.ndarray, bits: Column) -> Column:
        return int(_to_fixed_point(common_bits[len(backoff.words)])) - F.rint(
            bits / _BITS_PER_UNIT
        ).cast("long")

    columns = {}
    for model_idx, name in enumerate(MODELS):
        smoothed_count = F.col(name) + 1
        smoothed_total = int(smoothed_totals[model_idx])
        context_count, followers = (
            F.greatest(f"{name}_{suffix}", F.lit(1)) for suffix in ("seen", "followers")
        )
        columns |= {
            f"{name}_chance": smoothed_count / smoothed_total,
            f"{name}_followers": followers,
            f"{name}_word": gain_over_unknown(
                backoff.word_bits[model_idx], F.log2(smoothed_total / smoothed_count)
            ),
            f"{name}_context": gain_over_unknown(
                backoff.context_bits[model_idx], F.log2(context_count / followers)
            ),
        }
    return (
        counts.join(contexts, "key", "left")
        .withColumns(columns)
        .select("key", *columns)
    )


def _compute_bigram_gains(
    counts: DataFrame, backoff: BackoffModel, rare_words: DataFrame | None = None
) -> DataFrame:
    """Convert bigram counts to fixed-point loss reductions relative to backing off.

    ``rare_words`` is required for open bigrams.
    """
    get_backoff = share(counts.sparkSession, backoff)
    unknown_id = len(backoff.words)
    stat_sources = {f"{name}_followers": "of_context" for name in MODELS}
    stat_sources |= {f"{name}_chance": "of_word" for name in MODELS}
    if rare_words is None:
        rare_stats = dict.fromkeys(stat_sources, F.lit(None))
    else:
        counts = _resolve_hashed_words(
            counts, rare_words, F.struct(*stat_sources), unknown_id
        )
        rare_stats = {
            name: F.col(struct_col)[name] for name, struct_col in stat_sources.items()
        }

    def compute_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fill_missing(
            joined_values: pa.Array, common_values: np.ndarray, codes: pa.Array
        ) -> np.ndarray:
            values = joined_values.to_numpy(zero_copy_only=False, writable=True)
            is_missing = np.isnan(values)
            values[is_missing] = common_values[codes.to_numpy()[is_missing]]
            return values

        model = get_backoff()
        unigram_probs = np.exp2(-model.word_bits)
        for batch in batches:
            gains = {name: batch[name] for name in ("key", "with_unknown")}
            for name, common_followers, common_probs in zip(
                MODELS, model.followers, unigram_probs
            ):
                followers = fill_missing(
                    batch[f"{name}_followers"], common_followers, batch["context"]
                )
                word_probs = fill_missing(
                    batch[f"{name}_chance"], common_probs, batch["word"]
                )
                discounted_counts = np.maximum(batch[name].to_numpy() - 1, 0)
                gains[name] = _to_fixed_point(
                    np.log2(1 + discounted_counts / (followers * word_probs))
                )
            yield pa.record_batch(gains)

    return counts.select(
        _bigram_key(unknown_id).alias("key"),
        _has_unknown(unknown_id).alias("with_unknown"),
        *_BIGRAM_COLUMNS,
        *MODELS,
        *(value.cast("double").alias(name) for name, value in rare_stats.items()),
    ).mapInArrow(
        compute_gains, "key long, with_unknown boolean, target long, background long"
    )


def _compute_base_losses(
    texts: pa.Array, model: BackoffModel, common_bigrams: CommonBigrams
) -> Columns:
    """Return each text's losses before the joined gains, its ``rare`` bigrams and its open bigrams."""
    bigrams, is_open, open_columns, offsets = _extract_bigrams(texts, model.words)
    context_ids, word_ids = np.divmod(bigrams, len(model.words) + 2)
    indices = common_bigrams.pairs.get_indexer(bigrams)
    matched = np.flatnonzero(indices >= 0)
    is_rare = (indices < 0) & ~is_open
    losses = {}
    for model_idx, name in enumerate(MODELS):
        token_losses = _to_fixed_point(
            model.context_bits[model_idx][context_ids]
        ) + _to_fixed_point(model.word_bits[model_idx][word_ids])
        token_losses[matched] -= common_bigrams.gains[model_idx][indices[matched]]
        losses[name] = reduce_rows(token_losses, offsets)
    rare_bigrams = to_list_array(
        bigrams[is_rare], lengths_to_offsets(reduce_rows(is_rare, offsets))
    )
    open_offsets = lengths_to_offsets(reduce_rows(is_open, offsets))
    open_columns = {
        side: to_list_array(codes, open_offsets) for side, codes in open_columns.items()
    }
    return {
        "n_tokens": np.diff(offsets),
        **losses,
        "rare": rare_bigrams,
        **open_columns,
    }


def _lookup_gains(losses_df: DataFrame, models: ModelPair) -> DataFrame:
    """Sum each ``row``'s fixed-point gains from the materialized model tables.

    Each join is materialized before the next, so their shuffle files are not on disk at once.
    """
    unknown_id = len(models.backoff.words)
    open_df = losses_df.select("row", F.inline(F.arrays_zip(*_BIGRAM_COLUMNS)))
    open_keys = F.zip_with(
        *_BIGRAM_COLUMNS, lambda context, word: F.xxhash64(context, word)
    )
    is_closed = F.col("key").between(0, (unknown_id + 2) ** 2)
    n_rare, n_open = losses_df.agg(total(F.size("rare")), total(F.size("word"))).first()

    def lookup_bigram_gains(keys: Column, condition: Column, n_keys: int) -> DataFrame:
        requests = losses_df.select("row", keys.alias("keys"))
        return materialize(
            sum_lookups(requests, models.rare_pairs.where(condition), n_keys), "gains"
        )

    bigram_gains = [
        lookup_bigram_gains(F.col("rare"), is_closed, n_rare),
        lookup_bigram_gains(open_keys, ~is_closed, n_open),
    ]

    def sum_word_gains(name: str) -> Column:
        context_gain, word_gain = (
            F.coalesce(f"of_{side}.{name}_{side}", F.lit(0)) for side in _BIGRAM_COLUMNS
        )
        return F.sum(context_gain + word_gain).alias(f"{name}_words")

    # Bigrams with the unknown word can be frequent, so look each one up only once per text.
    entry = F.struct(*(f"{name}_{side}" for name in MODELS for side in _BIGRAM_COLUMNS))
    resolved_df = (
        _resolve_hashed_words(open_df, models.rare_words, entry, unknown_id)
        .groupBy(
            "row",
            F.when(_has_unknown(unknown_id), _bigram_key(unknown_id)).alias("key"),
        )
        .agg(F.count("*").alias("n"), *map(sum_word_gains, MODELS))
    )
    resolved_df = materialize(resolved_df, "gains")
    word_gains = resolved_df.select(
        "row", *(F.col(f"{name}_words").alias(name) for name in MODELS)
    )
    unknown_gains = lookup_join(
        resolved_df.dropna(subset="key"), models.unknown_pairs, ["key"]
    ).select("row", *((F.col("n") * F.col(name)).alias(name) for name in MODELS))
    return _sum_by(union_by_name([*bigram_gains, word_gains, unknown_gains]), "row")


def _to_fixed_point(bits: np.ndarray) -> np.ndarray:
    return np.rint(bits / _BITS_PER_UNIT).astype(np.int64)
