"""Detect and remove benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards and builds a suffix array over each. Every suffix of the
benchmark is then looked up in every shard by binary search, so the corpus is never shuffled.
Suffixes with a common prefix share the first step of that search, which eliminates most of them.
Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, and
are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.arrays import to_list_array, ranges, offsets_to_row_indices
from tallyforge.llm.frames import carried, restore_columns, materialize, share
from tallyforge.llm.suffix_array import PREFIX_WORDS, SuffixArray, openings
from tallyforge.llm.texts import (
    Columns,
    Words,
    build_byte_class_table,
    map_texts,
    split_words,
    text_or_empty,
)
from tallyforge.operators.joins import broadcast_if_small, lookup_join, union_by_name

WINDOW_WORDS = 10
SHARD_BYTES = 1 << 20
BENCHMARK_PART_BYTES = 8 << 20

_WORD_BYTES = build_byte_class_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_MATCH_RESULT_SCHEMA = """n_words long, item_ids array<string>,
    matches array<struct<start: long, length: long, item_id: string, item_start: long>>"""


class _BenchmarkIndex(NamedTuple):
    """Benchmark items as one token sequence, plus the suffixes that are at least a window long.

    ``openings`` holds the sorted, distinct prefixes; ``opens_with`` maps each suffix to its prefix.
    """

    item_ids: pa.Array
    dictionary: pa.Array
    tokens: np.ndarray
    openings: np.ndarray
    opens_with: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    item_starts: np.ndarray
    windows: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_col: str = "text",
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Annotate each document with its verbatim matches against ``benchmark`` (item_id, text).

    A match must span at least ``window`` words, or the whole of a shorter item. These columns are
    added, replacing any of the same name:

    - ``matches``: matches not nested in a longer one, as ``start``, ``length``, ``item_id`` and
      ``item_start``, with zero-based word offsets. Ties between items go to the first id in
      string order.
    - ``item_ids``: the ids of all matching items, as sorted strings.
    - ``n_words``, and ``n_hit``, the number of words covered by any match.

    Null and empty texts have no words and match nothing, and an empty benchmark yields no matches.
    A very long text gets its own shard. All rows are preserved, including duplicates. Items that
    share an id are listed once; an item with a null id matches but is not listed. The benchmark is
    broadcast in parts whose measured size is at most ``part_bytes`` plus one item. Each part scans
    the corpus once without copying it.
    """
    results = _search_benchmark(docs, benchmark, window, text_col, part_bytes)
    new_columns = {
        "n_words": F.col("n_words"),
        "n_hit": _count_covered_words(F.col("matches")),
        "matches": F.col("matches"),
        "item_ids": F.array_sort(F.array_distinct(F.array_compact("item_ids"))),
    }
    return results.select(*restore_columns(docs, new_columns))


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_col: str = "text",
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Return the rows, unchanged, in which :func:`find_contamination` finds no match."""
    results = _search_benchmark(docs, benchmark, window, text_col, part_bytes)
    return results.where(F.size("matches") == 0).select(*restore_columns(docs))


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int, text_col: str, part_bytes: int
) -> DataFrame:
    """Return the passthrough columns and ``_MATCH_RESULT_SCHEMA`` fields, merged over all parts.

    The first benchmark part is searched during the main scan. For each remaining part, only the
    matches are materialized, deduplicated by text, and joined back.
    """
    first_search, *other_searches = (
        _find_matches(
            docs.sparkSession, _build_benchmark_index(part, window), text_col
        ).alias("found")
        for part in _iter_benchmark_parts(benchmark, part_bytes)
    )
    digest = F.unhex(F.sha2(text_or_empty(text_col), 256)).alias("digest")
    results = (
        docs.select(*carried(docs), digest, first_search)
        .select("*", "found.*")
        .drop("found")
    )
    if not other_searches:
        return results

    def materialize_matches(search: Column) -> DataFrame:
        matched = docs.select(digest, search).select(
            "digest", "found.item_ids", "found.matches"
        )
        return materialize(
            matched.where(F.size("matches") > 0).distinct(), "benchmark-hits"
        )

    agg_exprs = (F.flatten(F.collect_list(name)) for name in ("item_ids", "matches"))
    other_matches = (
        union_by_name(map(materialize_matches, other_searches))
        .groupBy("digest")
        .agg(*agg_exprs)
    )
    other_matches = broadcast_if_small(
        other_matches.toDF("digest", "more_ids", "more_matches")
    )
    return lookup_join(results, other_matches, ["digest"]).withColumns(
        {
            "item_ids": F.coalesce(F.concat("item_ids", "more_ids"), "item_ids"),
            "matches": F.coalesce(
                _drop_nested_matches(F.concat("matches", "more_matches")), "matches"
            ),
        }
    )


def _iter_benchmark_parts(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"),
        text_or_empty("text").alias("text"),
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    item_hash = F.xxhash64("item_id", "text")
    too_large = (F.sum(item_bytes) - F.max(item_bytes) > part_bytes).alias("too_large")
    n_parts = 1
    while (
        not items.groupBy(F.pmod(item_hash, n_parts))
        .agg(too_large)
        .where("too_large")
        .isEmpty()
    ):
        n_parts *= 2
    for part in range(n_parts):
        table = items.where(F.pmod(item_hash, n_parts) == part).toArrow()
        yield table.sort_by([("item_id", "ascending"), ("text", "ascending")])


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), _WORD_BYTES)


def _build_benchmark_index(items: pa.Table, window: int) -> _BenchmarkIndex:
    words = _words(items["text"].combine_chunks())
    encoded = words.encoded()
    lengths = np.diff(words.bounds)
    item_indices = offsets_to_row_indices(words.bounds)
    offsets = ranges(0, lengths)
    windows = np.minimum(lengths, window)[item_indices]
    valid_starts = np.flatnonzero(offsets + windows <= lengths[item_indices])
    sentinel = len(encoded.dictionary)
    starts = valid_starts + item_indices[valid_starts]
    tokens = np.insert(encoded.indices.to_numpy(), words.bounds[1:], sentinel)
    prefixes, prefix_indices = np.unique(
        openings(tokens, sentinel)[starts], return_inverse=True
    )
    columns = (
        prefix_indices,
        starts,
        item_indices[valid_starts],
        offsets[valid_starts],
        windows[valid_starts],
    )
    return _BenchmarkIndex(
        items["item_id"].combine_chunks(),
        encoded.dictionary,
        tokens,
        prefixes,
        *(column.astype(np.int32) for column in columns),
    )


def _find_matches(spark: SparkSession, index: _BenchmarkIndex, text_col: str) -> Column:
    get_index = share(spark, index)
    return map_texts(
        text_col,
        lambda texts: _search_shard(texts, get_index()),
        _MATCH_RESULT_SCHEMA,
        SHARD_BYTES,
    )


def _search_shard(texts: pa.Array, index: _BenchmarkIndex) -> Columns:
    words = _words(texts)
    shard = SuffixArray(words, index.dictionary)
    max_lengths, source_suffixes = np.zeros((2, len(shard.tokens)), np.int64)
    hits = [np.zeros((0, 2), np.int64)]
    for length, matching, low, high in _iter_matching_intervals(shard, index):
        _, unique_indices = np.unique(low, return_index=True)
        positions = shard.positions(low[unique_indices], high[unique_indices])
        interval_indices = np.repeat(unique_indices, (high - low)[unique_indices])
        max_lengths[positions], source_suffixes[positions] = (
            length,
            matching[interval_indices],
        )
        is_new = index.windows[matching] == length
        if is_new.any():
            occurrences = pd.DataFrame(
                {"low": low[interval_indices], "doc": shard.documents(positions)}
            )
            items = pd.DataFrame(
                {"low": low[is_new], "item": index.items[matching[is_new]]}
            )
            pairs = occurrences.drop_duplicates().merge(
                items.drop_duplicates(), on="low"
            )
            hits.append(pairs[["doc", "item"]].drop_duplicates().to_numpy())

    starts = np.flatnonzero(max_lengths)
    starts = starts[
        np.diff(np.maximum.accumulate(starts + max_lengths[starts]), prepend=0) > 0
    ]
    matches = {
        "start": starts - shard.bounds[shard.documents(starts)],
        "length": max_lengths[starts],
        "item_id": index.item_ids.take(index.items[source_suffixes[starts]]),
        "item_start": index.item_starts[source_suffixes[starts]].astype(np.int64),
    }
    hit_docs, hit_items = np.unique(np.concatenate(hits), axis=0).T
    return {
        "n_words": np.diff(words.bounds),
        "item_ids": to_list_array(
            index.item_ids.take(hit_items),
            np.searchsorted(hit_docs, np.arange(len(texts) + 1)),
        ),
        "matches": to_list_array(
            pa.record_batch(matches).to_struct_array(),
            np.searchsorted(starts, shard.bounds),
        ),
    }


def _iter_matching_intervals(
    shard: SuffixArray, index: _BenchmarkIndex
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each length of at least a window, with its matching suffixes and their intervals."""
    has_prefix = shard.has_openings(index.openings)[index.opens_with]
    active = np.flatnonzero(has_prefix | (index.windows < PREFIX_WORDS))
    tokens = index.tokens
    max_window = index.windows.max(initial=0)
    low = np.zeros_like(active)
    high = np.full_like(active, len(shard.tokens))
    length = 0
    while len(active):
        starts = index.starts[active]
        occurrences = high - low
        low, high = shard.narrow(low, high, length, tokens[starts + length])
        is_active = low < high
        if length == max_window:
            # Prune a suffix if all its occurrences lie in longer matches of the previous suffix.
            is_active[1:] &= (np.diff(starts) != 1) | (
                occurrences[1:] != (high - low)[:-1]
            )
        active = active[is_active]
        low = low[is_active]
        high = high[is_active]
        length = length + 1
        meets_window = index.windows[active] <= length
        if meets_window.any():
            yield length, active[meets_window], low[meets_window], high[meets_window]


def _match_end(match: Column) -> Column:
    return match["start"] + match["length"]


def _drop_nested_matches(matches: Column) -> Column:
    """Sort matches by position and drop any that are contained in another match."""

    def sort_key(match: Column) -> Column:
        has_null_id = match["item_id"].isNull()
        return F.struct(
            match["start"], -match["length"], has_null_id, match.alias("match")
        )

    def append_unless_nested(acc: Column, match: Column) -> Column:
        is_nested = _match_end(match) <= _match_end(F.try_element_at(acc, F.lit(-1)))
        return F.when(is_nested, acc).otherwise(F.array_append(acc, match))

    sorted_matches = F.array_sort(F.transform(matches, sort_key))["match"]
    return F.aggregate(sorted_matches, F.slice("matches", 1, 0), append_unless_nested)


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by sorted matches, each of which must end after the previous one."""

    def add_coverage(acc: Column, match: Column) -> Column:
        n_new_words = _match_end(match) - F.greatest(match["start"], acc["end"])
        return F.struct(
            (acc["n"] + n_new_words).alias("n"), _match_end(match).alias("end")
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("n"), zero.alias("end")), add_coverage
    )["n"]
