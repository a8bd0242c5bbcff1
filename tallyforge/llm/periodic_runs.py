"""Detecting and collapsing consecutively repeated word sequences, as produced by looping generators.

Every word in a periodic run occurs at least as many times as the run repeats. A word that is less
frequent than that within its segment cannot be part of a run, so the segment is split there. More
words become rare in the smaller segments, and little ordinary prose remains once this converges.
The remainder is scanned for words that match at a fixed lag.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyforge.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    to_list_array,
    ranges,
    reduce_rows,
    mix64,
)
from tallyforge.llm.texts import NOT_SPACE, Columns, map_texts, split_words

# Prose converges in a few passes, but adversarial text may lose only one word per pass. The scan is
# exact on any segment, so segments that have not converged by this limit are scanned as they are.
_MAX_PASSES = 32

_OUTPUT_FIELDS = {
    "n_words": "long",
    "runs": "array<struct<start: long, length: long, period: long>>",
    "collapsed": "string",
}


class RepetitionConfig(NamedTuple):
    """Thresholds for a run: at least ``repeats`` full periods and at least ``words`` words."""

    repeats: int = 4
    words: int = 6

    def least_length(self, period: np.ndarray | int) -> np.ndarray:
        """Return the minimum length of a run with the given period."""
        return np.maximum(self.words, self.repeats * period)


def find_periodic_runs(
    docs: DataFrame, config: RepetitionConfig = RepetitionConfig(), text: str = "text"
) -> DataFrame:
    """Add each text's ``n_words``, its ``runs`` and the ``collapsed`` text.

    Words are split on ASCII whitespace and compared exactly. A run has a ``start`` (zero-based word
    index), a ``length`` and its smallest ``period``, and cannot be extended in either direction.
    Runs may overlap or nest, and are sorted by start, then period. The collapsed text drops every
    word of a run after that run's first period and joins the remaining words with single spaces.

    A null or empty text has no words or runs and collapses to the empty string. A text of n words
    is searched in full in about O(n log n) time, however repetitive it is. All rows are preserved,
    including duplicates, existing columns with these three names are replaced, and empty input
    returns no rows. No shuffle is required.
    """
    if config.repeats < 3:
        raise ValueError(f"{config} needs at least 3 repeats")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _OUTPUT_FIELDS.items()
    )
    result = map_texts(text, lambda texts: find_runs_in_block(texts, config), schema)
    return docs.withColumns({name: result[name] for name in _OUTPUT_FIELDS})


def find_runs_in_block(texts: pa.Array, config: RepetitionConfig) -> Columns:
    """Compute the three output columns of :func:`find_periodic_runs` for a block of texts."""
    words = split_words(texts, NOT_SPACE)
    encoded, offsets = words.encoded(), words.bounds
    tokens = encoded.indices.to_numpy()
    segments = split_on_rare_words(tokens, offsets[:-1], np.diff(offsets), config)
    positions = ranges(*segments)
    starts, lengths, periods = _LagScan(
        tokens[positions], lengths_to_offsets(segments[1]), config
    ).runs()
    starts = positions[starts]

    text_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
    runs = pa.record_batch(
        {"start": starts - text_starts, "length": lengths, "period": periods}
    )
    keep_mask = _running_max_end(
        starts + periods, starts + lengths, len(tokens)
    ) <= np.arange(len(tokens))
    decoded_words = encoded.dictionary.take(tokens[keep_mask]).cast(pa.string())
    return {
        "n_words": np.diff(offsets),
        "runs": to_list_array(runs.to_struct_array(), np.searchsorted(starts, offsets)),
        "collapsed": pc.binary_join(
            to_list_array(
                decoded_words, lengths_to_offsets(reduce_rows(keep_mask, offsets))
            ),
            " ",
        ),
    }


def split_on_rare_words(
    tokens: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    config: RepetitionConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the subsegments that could contain a run, sorted by start."""
    converged = []
    vocab_size = int(tokens.max(initial=0)) + 1
    for _ in range(_MAX_PASSES):
        if not len(starts):
            break
        positions = ranges(starts, lengths)
        segment_ids = np.repeat(np.arange(len(starts)), lengths)
        group_ids = pd.factorize(segment_ids * vocab_size + tokens[positions])[0]
        span_starts, span_lengths = _find_true_runs(
            np.bincount(group_ids)[group_ids] >= config.repeats, segment_ids
        )
        is_long_enough = span_lengths >= config.least_length(1)
        is_unsplit = span_lengths == lengths[segment_ids[span_starts]]
        spans = np.stack([positions[span_starts], span_lengths])
        converged.append(spans[:, is_long_enough & is_unsplit])
        starts, lengths = spans[:, is_long_enough & ~is_unsplit]
    starts, lengths = np.hstack([*converged, np.stack([starts, lengths])])
    order = np.argsort(starts)
    return starts[order], lengths[order]


class _LagScan:
    """Scanner that finds all periodic runs in the segments concatenated in ``tokens``.

    Comparing every word at every lag would take quadratic time. However, every run has two full
    periods that start at one of a few evenly spaced probes, and a rolling hash compares them in
    constant time. Words are then compared exactly only around probes whose hashes match, so a hash
    collision costs time but does not affect correctness.
    """

    def __init__(
        self, tokens: np.ndarray, bounds: np.ndarray, config: RepetitionConfig
    ):
        self._tokens = tokens
        self._bounds = bounds
        self._repetition = config
        self._powers = np.cumprod(
            np.append(np.uint64(1), np.full(len(tokens), GOLDEN_RATIO_64))
        )
        terms = mix64(tokens.astype(np.uint64) + GOLDEN_RATIO_64) * self._powers[:-1]
        self._sums = np.append(np.uint64(0), np.cumsum(terms))

    def runs(self) -> np.ndarray:
        """Return the starts, lengths and periods of all runs, sorted by start, then period.

        Lags are processed in ranges of doubling size. By the theorem of Fine and Wilf (1965), two
        periods contained in a run from an earlier range only repeat that run's shorter period.
        """
        all_runs, min_lag = np.zeros((3, 0), np.int64), 1
        max_lags = np.diff(self._bounds) // self._repetition.repeats
        while min_lag <= max_lags.max(initial=0):
            covered_until = _running_max_end(
                all_runs[0], all_runs[0] + all_runs[1], len(self._tokens)
            )
            n_lags = np.clip(max_lags - min_lag + 1, 0, min_lag)
            segment_ids = np.repeat(np.arange(len(n_lags)), n_lags)
            new_runs = self._compare(
                *self._promising(segment_ids, ranges(min_lag, n_lags), covered_until)
            )
            all_runs = np.hstack(
                [
                    all_runs,
                    new_runs[
                        :, covered_until[new_runs[0]] < new_runs[0] + 2 * new_runs[2]
                    ],
                ]
            )
            min_lag *= 2
        return all_runs[:, np.lexsort((all_runs[2], all_runs[0]))]

    def _stride(self, lags: np.ndarray) -> np.ndarray:
        return (self._repetition.repeats - 2) * lags + 1

    def _promising(
        self, segment_ids: np.ndarray, lags: np.ndarray, covered_until: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and lag of each candidate range around consecutive matching probes."""
        starts = self._bounds[segment_ids]
        ends = self._bounds[segment_ids + 1]
        n_probes = (ends - starts - 2 * lags) // self._stride(lags) + 1
        scan_ids = np.repeat(np.arange(len(lags)), n_probes)
        lag = lags[scan_ids]
        probes = starts[scan_ids] + ranges(0, n_probes) * self._stride(lag)
        start_sum, mid_sum, end_sum = (
            self._sums[probes + n_periods * lag] for n_periods in range(3)
        )
        hashes_match = (mid_sum - start_sum) * self._powers[lag] == end_sum - mid_sum
        match_starts, match_lengths = _find_true_runs(
            hashes_match & (covered_until[probes] < probes + 2 * lag), scan_ids
        )
        scan_ids, lag = scan_ids[match_starts], lag[match_starts]
        low = np.maximum(probes[match_starts] - self._stride(lag), starts[scan_ids])
        high = np.minimum(
            probes[match_starts] + match_lengths * self._stride(lag) + lag,
            ends[scan_ids] - lag,
        )
        return low, high, lag

    def _compare(
        self, low: np.ndarray, high: np.ndarray, lags: np.ndarray
    ) -> np.ndarray:
        """Compare words exactly at each candidate range's lag and return the runs that are long enough."""
        positions = ranges(low, high - low)
        scan_ids = np.repeat(np.arange(len(low)), high - low)
        is_match = self._tokens[positions] == self._tokens[positions + lags[scan_ids]]
        match_starts, match_lengths = _find_true_runs(is_match, scan_ids)
        periods = lags[scan_ids[match_starts]]
        candidates = np.stack(
            [positions[match_starts], match_lengths + periods, periods]
        )
        return candidates[:, candidates[1] >= self._repetition.least_length(periods)]


def _find_true_runs(
    mask: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the maximal runs of true values within each group."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1] & (group_ids[1:] == group_ids[:-1])
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts


def _running_max_end(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return, for each position, the maximum end of the intervals that start at or before it."""
    max_ends = np.zeros(size, np.int64)
    np.maximum.at(max_ends, starts, ends)
    return np.maximum.accumulate(max_ends)
