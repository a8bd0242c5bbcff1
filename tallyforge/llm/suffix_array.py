"""A word-level suffix array for one shard of documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyforge.llm.arrays import ranges, run_start_mask
from tallyforge.llm.texts import Words

PREFIX_WORDS = 3


class SuffixArray:
    """A shard's word positions, sorted by the suffix that starts at each one.

    Each document ends with a unique sentinel token, so matches cannot cross document boundaries.
    All occurrences of a word sequence form one interval of ``order``. Words in ``vocabulary`` use
    their index as their token id, so queries can be sorted once for all shards. The next id is
    reserved, and out-of-vocabulary words and sentinels get the ids after it.
    """

    def __init__(self, words: Words, vocabulary: pa.Array):
        encoded = words.encoded()
        self._unused = len(vocabulary)
        vocab_ids = pc.index_in(encoded.dictionary, vocabulary).fill_null(-1).to_numpy()
        extra_ids = (
            self._unused
            + 1
            + np.arange(len(vocab_ids) + len(words.bounds) - 1, dtype=np.int32)
        )
        tokens = np.where(vocab_ids < 0, extra_ids[: len(vocab_ids)], vocab_ids)[
            encoded.indices.to_numpy()
        ]
        self.tokens = np.insert(tokens, words.bounds[1:], extra_ids[len(vocab_ids) :])
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.order = sort_suffixes(self.tokens)

    def has_openings(self, query_prefixes: np.ndarray) -> np.ndarray:
        """Check which :func:`openings` prefixes occur by binary search; fastest on sorted input."""
        prefixes = openings(self.tokens, self._unused)[self.order]
        prefixes = prefixes[run_start_mask(prefixes)]
        return (
            prefixes.take(np.searchsorted(prefixes, query_prefixes), mode="clip")
            == query_prefixes
        )

    def narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each interval with a common ``depth``-word prefix to its target next token."""
        low = self._first_reaching(low, high, depth, targets)
        return low, self._first_reaching(low, high, depth, targets + 1)

    def positions(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the concatenated word positions of the given intervals."""
        return self.order[ranges(low, high - low)]

    def documents(self, positions: np.ndarray) -> np.ndarray:
        """Return the document index for each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def _first_reaching(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Find each target's lower bound in its interval with a vectorised binary search."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            below_target = self.tokens[self.order[middle] + depth] < targets[active]
            low[active[below_target]] = middle[below_target] + 1
            high[active[~below_target]] = middle[~below_target]
            active = active[low[active] < high[active]]
        return low


def openings(tokens: np.ndarray, stop_token: int) -> np.ndarray:
    """Pack the leading tokens of each suffix into one integer that preserves their sort order.

    Any token >= ``stop_token`` ends the suffix. Packs up to ``PREFIX_WORDS`` tokens into 64 bits.
    """
    packed = np.zeros(len(tokens), np.int64)
    ended = np.zeros(len(tokens), bool)
    for depth in range(min(PREFIX_WORDS, 63 // (stop_token + 1).bit_length())):
        next_tokens = np.roll(tokens, -depth)
        ended |= next_tokens >= stop_token
        packed = packed * (stop_token + 1) + np.where(ended, stop_token, next_tokens)
    return packed


def sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling: each pass breaks remaining ties on twice as many tokens.

    Token ids must be non-negative, and the last token must be unique.
    """
    size = len(tokens)
    order = np.arange(size)
    tied = np.arange(size)
    ranks = tokens.astype(np.int64)
    prefix_length = 1
    base = max(size, int(tokens.max(initial=0)) + 1)
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] * base + ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        sort_indices = np.argsort(keys)
        order[tied] = suffixes = suffixes[sort_indices]
        is_run_start = run_start_mask(keys[sort_indices])
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        prefix_length *= 2
    return order
