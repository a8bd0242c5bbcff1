"""A byte-level BPE tokenizer as a deterministic transducer that emits token counts.

The transducer consumes one character per step. Its state holds only what later input can affect:
the character class of the current piece (pre-token), the suffix of that piece whose tokens are not
yet final, and a buffer of pending characters not yet assigned to a piece. Each transition emits
the number of tokens it finalizes. The full transition table is far too large to precompute, so
transitions are compiled lazily on first use.
"""

from __future__ import annotations

import json
import os
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyforge.llm.arrays import GOLDEN_RATIO_64

START_STATE = 0

# End-of-text sentinel: a surrogate code point, which cannot occur in valid UTF-8.
END_MARKER = 0xD800

# Contraction suffixes that the byte-level pre-tokenizer splits into separate pieces.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# One representative character per class: letters, digits, other symbols and whitespace.
_CHAR_CLASSES = ("a", "0", "!", "\n")
_WHITESPACE_CLASS = _CHAR_CLASSES[-1]

_SYMBOL_BITS, _COUNT_BITS = 21, 16
_NO_MERGE_RANK = 1 << 62
_FREE = -1


class MergeRules(NamedTuple):
    """A tokenizer's BPE merges in priority order, and its special tokens."""

    merges: list[tuple[str, str]]
    specials: tuple[str, ...]


def read_merge_rules(path: str) -> MergeRules:
    """Read a ``tokenizers`` JSON file; raise ``ValueError`` unless it is plain byte-level BPE."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    specials = tuple(token["content"] for token in added_tokens)
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(name) for name in unsupported_options)
        or any(
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        )
        or _proper_prefixes(specials) & set(specials)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merges = [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    return MergeRules(merges, specials)


class Transducer:
    """A token-counting transducer with integer state IDs and a lazily compiled transition table."""

    def __init__(self, rules: MergeRules):
        # Import lazily: no other corpus operator needs this optional dependency.
        from tokenizers.pre_tokenizers import ByteLevel

        self._ranks = {pair: rank for rank, pair in enumerate(rules.merges)}
        self._open_tokens = _proper_prefixes(tuple(map("".join, rules.merges)))
        self._stops = (*rules.specials, chr(END_MARKER))
        self._open_stops = _proper_prefixes(self._stops)
        self._open_contractions = _proper_prefixes(_CONTRACTIONS)
        self._splitter = ByteLevel(add_prefix_space=False)
        self._characters: dict[str, tuple[str, str]] = {}
        self._merged: dict[str, tuple[int, ...]] = {}
        self._states = [("", "", "")]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._keys, self._targets = np.full((2, 1 << 12), _FREE)
        self.n_transitions = 0

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance a batch of states by one symbol each; return the next states and token counts."""
        keys = states << _SYMBOL_BITS | symbols
        targets = self._targets[self._slots(keys)]
        cache_misses = np.flatnonzero(targets == _FREE)
        if len(cache_misses):
            missing_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            compiled = np.array([self._compile(key) for key in missing_keys.tolist()])
            self._insert(missing_keys, compiled)
            targets[cache_misses] = compiled[inverse]
        return targets >> _COUNT_BITS, targets & ((1 << _COUNT_BITS) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's hash table slot by linear probing, or the first free slot if absent."""
        mask = len(self._keys) - 1
        slots = (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - mask.bit_length())
        ).view(np.int64)
        probing = np.flatnonzero(self._keys[slots] != keys)
        while len(probing):
            stored_keys = self._keys[slots[probing]]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys != _FREE)]
            slots[probing] = (slots[probing] + 1) & mask
        return slots

    def _insert(self, keys: np.ndarray, targets: np.ndarray) -> None:
        self.n_transitions += len(keys)
        if 2 * self.n_transitions > len(self._keys):
            occupied = self._keys != _FREE
            keys = np.append(keys, self._keys[occupied])
            targets = np.append(targets, self._targets[occupied])
            self._keys, self._targets = np.full(
                (2, 2 << self.n_transitions.bit_length()), _FREE
            )
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._targets[slots[inserted]] = targets[inserted]
            keys = keys[~inserted]
            targets = targets[~inserted]

    def _compile(self, key: int) -> int:
        source, symbol = divmod(key, 1 << _SYMBOL_BITS)
        char_class, piece, pending = self._states[source]
        count, char_class, piece, pending = self._split(
            char_class, piece, pending + chr(symbol)
        )
        finalized_lengths = self._certain_tokens(piece)
        state = (char_class, piece[sum(finalized_lengths) :], pending)
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state] << _COUNT_BITS | (count + len(finalized_lengths))

    def _split(
        self, char_class: str, piece: str, pending: str
    ) -> tuple[int, str, str, str]:
        """Pre-tokenize pending characters while unambiguous, counting completed pieces' tokens."""
        count = 0
        while pending:
            if pending in self._stops:
                return (
                    count + len(self._tokens(piece)) + (pending != chr(END_MARKER)),
                    "",
                    "",
                    "",
                )
            first, rest = pending[0], pending[1:]
            first_class, encoded = self._describe(first)
            if first_class != char_class:
                count = count + len(self._tokens(piece))
                char_class = ""
                piece = ""
                if pending in _CONTRACTIONS:
                    return count + len(self._tokens(pending)), "", "", ""
                if pending in self._open_contractions:
                    break
            is_space = first_class == _WHITESPACE_CLASS
            if pending in self._open_stops or (is_space and rest in self._open_stops):
                break
            char_class = first_class
            if is_space and rest not in self._stops:
                next_class = self._describe(rest[0])[0]
                if next_class != _WHITESPACE_CLASS:
                    # Split off the last whitespace before a word; a plain space prefixes the word.
                    count = count + len(self._tokens(piece))
                    piece = ""
                    char_class = next_class if first == " " else ""
            piece, pending = piece + encoded, rest
        return count, char_class, piece, pending

    def _describe(self, character: str) -> tuple[str, str]:
        """Return a character's class and byte-level form, using the tokenizer's Unicode tables."""
        if character not in self._characters:
            split = self._splitter.pre_tokenize_str
            char_class = next(
                candidate
                for candidate in _CHAR_CLASSES
                if len(split(candidate + character)) == 1
            )
            self._characters[character] = char_class, split(character)[0][0]
        return self._characters[character]

    def _certain_tokens(self, piece: str) -> tuple[int, ...]:
        """Return the lengths of a partial piece's leading tokens that no later input can change.

        A token extending past the piece can start only where the remaining suffix is a token
        prefix, and the text before it is merged independently. The common prefix of these
        candidate tokenizations is therefore final.
        """
        ends = [
            end for end in range(len(piece) + 1) if piece[end:] in self._open_tokens
        ]
        if not ends or ends[0] == 0:
            return ()
        return os.path.commonprefix([self._tokens(piece[:end]) for end in ends])

    def _tokens(self, piece: str) -> tuple[int, ...]:
        """Return a complete piece's token lengths, merging by lowest rank, leftmost on ties."""
        if piece not in self._merged:
            parts, get_rank = list(piece), self._ranks.get
            while len(parts) > 1:
                ranks = [get_rank(pair, _NO_MERGE_RANK) for pair in pairwise(parts)]
                best = ranks.index(min(ranks))
                if ranks[best] == _NO_MERGE_RANK:
                    break
                parts[best] += parts.pop(best + 1)
            self._merged[piece] = tuple(map(len, parts))
        return self._merged[piece]


def _proper_prefixes(strings: tuple[str, ...]) -> set[str]:
    """Return all proper prefixes of ``strings``, including the empty string."""
    return {string[:end] for string in strings for end in range(len(string))}
