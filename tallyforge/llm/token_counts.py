"""Exact token counting with a compiled transducer, without materializing the tokens.

Texts are split into fixed-length chunks regardless of token boundaries. All chunks in a block run
through the transducer in parallel, each from every possible exit state of the previous chunk.
This gives each chunk a map from entry state to exit state and token count. Map composition is
associative, so a prefix scan combines the maps in a logarithmic number of steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.arrays import lengths_to_offsets
from tallyforge.llm.texts import code_points, map_texts, text_or_empty
from tallyforge.llm.transducer import (
    END_MARKER,
    START_STATE,
    MergeRules,
    Transducer,
    read_merge_rules,
)

CHUNK_CHARS = 128

# To bound memory use, a worker resets its transducer once it exceeds this many transitions.
MAX_CACHED_TRANSITIONS = 1_000_000


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 1024, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer_file`` is a byte-level BPE tokenizer in the ``tokenizers`` JSON format. It is read
    on the driver, and only its merge rules are broadcast. Counts match that library's output
    without added BOS or EOS tokens; a special token within a text counts as one token.

    Null and empty texts count as 0, and long texts are never truncated. All rows are preserved,
    including duplicates, and existing output columns are overwritten. No shuffle is required.
    """
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        {"rules": tuple(read_merge_rules(tokenizer_file))}
    )

    def count_block(texts: pa.Array) -> dict[str, np.ndarray]:
        # Workers retain broadcast values across tasks, so compiled transitions are reused too.
        cache = broadcast_cache.value
        if (
            "machine" not in cache
            or cache["machine"].n_transitions > MAX_CACHED_TRANSITIONS
        ):
            cache["machine"] = Transducer(MergeRules(*cache["rules"]))
        return {"n": count_block_tokens(cache["machine"], texts)}

    n_tokens = map_texts(text, count_block, "n long")["n"]
    n_bytes = F.octet_length(text_or_empty(text)).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": n_tokens, "over_limit": n_tokens > limit}
    )


def count_block_tokens(
    transducer: Transducer, texts: pa.Array, chunk_chars: int = CHUNK_CHARS
) -> np.ndarray:
    """Count each text's tokens, padding its last chunk with end markers that reset the state."""
    points, offsets = code_points(texts)
    lengths = np.diff(offsets)
    n_chunks = lengths // chunk_chars + 1
    text_and_pad_lengths = np.column_stack(
        [lengths, n_chunks * chunk_chars - lengths]
    ).ravel()
    symbols = np.full(n_chunks.sum() * chunk_chars, END_MARKER, np.uint32)
    symbols[np.repeat(np.tile([True, False], len(texts)), text_and_pad_lengths)] = (
        points
    )
    chunks = symbols.reshape(-1, chunk_chars)
    totals = _prefix_scan(*_build_state_maps(transducer, chunks), len(chunks))
    return np.diff(totals[lengths_to_offsets(n_chunks)])


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the successor and emitted token count for each (chunk, state) entry.

    Each chunk is evaluated from the start state and from every exit state of the previous chunk.
    States converge at word boundaries, so two entries per chunk are almost always enough. Only
    reachable entries are stored, and results are memoized across identical chunks.
    """
    n_chunks = len(chunks)
    content_ids = pd.factorize(np.array([chunk.tobytes() for chunk in chunks], object))[
        0
    ]
    first_occurrence = np.unique(content_ids, return_index=True)[1][content_ids]
    cache: dict[int, tuple[int, int]] = {}
    frontier = list(range(START_STATE * n_chunks, (START_STATE + 1) * n_chunks))
    entry_ids, successors, counts = {}, [], []
    while frontier:
        entry_ids.update(
            zip(frontier, range(len(entry_ids), len(entry_ids) + len(frontier)))
        )
        states, positions = np.divmod(frontier, n_chunks)
        cache_keys = (states * n_chunks + first_occurrence[positions]).tolist()
        if missing_keys := [
            key for key in dict.fromkeys(cache_keys) if key not in cache
        ]:
            states, chunk_ids = np.divmod(missing_keys, n_chunks)
            cache.update(
                zip(
                    missing_keys, _run_transducer(transducer, states, chunks[chunk_ids])
                )
            )
        exit_states, emitted = zip(*map(cache.get, cache_keys))
        next_entries = (
            np.array(exit_states) * n_chunks + (positions + 1) % n_chunks
        ).tolist()
        successors += next_entries
        counts += emitted
        frontier = [
            entry for entry in dict.fromkeys(next_entries) if entry not in entry_ids
        ]
    return np.array([entry_ids[entry] for entry in successors]), np.array(counts)


def _run_transducer(
    transducer: Transducer, states: np.ndarray, chunks: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Run each chunk from its entry state and return (exit state, token count) pairs."""
    emitted = np.zeros(len(chunks), np.int64)
    for symbols in np.ascontiguousarray(chunks.T):
        states, counts = transducer.step(states, symbols)
        emitted += counts
    return zip(states.tolist(), emitted.tolist())


def _prefix_scan(
    successors: np.ndarray, counts: np.ndarray, n_chunks: int
) -> np.ndarray:
    """Return the cumulative token count at every chunk boundary, starting from the first entry.

    Each iteration composes every map with its successor, doubling the number of chunks it spans.
    """
    entries, totals = np.zeros((2, 1), np.int64)
    while len(totals) <= n_chunks:
        totals = np.append(totals, totals + counts[entries])
        entries = np.append(entries, successors[entries])
        counts = counts + counts[successors]
        successors = successors[successors]
    return totals
