"""Utilities for processing whole texts as NumPy arrays in size-bounded blocks on executors."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    ranges,
    reduce_rows,
    mix64,
)

BLOCK_BYTES = 1 << 20

# Fixed per-row overhead, so that blocks of empty texts are also bounded in size.
_ROW_BYTES = 64

Columns = dict[str, np.ndarray | pa.Array]
BlockFunction = Callable[[pa.Array], Columns]


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` bytes; an oversized text gets its own slice.

    Unused Arrow memory is released after the last slice, since workers are reused across tasks.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    text_col: str, func: BlockFunction, schema: str, max_bytes: int = BLOCK_BYTES
) -> Column:
    """Apply ``func`` to each block of texts, returning one struct of type ``schema`` per row."""

    def to_struct_array(columns: Columns) -> pa.Array:
        return pa.record_batch(columns).to_struct_array()

    @F.arrow_udf(schema)
    def process_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_struct_array(func(texts[rows])) for rows in blocks(texts, max_bytes)]
        )

    return process_blocks(text_or_empty(text_col))


def flat_map_blocks(
    docs: DataFrame,
    text_col: str,
    func: BlockFunction,
    schema: str,
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of texts, emitting any number of rows matching ``schema``."""

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch[0], max_bytes):
                yield pa.record_batch(func(batch[0][rows]))

    return docs.select(text_or_empty(text_col).alias("text")).mapInArrow(
        process_blocks, schema
    )


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a block's concatenated UTF-8 bytes and the offsets of its texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's concatenated code points and the offsets of its texts."""
    points = np.frombuffer(utf8_bytes(texts)[0].decode().encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Map each byte value to the 1-based index of the first matching pattern, or 0 if none."""
    return bytes(
        next(
            (
                n
                for n, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([value]))
            ),
            0,
        )
        for value in range(256)
    )


NOT_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")


class Words(NamedTuple):
    """A block's words as byte ranges of ``data``, with per-text word offsets in ``bounds``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing it in 8-byte chunks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        n_chunks = (self.lengths + 7) >> 3
        offsets = 8 * ranges(0, n_chunks)
        excess_bits = 8 * np.maximum(offsets + 8 - np.repeat(self.lengths, n_chunks), 0)
        values = uint64_view[
            np.repeat(self.starts, n_chunks) + offsets
        ] << excess_bits.view(np.uint64)
        chunk_hashes = mix64(values + (offsets + 1).view(np.uint64) * GOLDEN_RATIO_64)
        return mix64(
            reduce_rows(chunk_hashes, lengths_to_offsets(n_chunks))
            + self.lengths.view(np.uint64)
        )

    def encoded(self) -> pa.DictionaryArray:
        """Dictionary-encode the block's words, giving each distinct word a collision-free index."""
        ends = self.starts + self.lengths
        offsets = np.append(np.column_stack([self.starts, ends]), len(self.data))
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(self.data)],
        )
        return words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()


def split_words(texts: pa.Array, class_table: bytes) -> Words:
    """Split texts into maximal runs of one nonzero class from :func:`build_byte_class_table`."""
    data, offsets = utf8_bytes(texts)
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[run_offsets[:-1]] != 0)
    starts = run_offsets[word_runs]
    lengths = run_offsets[word_runs + 1] - starts
    return Words(
        np.frombuffer(data, np.uint8), starts, lengths, np.searchsorted(starts, offsets)
    )
