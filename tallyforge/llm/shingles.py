"""Build word shingle sets for documents and index them to find near-duplicate candidates.

Each shingle is identified by a 64-bit hash of its words, and each set by a 128-bit digest.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.series import cumulative_window
from tallyforge.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    to_list_array,
    ranges,
    reduce_rows,
    run_start_mask,
    mix64,
)
from tallyforge.llm.frames import row_key, materialize
from tallyforge.llm.texts import NOT_SPACE, flat_map_blocks, map_texts, split_words
from tallyforge.operators.joins import broadcast_if_small, lookup_join

DIGEST_COLUMNS = ["digest_high", "digest_low"]

_DIGEST_SCHEMA = "digest_high long, digest_low long"


class SimilarityConfig(NamedTuple):
    """Shingle size in ``words``, and the minimum Jaccard similarity for a match in ``percent``."""

    words: int = 5
    percent: int = 75

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between matching sets."""
        return 1 - self.percent / 100

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles a set of each size must share with a match."""
        return (sizes * self.percent + 99) // 100


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts), NOT_SPACE)
    n_words = np.diff(words.bounds)
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], shingle_size), 0
    )
    window_hashes = padded_hashes[:-shingle_size].copy()
    for shift in range(1, shingle_size):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded_hashes[shift : shift - shingle_size]
    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    starts = words.bounds[:-1] + shingle_size * np.arange(len(texts))
    shingles = mix64(window_hashes[ranges(starts, counts)]).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(
        reduce_rows(distinct_mask, offsets)
    )


def fingerprint_documents(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return a narrow row per document with its ``key`` and its shingle set's size and digest."""

    def compute_fingerprints(texts: pa.Array) -> dict[str, np.ndarray]:
        shingles, offsets = shingle_sets(texts, similarity.words)
        sizes = np.diff(offsets)
        min_margin = _probe_margins(similarity.least_overlap(sizes), similarity)
        spare_probes = _probe_sizes(sizes, similarity) - min_margin
        return {
            **_compute_digests(shingles, offsets),
            "n_shingles": sizes,
            "spare_probes": spare_probes,
        }

    fingerprint = map_texts(
        text_col,
        compute_fingerprints,
        f"{_DIGEST_SCHEMA}, n_shingles long, spare_probes long",
    )
    keyed = docs.select(
        row_key(id_col, text_col).alias("key"), fingerprint.alias("set")
    )
    return materialize(keyed.select("key", "set.*"), "shingled-documents")


def deduplicate_shingle_sets(
    docs: DataFrame,
    fingerprints: DataFrame,
    similarity: SimilarityConfig,
    text_col: str,
) -> DataFrame:
    """Assign a ``node`` id to each distinct non-empty set and flag sets that cannot have a match.

    Uses prefix filtering: each set's probes are its lowest hashes, as many as a matching set could
    be missing plus a margin. Matching sets therefore share at least as many probes as the smaller
    margin. A set that shares fewer with the whole corpus, as most do, is flagged ``alone`` and
    excluded from further comparison.
    """

    def extract_probes(texts: pa.Array) -> dict[str, np.ndarray]:
        shingles, offsets = shingle_sets(texts, similarity.words)
        n_probes = _probe_sizes(np.diff(offsets), similarity)
        set_digests = np.repeat(
            _compute_digests(shingles, offsets)["digest_high"], n_probes
        )
        return {
            "shingle": shingles[ranges(offsets[:-1], n_probes)],
            "owner": set_digests,
        }

    unshared_counts = (
        flat_map_blocks(docs, text_col, extract_probes, "shingle long, owner long")
        .groupBy("shingle")
        .agg(F.min("owner").alias("digest_high"), F.max("owner").alias("last_owner"))
        .filter("digest_high = last_owner")
        .groupBy("digest_high")
        .agg(F.count("*").alias("unshared"))
    )
    sets = (
        fingerprints.filter("n_shingles > 0")
        .groupBy(*DIGEST_COLUMNS, "n_shingles", "spare_probes")
        .agg(
            F.count("*").alias("copies"),
            F.min("key.id").alias("first_id"),
            F.min("key").alias("key"),
        )
        .join(unshared_counts, "digest_high", "left")
        .withColumn("alone", F.coalesce("unshared", F.lit(0)) > F.col("spare_probes"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    return materialize(sets.drop("unshared", "spare_probes"), "shingle-sets")


def load_shingles(
    docs: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each set's ``node``, ``copies`` and ``shingles``, using a representative document."""

    def compute_shingles(texts: pa.Array) -> dict[str, pa.Array]:
        return {"shingles": to_list_array(*shingle_sets(texts, similarity.words))}

    texts = (
        docs.select(
            row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
        )
        .join(broadcast_if_small(sets.select("key", "node", "copies")), "key")
        .select("node", "copies", "text")
        .distinct()
    )
    shingles = map_texts("text", compute_shingles, "shingles array<long>")["shingles"]
    return materialize(
        texts.select("node", "copies", shingles.alias("shingles")), "shingles"
    )


def rare_passages(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the rarest passages per ``node``, enough that matching sets share at least one.

    A ``passage`` groups all shingles that occur in exactly the same sets, and ``holders`` is the
    number of those sets. Shingles unique to one set are dropped. A passage shared by many documents
    ranks among a set's most frequent, so it is only included if it makes up most of the set.

    The overlap of two sets is bounded by either set's cumulative shingle count, from its most
    frequent passage through their rarest shared passage (Xiao et al., 2008). ``reach`` is the
    largest set ``size`` for which that bound meets the threshold, so at this passage neither of two
    matching sets is larger than the other's ``reach``.
    """
    postings = sets.selectExpr(
        "node", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias("passage")
    )
    frequency_window = cumulative_window(
        Window.partitionBy("node").orderBy(F.desc("holders"), "passage")
    )
    max_match_size = F.expr(
        f"overlap * {100 + similarity.percent} div {similarity.percent} - size"
    )
    passages = (
        lookup_join(postings, shingle_stats.filter("holders > 1"), ["shingle"])
        .filter(F.col("holders").isNotNull())
        .groupBy("node", "size", "passage", "holders")
        .count()
        .withColumn("overlap", F.sum("count").over(frequency_window))
        .filter(
            100 * F.col("overlap") >= similarity.percent * F.col("size").cast("long")
        )
    )
    return materialize(
        passages.withColumn("reach", max_match_size).drop("count", "overlap"),
        "rare-passages",
    )


def _compute_digests(
    shingles: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    rehashed = mix64(shingles.view(np.uint64)).view(np.int64)
    return dict(
        zip(
            DIGEST_COLUMNS,
            (reduce_rows(shingles, offsets), reduce_rows(rehashed, offsets)),
        )
    )


def _probe_margins(sizes: np.ndarray, similarity: SimilarityConfig) -> np.ndarray:
    return (similarity.least_overlap(sizes) + 5) // 6


def _probe_sizes(sizes: np.ndarray, similarity: SimilarityConfig) -> np.ndarray:
    return sizes - similarity.least_overlap(sizes) + _probe_margins(sizes, similarity)
