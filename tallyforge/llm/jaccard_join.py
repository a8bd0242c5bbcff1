"""Near-duplicate detection using an exact metric-space similarity join on word shingles.

1. Identical shingle sets are deduplicated into one node, and sets that overlap too little with the
   rest of the corpus to match anything are pruned (:mod:`tallyforge.llm.shingles`).
2. Pivots partition the remaining sets into Voronoi regions with boundary windows. Oversized regions
   are split again, and an exact join runs within each region (:mod:`tallyforge.llm.voronoi`).
3. The connected components found in each region are merged (:mod:`tallyforge.llm.components`).

No step samples or truncates the data, or enumerates all pairs within a duplicate group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm import shingles, voronoi
from tallyforge.llm.components import merge_link_stats
from tallyforge.llm.frames import (
    carried,
    restore_columns,
    row_key,
    materialize,
    materialize_with_cleanup,
)
from tallyforge.llm.shingles import DIGEST_COLUMNS, SimilarityConfig
from tallyforge.operators.joins import broadcast_if_small, lookup_join


def find_jaccard_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text: str = "text",
    region_load: int = voronoi.MAX_REGION_LOAD,
) -> DataFrame:
    """Return each document's id, ``n_shingles``, ``component_id`` and ``n_links``.

    Two rows are linked if their Jaccard similarity is at or above the threshold. ``n_links`` is the
    number of other rows directly linked to the document, and ``component_id`` is the minimum id in
    its connected component, including its own. ``region_load`` limits the number of shingles a task
    compares at once without affecting results.

    Text that is null or has no words produces no shingles and no links. Repeated rows are treated
    like any other duplicates. Rows with the same id but different text are separate documents. Rows
    with a null id are included, and ``component_id`` is null only if every id in the group is null.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    groups = _build_duplicate_groups(docs, config, id_col, text, region_load)
    return groups.select(
        F.col("key.id").alias(id_col), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text: str = "text",
    region_load: int = voronoi.MAX_REGION_LOAD,
) -> DataFrame:
    """Keep exactly one row with the minimum id from each :func:`find_jaccard_duplicates` group.

    Rows are returned unchanged. Rows without words form singleton groups, so all are retained.
    """
    members = (
        _build_duplicate_groups(docs, config, id_col, text, region_load)
        .filter("n_links > 0")
        .groupBy("root", "key")
        .agg(F.count("*").alias("repeats"))
    )
    members = materialize(members, "near-copies")
    id_nulls_last = F.struct(F.col("key.id").isNull(), "key")
    canonical_keys = members.groupBy("root").agg(
        F.min_by("key", id_nulls_last).alias("keeper")
    )
    duplicate_keys = lookup_join(members, canonical_keys, ["root"]).filter(
        "key <> keeper OR repeats > 1"
    )
    duplicate_keys = broadcast_if_small(
        duplicate_keys.select("key", F.expr("key = keeper AS stays"))
    )

    keyed_docs = docs.select(row_key(id_col, text).alias("key"), *carried(docs))
    canonical_docs = keyed_docs.join(
        duplicate_keys.filter("stays"), "key", "left_semi"
    ).dropDuplicates(["key"])
    return (
        keyed_docs.join(duplicate_keys, "key", "left_anti")
        .union(canonical_docs)
        .select(*restore_columns(docs))
    )


def _build_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig, id_col: str, text: str, region_load: int
) -> DataFrame:
    if config.words < 1 or not 0 < config.percent <= 100:
        raise ValueError(
            f"{config} needs at least one word, and a percentage from 1 to 100"
        )
    fingerprints = shingles.fingerprint_documents(docs, config, id_col, text)

    def join_shingle_sets() -> DataFrame:
        nodes = shingles.deduplicate_shingle_sets(docs, fingerprints, config, text)
        shingle_sets = shingles.load_shingles(
            docs, nodes.filter("NOT alone"), config, id_col, text
        )
        regions = voronoi.assign_initial_regions(
            shingle_sets, shingles.rare_passages(shingle_sets, config), config
        )
        regions = voronoi.split_regions(regions, shingle_sets, config, region_load)
        groups = merge_link_stats(
            nodes, voronoi.join_regions(regions, shingle_sets, config, region_load)
        )
        return groups.select(*DIGEST_COLUMNS, "root", "component_id", "n_links")

    components = materialize_with_cleanup(
        docs.sparkSession, "groups", join_shingle_sets
    )
    return lookup_join(fingerprints, components, DIGEST_COLUMNS).withColumns(
        {
            "component_id": F.coalesce("component_id", "key.id"),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )
