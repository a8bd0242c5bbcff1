"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.sources.workspace import get_shared_folder
from tests.helpers import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "id",
    "node",
    "size",
    "rate",
    "copies",
    "new",
    "block",
    "odd.name",
]

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "7", "?!", "\x00", "a", "é", "𝒳 😀", "İ ǅ ß"]

SYLLABLES = {
    "north": ["sk", "or", "vin", "tha", "kj", "eld", "run", "gå"],
    "south": ["la", "mi", "ño", "que", "ra", "bel", "ci", "tu"],
    "east": ["да", "ко", "ми", "стра", "ле", "ну", "во", "жи"],
}


def generate_text(rng: random.Random, n_words: int, lang: str = "north") -> str:
    """Generate random text in a synthetic language, with a few sentences per line."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [16, 1, 2, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that may collide with an operator's internal ones, each set to its own name."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]),
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    """Assert that the default columns added by :func:`with_conflicting_columns` are unchanged."""
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def collect_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset, ignoring order but counting duplicates."""
    return Counter(map(tuple, df.collect()))


def brute_force_components(
    ids: Sequence, is_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Return the minimum ID in each row's connected component, along with the row's degree."""
    nodes = range(len(ids))
    neighbours = [
        {other for other in nodes if other != node and is_linked(node, other)}
        for node in nodes
    ]
    results = []
    for node in nodes:
        visited, frontier = {node}, {node}
        while frontier := set().union(*(neighbours[i] for i in frontier)) - visited:
            visited |= frontier
        min_id = min((ids[i] for i in visited if ids[i] is not None), default=None)
        results.append((min_id, len(neighbours[node])))
    return results


@contextmanager
def nothing_left_of(spark: SparkSession, *secrets: str) -> Iterator[None]:
    """Assert that the block leaves part files in the shared folder and none contains a secret."""
    folder = Path(urlparse(get_shared_folder(spark)).path)
    existing_paths = set(folder.iterdir())
    yield
    part_files = [
        path
        for new_dir in set(folder.iterdir()) - existing_paths
        for path in new_dir.rglob("part-*")
    ]
    assert part_files
    for path in part_files:
        content = pq.read_table(path).to_pylist() if path.suffix else path.read_bytes()
        assert not any(
            secret.lower() in str(content).lower() for secret in secrets
        ), path
