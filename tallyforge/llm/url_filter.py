"""URL filtering with host and path allow/block rules and a large blocklist of individual URLs.

Uses only built-in Spark functions, so no Python runs on the executors.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.frames import carried, restore_columns, materialize
from tallyforge.llm.texts import text_or_empty

ALLOW, BLOCK = "allow", "block"

# Each Bloom filter block is one cache line of eight 64-bit words; a URL sets one bit per word.
_BLOCK_WORDS = 8
_BLOCK_BYTES = 8 * _BLOCK_WORDS

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking query parameters, which do not affect which page a URL identifies.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|\z)"
# Percent-encoded unreserved characters (letters, digits and "-._~"), safe to decode per RFC 3986.
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
# Matches an escape, a run of characters that need escaping, a run that does not, or a bare "%".
_ESCAPE_TOKEN_PATTERN = r"%\p{XDigit}{2}|[^!-~]++|[!-$&-~]++|%"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str


class BloomFilter(NamedTuple):
    """A Bloom filter of ``n_blocks`` blocks, storing ``words`` for each non-empty ``block``."""

    blocks: DataFrame
    n_blocks: int


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(url, _URL_PARTS_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, default port, ``www.`` or ``m.`` prefix, index file, trailing
    slash, fragment and tracking parameters, and sorts the remaining parameters. Percent-encoding is
    normalized and ``.`` and ``..`` segments are resolved, so neither can bypass the blocklist.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?((www|m)\.)?|\.?(:80|:443)?\z", "")
    resolved = _resolve_segments(_normalise_escapes(url_path(url)))
    path = F.regexp_replace(resolved, r"/(index\.(html?|php))?\z", "")
    params = F.split(
        _normalise_escapes(F.regexp_extract(url, _URL_PARTS_PATTERN, 3)), "&"
    )
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.nullif(F.array_join(F.sort_array(filtered_params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def build_bloom_filter(
    urls: DataFrame, bits_per_url: int, max_bytes: int
) -> BloomFilter:
    """Build a blocked Bloom filter over the ``canonical`` column, capped at ``max_bytes``."""
    target_blocks = math.ceil(urls.count() * bits_per_url / (8 * _BLOCK_BYTES))
    n_blocks = max(1, min(target_blocks, max_bytes // _BLOCK_BYTES))
    words = F.array(*(F.bit_or(mask) for mask in _bloom_bit_masks()))
    return BloomFilter(
        urls.groupBy(_block(n_blocks)).agg(words.alias("words")), n_blocks
    )


def probe_bloom_filter(urls: DataFrame, bloom: BloomFilter) -> DataFrame:
    """Add ``possible``, which is false only if ``canonical`` is definitely not in the filter."""
    hits = (
        F.col("words")[n].bitwiseAND(mask) != 0
        for n, mask in enumerate(_bloom_bit_masks())
    )
    might_contain = reduce(
        and_, hits, F.col("words").isNotNull() & F.col("canonical").isNotNull()
    )
    keyed = urls.select("*", _block(bloom.n_blocks))
    probed = keyed.join(F.broadcast(bloom.blocks), "block", "left")
    return probed.select(*urls.columns, might_contain.alias("possible"))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    url_col: str = "url",
    bits_per_url: int = 12,
    max_filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Add each page's ``host``, ``path``, matching ``rule``, ``listed`` flag and ``verdict``.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, a
    page is blocked if it has the same canonical URL as a ``url`` in ``blocklist``, and is allowed
    otherwise.

    A broadcast Bloom filter rules out most pages map-side. Only candidate matches are shuffled
    into a hash join with the blocklist, which removes false positives. A blocklist too large for
    ``max_filter_bytes`` sends more pages to that join but does not affect the results.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed; such blocklist
    entries are ignored, as are duplicate entries. All pages are preserved, including duplicates,
    and existing output columns are overwritten. URLs are compared without truncation, and an empty
    blocklist blocks nothing.
    """
    blocked_urls = blocklist.select(
        canonical_url(text_or_empty("url")).alias("canonical")
    ).distinct()
    blocked_urls = materialize(blocked_urls, "listed-urls").dropna()
    page_url = text_or_empty(url_col)
    parsed = pages.select(
        *carried(pages),
        url_host(page_url).alias("host"),
        url_path(page_url).alias("path"),
        canonical_url(page_url).alias("canonical"),
    )
    probed = probe_bloom_filter(
        parsed, build_bloom_filter(blocked_urls, bits_per_url, max_filter_bytes)
    )
    blocklist_lookup = blocked_urls.withColumn("listed", F.lit(True)).hint(
        "shuffle_hash"
    )
    checked = probed.filter("possible").join(blocklist_lookup, "canonical", "left")
    all_pages = checked.unionByName(
        probed.filter("NOT possible"), allowMissingColumns=True
    )

    rule = _match_longest_rule(rules, F.col("host"), F.col("path"))
    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": rule["name"],
        "listed": F.col("listed").isNotNull(),
        "verdict": F.coalesce(
            rule["verdict"], F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
        ),
    }
    return all_pages.select(*restore_columns(pages, new_columns))


def _normalise_escapes(component: Column) -> Column:
    """Decode unreserved escapes, uppercase the rest, and encode spaces and non-ASCII text."""

    def normalise_token(token: Column) -> Column:
        return (
            F.when(token.rlike(_UNRESERVED_ESCAPE_PATTERN), F.url_decode(token))
            .when(token.startswith("%"), F.upper(token))
            .when(token.rlike("^[!-~]"), token)
            .otherwise(F.replace(F.url_encode(token), F.lit("+"), F.lit("%20")))
        )

    tokens = F.regexp_extract_all(component, F.lit(_ESCAPE_TOKEN_PATTERN), 0)
    return F.array_join(F.transform(tokens, normalise_token), "")


def _resolve_segments(path: Column) -> Column:
    """Remove empty and ``.`` segments, and resolve each ``..`` to the parent path."""

    def append_to_parent(acc: Column, suffix: Column) -> Column:
        return F.concat(F.regexp_replace(acc, r"/[^/]*+\z", ""), suffix)

    cleaned_path = F.regexp_replace(path, r"/\.?(?=/)|/\.\z", "")
    return F.aggregate(
        F.split(cleaned_path, r"/\.\.(?=/|\z)"), F.lit(""), append_to_parent
    )


def _block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("canonical"), n_blocks).alias("block")


def _bloom_bit_masks() -> list[Column]:
    """Return a single-bit mask per block word, each selected by six bits of a second hash."""
    second_hash = F.xxhash64(F.lit(1), "canonical")
    bit_positions = (
        F.shiftright(second_hash, 6 * n).bitwiseAND(63) for n in range(_BLOCK_WORDS)
    )
    one = F.lit(1).cast("long")
    return [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    ]


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule's verdict is {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}"
        )
    schema = "struct<name: string, verdict: string>"
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)).cast(schema),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*matches, F.lit(None).cast(schema))
