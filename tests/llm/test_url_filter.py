"""Test URL rules against hand-written cases, and the Bloom filter and its join against a set."""

import posixpath
import random
from collections import Counter
from itertools import product
from urllib.parse import quote

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyforge.llm import expected_sql, queries
from tallyforge.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    build_bloom_filter,
    canonical_url,
    classify_urls,
    probe_bloom_filter,
)
from tests.comparison import assert_matches_sql
from tests.helpers import evaluate_expression, get_executed_plan, table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    with_conflicting_columns,
)

# All URLs in this module are synthetic test data.
RULES = [
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(BLOCK, "b.test", "/"),
    Rule(ALLOW, "test", "/ab"),
]


def make_urls_df(spark, urls):
    return table(spark, "url string", [(url,) for url in urls])


def make_numbered_urls_df(spark, stop, step=1, name="url"):
    url = F.format_string("http://a.test/%d", "id")
    return spark.range(0, stop, step).withColumn(name, url)


def test_equivalent_urls_share_a_canonical_url(spark):
    variants = [
        "http://example.com/A?a=1&b=2",
        "HTTPS://user@WWW.Example.com.:443//A/?b=2&utm_source=x&&a=1#top",
        "ftp://m.example.com:80/A/index.html?a=1&ref&b=2",
    ]
    others = [
        "http://example.com",
        "x://example.com:8080/a?refresh",
        "example.com/a",
        "file:///a",
    ]
    actual = evaluate_expression(
        spark, "string", variants + others, canonical_url(F.col("x"))
    )
    assert actual[:3] == ["example.com/A?a=1&b=2"] * 3
    assert actual[3:] == ["example.com", "example.com:8080/a?refresh", None, None]


def test_percent_encoding_is_normalized_and_reserved_characters_stay_encoded(spark):
    cases = {
        f"/a%{byte:02x}": "/a" + quote(bytes([byte]), safe="") for byte in range(256)
    }
    cases |= {
        "/é 😀+": "/%C3%A9%20%F0%9F%98%80+",
        "/100%/%zz/%2561": "/100%/%zz/%2561",
        "/x/%2e%2E/%61ds?%75tm_source=1&q=%26é": "/ads?q=%26%C3%A9",
    }
    urls = [f"http://a.test{path}" for path in cases]
    actual = evaluate_expression(spark, "string", urls, canonical_url(F.col("x")))
    assert actual == [f"a.test{path}" for path in cases.values()]


def test_dot_segments_resolve_like_posix_paths(spark):
    paths = list(map("/".join, product(["a", "..b", "...", "..", ".", ""], repeat=4)))
    urls = [f"http://a.test/{path}" for path in paths]
    actual = evaluate_expression(spark, "string", urls, canonical_url(F.col("x")))
    assert actual == [
        "a.test" + posixpath.normpath(f"/./{path}").rstrip("/") for path in paths
    ]


def test_rules_override_blocklist_and_edge_cases_are_classified(spark):
    long_path = "/" + "x/" * 200_000
    cases = [
        (
            "http://A.Example.ORG/en/12?q#f",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", ALLOW),
        ("http://myexample.org/en/1", "myexample.org", "/en/1", "org/", ALLOW),
        ("http://org/listed", "org", "/listed", "org/", ALLOW),
        ("http://example.org?to=/en/1", "example.org", "", None, ALLOW),
        ("http://example.org:80/en/1", "example.org:80", "/en/1", None, ALLOW),
        ("http://b.test/ab", "b.test", "/ab", "b.test/", BLOCK),
        ("://É.net/a://b#c?d", "É.net", "/a://b", None, ALLOW),
        *[("https://www.c.test/listed/#x", "www.c.test", "/listed/", None, BLOCK)] * 2,
        ("https://c.test/listed?page=2", "c.test", "/listed", None, ALLOW),
        (f"http://c.test{long_path}", "c.test", long_path, None, BLOCK),
        *[(url, "", "", None, ALLOW) for url in (None, "", "c.test/listed")],
    ]
    blocklist = ["http://c.test/listed"] * 2 + [
        "http://org/listed",
        cases[-4][0],
        None,
        "",
        "c.test",
    ]
    pages_df = with_conflicting_columns(
        make_urls_df(spark, [case[0] for case in cases]), "host", "canonical"
    )
    classified_df = classify_urls(
        pages_df, with_conflicting_columns(make_urls_df(spark, blocklist)), RULES
    )
    assert collect_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == Counter(cases)
    assert_conflicting_columns_preserved(classified_df.collect())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = build_bloom_filter(
        make_numbered_urls_df(spark, 50_000, 10, "canonical"), 12, 1 << 20
    )
    probed_df = probe_bloom_filter(
        make_numbered_urls_df(spark, 50_000, name="canonical"), bloom
    )
    hit_counts = dict(
        probed_df.filter("possible").groupBy(F.col("id") % 10 == 0).count().collect()
    )
    assert hit_counts[True] == 5000
    assert 0 < hit_counts[False] < 0.01 * 45_000


@pytest.mark.parametrize("max_filter_bytes", [64, 1 << 20])
def test_join_removes_false_positives_without_python_udfs(spark, max_filter_bytes):
    pages_df = make_numbered_urls_df(spark, 20_000)
    blocklist_df = make_numbered_urls_df(spark, 30_000, 7)
    classified_df = classify_urls(
        pages_df, blocklist_df, max_filter_bytes=max_filter_bytes
    )
    blocked_ids = [row.id for row in classified_df.collect() if row.verdict == BLOCK]
    assert (classified_df.count(), sorted(blocked_ids)) == (
        20_000,
        list(range(0, 20_000, 7)),
    )
    plan = get_executed_plan(classified_df)
    assert "ShuffledHashJoin" in plan and "Python" not in plan and "InArrow" not in plan


def test_empty_inputs_block_nothing_and_unknown_verdict_raises(spark):
    page_df = make_urls_df(spark, ["http://a.test/"])
    empty_df = make_urls_df(spark, [])
    assert classify_urls(page_df, empty_df).first().verdict == ALLOW
    assert classify_urls(empty_df, page_df, RULES).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(page_df, empty_df, [Rule("deny", "test", "/")])


def test_blocklist_matches_only_listed_pages_across_url_variants(spark, tmp_path):
    rng = random.Random(0)

    def make_url_variant(host, directory, page_number):
        prefix = rng.choice(["http://", "HTTPS://www.", "ftp://m."])
        digits = "".join(
            rng.choice([digit, f"%3{digit}"]) for digit in str(page_number)
        )
        suffix = rng.choice(["", "/", "/index.html", "/x/..", "?utm_term=a", "#top"])
        return (
            f"{prefix}{rng.choice([host, host.upper()])}/{directory}/{digits}{suffix}"
        )

    hosts = ["a.test", "b.com", "example.org"]
    directories = ["de", "en", "es", "fr"]
    url_parts = list(product(hosts, directories, range(100)))
    rows = [
        (page_id, make_url_variant(*parts)) for page_id, parts in enumerate(url_parts)
    ]
    pages_df = table(spark, "page_id long, url string", rows)
    pq.write_table(pages_df.toArrow(), tmp_path / "pages.parquet")
    classified_df = queries.apply_site_rules(
        pages_df,
        make_urls_df(spark, [make_url_variant(*parts) for parts in url_parts[::7]]),
    )
    assert_matches_sql(
        classified_df, expected_sql.build_url_verdicts_sql("page_id % 7 = 0"), tmp_path
    )
