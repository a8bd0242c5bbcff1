"""Reference DuckDB SQL that computes the expected results for tests of the exact corpus queries.

The statements enumerate all linked pairs and assume unique ids, so they suit only small tables.
"""

from string import ascii_lowercase, ascii_uppercase

from tallyforge.llm.queries import SITE_RULES

_COMPONENTS_CTE = """
reached AS (
    SELECT a, b FROM links
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a
),
components AS (SELECT a, min(b) AS least FROM reached GROUP BY a),
degrees AS (SELECT a, count(*) AS degree FROM links GROUP BY a)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT one.vec_id AS a, other.vec_id AS b
    FROM usable AS one JOIN usable AS other ON one.label = other.label
    WHERE one.vec_id <> other.vec_id
      AND if(len(one.v) = len(other.v), list_cosine_similarity(one.v, other.v), 0) >= 0.93
),
{_COMPONENTS_CTE}
SELECT vec_id, coalesce(degree, 0) AS n_links, coalesce(least, vec_id) AS component_id,
       component_id = vec_id AS kept
FROM embeddings LEFT JOIN (components JOIN degrees USING (a)) ON a = vec_id
"""

_LOWERCASE_EXPR = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

NEAR_COPY_GROUPS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_EXPR}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT doc_id, unnest(list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, 1) + 1)]
    )) AS shingle
    FROM split WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM sized AS one JOIN sized AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
{_COMPONENTS_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(least, doc_id) AS component_id,
       coalesce(degree, 0) AS n_links
FROM documents
LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
LEFT JOIN (components JOIN degrees USING (a)) ON a = doc_id
"""

_WORDS_EXPR = (
    rf"regexp_extract_all({_LOWERCASE_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS_EXPR} AS words, least(len(words), 10) AS width
    FROM benchmark WHERE width > 0
),
docs AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
item_windows AS (
    SELECT item, width, unnest(range(len(words) - width + 1)) AS item_start,
           unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS passage
    FROM items
),
doc_windows AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
           unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM docs)
),
occurrences AS (
    SELECT *, start - item_start AS shift,
           start - row_number() OVER (PARTITION BY doc_id, item, shift ORDER BY start) AS run
    FROM doc_windows JOIN item_windows USING (passage)
),
matches AS (
    SELECT doc_id, item, min(start) AS first, max(start + width) - min(start) AS length
    FROM occurrences GROUP BY doc_id, item, shift, run
),
longest AS (SELECT DISTINCT ON (doc_id) * FROM matches ORDER BY doc_id, length DESC, first, item),
hits AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(start, start + width))))) AS covered,
           list_sort(list(DISTINCT item)) AS found
    FROM occurrences GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(covered, 0) AS n_hit,
       coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       n_hit > 0 AS contaminated, coalesce(length, 0) AS longest_match,
       first AS longest_match_start, item AS longest_match_item
FROM docs LEFT JOIN hits USING (doc_id) LEFT JOIN longest USING (doc_id)
"""


def build_hard_negatives_sql(table: str) -> str:
    """Build SQL that mines triplets from an embeddings table or subquery by brute-force scoring."""
    return f"""
WITH usable AS MATERIALIZED (
    SELECT vec_id, label, [try_cast(floor(256 * x::DOUBLE) AS BIGINT) FOR x IN embedding] AS v
    FROM {table}
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS MATERIALIZED (
    SELECT anchor.vec_id AS anchor_id, other.vec_id AS id, anchor.label = other.label AS alike,
           coalesce(list_sum([x[1] * x[2] FOR x IN list_zip(anchor.v, other.v)]), 0)::BIGINT
               AS score
    FROM usable AS anchor JOIN usable AS other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 50 = 0
),
positives AS (
    SELECT anchor_id, id AS positive_id, score AS positive_score FROM scores WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5
)
SELECT anchor_id, positive_id,
       (row_number() OVER best_first)::INT AS rank,
       id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scores USING (anchor_id)
WHERE NOT alike AND 100 * score BETWEEN 50 * positive_score AND 95 * positive_score
WINDOW best_first AS (PARTITION BY anchor_id, positive_id ORDER BY score DESC, id)
QUALIFY rank <= 3
"""


HARD_NEGATIVES = build_hard_negatives_sql("embeddings")


def build_url_verdicts_sql(is_listed: str) -> str:
    """Build SQL for each page's verdict, given a blocklist predicate on ``host`` and ``path``."""
    return f"""
WITH rules (ruling, domain, prefix) AS (VALUES {", ".join(map(str, map(tuple, SITE_RULES)))}),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     '{ascii_uppercase}', '{ascii_lowercase}') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT DISTINCT ON (page_id) page_id, host, path, domain || prefix AS rule,
       coalesce(ruling, if({is_listed}, 'block', 'allow')) AS verdict, {is_listed} AS listed
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
ORDER BY page_id, len(rule) DESC
"""
