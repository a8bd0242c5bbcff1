"""Redact PII and the terms that could re-identify it.

The protected entities are the email addresses, IP addresses, card numbers and phone numbers in the
corpus. Masking an entity is not enough if a rare name next to it still identifies it. Following
C-sanitisation (Sánchez and Batet, 2016), a term's disclosure risk for an entity is their
pointwise mutual information (PMI) divided by the entity's information content, both estimated from
document frequencies. A risk of 1 means the term only occurs together with the entity.

Only built-in Spark functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.series import preceding_window, cumulative_window
from tallyforge.llm.frames import (
    carried,
    restore_columns,
    materialize,
    materialize_with_cleanup,
)
from tallyforge.llm.pii_patterns import PII_TYPES, may_contain_pii
from tallyforge.llm.texts import text_or_empty
from tallyforge.operators.joins import lookup_join, union_by_name

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}]++"

# Bin size in code points for the term-entity range join. Avoids comparing all pairs in long texts.
_POSITION_BIN_SIZE = 128


def word_stem(term: Column) -> Column:
    """Generalise a term to its first two letters followed by ``*``."""
    return F.concat(F.substring(term, 1, 2), F.lit("*"))


class RedactionPolicy(NamedTuple):
    """Thresholds for redacting a term, and the function that generalises it.

    A term reveals an entity if its disclosure risk is at least ``max_disclosure`` and the two
    either co-occur in ``min_texts`` distinct texts or are at most ``max_gap`` code points apart in
    one. Without that second condition, every rare word in a text would appear to reveal its
    entities. ``generalise`` maps a lowercase term to a more general term, or to null.
    """

    max_disclosure: float = 0.9
    min_texts: int = 3
    generalise: Callable[[Column], Column] = word_stem
    max_gap: int = 40


def sanitise(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy(), text_col: str = "text"
) -> DataFrame:
    """Add the PII ``spans`` found in each text and the ``sanitised`` text.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``replacement``. Entities are replaced by a label for their kind, such as ``[EMAIL]``. In
    documents that mention an entity, each term that reveals it becomes a span of kind ``term``.
    The term is generalised, or removed if the generalised term also reveals one of the document's
    entities. Spans are ordered by position. Overlapping entities are all listed, and are replaced
    together by the first one's label.

    Texts without entities, including null and empty texts, have no spans and are unchanged. Only
    texts that may contain PII are shuffled. All rows are preserved. Duplicate texts count towards
    the probabilities, but only once towards ``min_texts``. Existing ``spans`` and ``sanitised``
    columns are overwritten. Long texts are not truncated, and empty input returns no rows.

    Intermediate tables, which contain texts and terms, are deleted before returning. Only the spans
    remain in the shared directory, keyed by text digest.
    """
    new_columns = {name: F.col(name) for name in ("spans", "sanitised")}
    return _sanitise(docs, policy, text_col).select(*restore_columns(docs, new_columns))


def redact(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy(), text_col: str = "text"
) -> DataFrame:
    """Replace each text with its :func:`sanitise` output, preserving all rows and columns."""
    return _sanitise(docs, policy, text_col).select(
        *restore_columns(docs, {text_col: F.col("sanitised")})
    )


def _sanitise(docs: DataFrame, policy: RedactionPolicy, text_col: str) -> DataFrame:
    corpus = docs.select(
        *carried(docs),
        text_or_empty(text_col).alias("text"),
        F.col(text_col).alias("sanitised"),
    )
    is_candidate = may_contain_pii(F.col("text"))
    candidates = corpus.filter(is_candidate).withColumn(
        "key", F.unhex(F.sha2("text", 256))
    )

    def find_spans() -> DataFrame:
        texts = materialize(
            candidates.groupBy("key", "text").agg(F.count("*").alias("copies")),
            "pii-texts",
        )
        entities = materialize(_entities(texts), "pii-entities")
        revealing_terms = materialize(
            _find_revealing_terms(corpus, texts, entities, policy), "pii-terms"
        )
        return _group_spans_by_text(
            entities, _find_term_spans(texts, revealing_terms, policy)
        )

    spans = materialize_with_cleanup(docs.sparkSession, "pii-spans", find_spans)
    empty_spans = F.array().cast(spans.schema["spans"].dataType)
    with_spans = lookup_join(candidates, spans, ["key"]).withColumn(
        "spans", F.coalesce("spans", empty_spans)
    )
    redacted = with_spans.withColumn(
        "sanitised", _replace(F.col("text"), F.col("spans"))
    ).drop("key")
    unchanged = corpus.filter(~is_candidate).withColumn("spans", empty_spans)
    output_spans = F.transform("spans", lambda span: span.dropFields("reached"))
    return redacted.unionByName(unchanged).withColumn("spans", output_spans)


def _locate_matches(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return each leftmost ``match`` per ``kind``, with offsets from a running sum of lengths."""
    matches_by_kind = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.arrays_zip(
                F.transform(F.split("text", pattern), lambda gap: F.length(gap)).alias(
                    "gap"
                ),
                F.regexp_extract_all("text", F.lit(pattern), 0).alias("match"),
            ).alias("pieces"),
        )
        for kind, pattern in patterns.items()
    ]
    offset_window = cumulative_window(Window.partitionBy("key", "kind").orderBy("pos"))
    return (
        texts.select("key", "copies", F.inline(F.array(*matches_by_kind)))
        .select("key", "copies", "kind", F.posexplode("pieces"))
        .select("key", "copies", "kind", "pos", "col.*")
        .filter(F.col("match").isNotNull())
        .withColumn("end", F.sum(F.col("gap") + F.length("match")).over(offset_window))
        .withColumn("start", F.col("end") - F.length("match"))
        .drop("pos", "gap")
    )


def _entities(texts: DataFrame) -> DataFrame:
    """Return valid PII matches, with a digest of the normalised value as ``entity``."""
    normalised_values = (
        F.when(
            F.col("kind") == kind,
            F.concat(F.lit(f"{kind}:"), pii_type.entity(F.col("match"))),
        )
        for kind, pii_type in PII_TYPES.items()
    )
    matches = _locate_matches(
        texts, {kind: pii_type.pattern for kind, pii_type in PII_TYPES.items()}
    )
    digest = F.unhex(F.sha2(F.coalesce(*normalised_values), 256))
    return matches.withColumn("entity", digest).dropna(subset="entity").drop("match")


def _explode_terms(policy: RedactionPolicy) -> Column:
    """Explode ``text`` into one row per distinct term, original or generalised."""
    terms = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_TERM_PATTERN), 0)
    )

    def add_generalised_terms(original_terms: Column) -> Column:
        return F.array_union(
            original_terms,
            F.transform(original_terms, lambda term: policy.generalise(term)),
        )

    return F.explode(_evaluate_once(terms, add_generalised_terms)).alias("term")


def _find_nearby_terms(
    texts: DataFrame, entities: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Pair each ``subject`` with the original and generalised terms within ``max_gap`` of it."""

    def explode_bins(start_col: str, end_col: str) -> Column:
        first_bin, last_bin = (
            F.floor(F.col(name) / _POSITION_BIN_SIZE) for name in (start_col, end_col)
        )
        return F.explode(F.sequence(first_bin, last_bin))

    range_bounds = {
        "low": F.col("start") - policy.max_gap,
        "high": F.col("end") + policy.max_gap,
    }
    entity_ranges = entities.withColumns(range_bounds).select(
        "key", "subject", *range_bounds
    )
    words = _locate_matches(
        texts.join(entities, "key", "left_semi"), {TERM_KIND: _TERM_PATTERN}
    )
    term = F.lower("match")
    return (
        words.withColumn("stretch", explode_bins("start", "end"))
        .join(
            entity_ranges.withColumn("stretch", explode_bins("low", "high")),
            ["key", "stretch"],
        )
        .filter((F.col("end") >= F.col("low")) & (F.col("start") <= F.col("high")))
        .select(
            "subject", F.explode(F.array(term, policy.generalise(term))).alias("term")
        )
        .dropna()
        .distinct()
    )


def _find_revealing_terms(
    corpus: DataFrame, texts: DataFrame, entities: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return each original or generalised ``term`` that reveals an entity, per text ``key``."""
    mentions = entities.select("key", "copies", "entity").distinct()
    # Entities that occur in exactly the same texts have the same statistics, so treat them as one
    # subject. This avoids a cross product of entries and words on pages such as directories.
    entity_stats = mentions.groupBy("entity").agg(
        F.bit_xor(F.xxhash64("key")).alias("subject"),
        F.sum("copies").alias("with_entity"),
        (F.count("*") >= policy.min_texts).alias("recurs"),
    )
    subjects = materialize(
        lookup_join(mentions, entity_stats, ["entity"]).drop("entity").distinct(),
        "pii-subjects",
    )
    nearby = materialize(
        _find_nearby_terms(
            texts, lookup_join(entities, entity_stats, ["entity"]), policy
        ),
        "pii-nearby",
    )

    # Only nearby terms can reveal a subject in fewer than min_texts texts, so skip other pairs.
    frequent = subjects.filter("recurs").join(texts.drop("copies"), "key")
    infrequent = subjects.filter(~F.col("recurs")).join(nearby, "subject")
    cooccurrences = frequent.select(
        *subjects.columns, _explode_terms(policy)
    ).unionByName(
        infrequent.join(
            texts.select("key", _explode_terms(policy)), ["key", "term"], "left_semi"
        )
    )
    pair_counts = cooccurrences.groupBy("subject", "with_entity", "term").agg(
        F.sum("copies").alias("with_both"), F.count("*").alias("n_texts")
    )
    pair_counts = lookup_join(
        pair_counts, nearby.withColumn("is_near", F.lit(True)), ["subject", "term"]
    )
    pair_counts = pair_counts.filter(
        (F.col("n_texts") >= policy.min_texts) | F.col("is_near")
    )
    doc_frequencies = (
        corpus.select(_explode_terms(policy))
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )

    n_docs = F.lit(corpus.count())
    information_content = F.log2(n_docs / F.col("with_entity"))
    pmi = information_content + F.log2(F.col("with_both") / F.col("with_term"))
    revealing_pairs = lookup_join(pair_counts, doc_frequencies, ["term"]).filter(
        (information_content > 0) & (pmi >= policy.max_disclosure * information_content)
    )
    revealing_pairs = revealing_pairs.select(
        "subject", "term", F.lit(True).alias("reveals")
    )
    flagged = lookup_join(cooccurrences, revealing_pairs, ["subject", "term"])
    return flagged.filter("reveals").select("key", "term").distinct()


def _find_term_spans(
    texts: DataFrame, revealing_terms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return every occurrence of each text's revealing terms, with its replacement."""
    words = _locate_matches(
        texts.join(revealing_terms, "key", "left_semi"), {TERM_KIND: _TERM_PATTERN}
    )
    unsafe_terms = revealing_terms.select(
        "key", "term", F.lit(REDACTION_PLACEHOLDER)
    ).toDF("key", "broader", "instead")
    return (
        words.withColumn("term", F.lower("match"))
        .join(revealing_terms, ["key", "term"], "left_semi")
        .withColumn("broader", policy.generalise(F.col("term")))
        .join(unsafe_terms, ["key", "broader"], "left")
        .withColumn(
            "replacement",
            F.coalesce("instead", "broader", F.lit(REDACTION_PLACEHOLDER)),
        )
    )


def _group_spans_by_text(entities: DataFrame, terms: DataFrame) -> DataFrame:
    """Collect ordered ``spans`` per text; ``reached`` is the maximum end of all preceding spans."""
    labelled = entities.withColumn(
        "replacement", F.format_string("[%s]", F.upper("kind"))
    )
    fields = ["kind", "start", "end", "replacement"]
    span_window = Window.partitionBy("key").orderBy("start", F.desc("end"), "kind")
    max_previous_end = F.coalesce(
        F.max("end").over(preceding_window(span_window)), F.lit(0)
    )
    numbered_span = F.struct("place", F.struct(*fields, "reached").alias("span"))
    return (
        union_by_name(df.select("key", *fields) for df in (labelled, terms))
        .withColumns(
            {"reached": max_previous_end, "place": F.row_number().over(span_window)}
        )
        .filter((F.col("kind") != TERM_KIND) | (F.col("end") > F.col("reached")))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(numbered_span))["span"].alias("spans"))
    )


def _replace(text: Column, spans: Column) -> Column:
    """Apply the span replacements in a single pass over the text's characters."""

    def rebuild_text(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            sliced = F.transform(F.sequence(start, end - 1), lambda i: characters[i])
            return F.when(start < end, F.array_join(sliced, "")).otherwise("")

        def build_segment(span: Column) -> Column:
            return F.concat(
                slice_text(span["reached"], span["start"]), span["replacement"]
            )

        non_overlapping = F.filter(spans, lambda span: span["start"] >= span["reached"])
        segments = F.transform(non_overlapping, build_segment)
        tail = slice_text(F.array_max(spans["end"]), F.size(characters))
        return F.concat(F.array_join(segments, ""), tail)

    return F.when(
        F.size(spans) > 0, _evaluate_once(F.split(text, ""), rebuild_text)
    ).otherwise(text)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``expr``, evaluating it once however often it is used."""
    return F.transform(F.array(expr), func)[0]
