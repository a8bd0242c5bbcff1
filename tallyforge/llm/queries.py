"""Queries that run the corpus operators with production settings on a dataset directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id,
embedding, label) and ``pages`` (page_id, url).
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.text import strip_text
from tallyforge.llm.decontamination import find_contamination
from tallyforge.llm.embedding_dedup import find_embedding_duplicates
from tallyforge.llm.frames import assign_fold, materialize
from tallyforge.llm.hard_negatives import mine_hard_negatives
from tallyforge.llm.jaccard_join import find_jaccard_duplicates
from tallyforge.llm.language_id import identify_languages, train_language_model
from tallyforge.llm.lm_scoring import score_documents, train_on_flagged_corpus
from tallyforge.llm.mixing import mix_sources, compute_repetition_rates
from tallyforge.llm.periodic_runs import find_periodic_runs
from tallyforge.llm.pii import TERM_KIND, sanitise
from tallyforge.llm.pii_patterns import PII_TYPES
from tallyforge.llm.quality import score_quality, train_quality_model
from tallyforge.llm.token_counts import count_tokens
from tallyforge.llm.toxicity import (
    DEFAULT_THRESHOLD,
    calibrate_thresholds,
    flag_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tallyforge.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tallyforge.operators.joins import broadcast_if_small
from tallyforge.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"

SITE_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def cross_entropy_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the good-quality set and the corpus."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    good_ids = (
        read_table(spark, sf_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
        .distinct()
    )
    flagged = docs.join(
        broadcast_if_small(good_ids.withColumn("good", F.lit(True))), "doc_id", "left"
    )
    return score_documents(docs, train_on_flagged_corpus(flagged, F.col("good")))


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each vector's near-duplicates and cluster within its label at cosine similarity 0.93."""
    return find_embedding_duplicates(read_table(spark, sf_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans of PII and revealing terms in each document, with counts by kind."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(kinds: list[str]) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return sanitise(docs).select(
        "doc_id",
        *map(count_spans, PII_TYPES),
        F.sha2(format_spans([*PII_TYPES]), 256).alias("base_sha256"),
        format_spans([*PII_TYPES, TERM_KIND]).alias("spans"),
        count_spans(TERM_KIND),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_language_model(docs.filter(assign_fold("doc_id") != 0))
    return identify_languages(docs, model).select(
        "doc_id", _is_held_out(), "lang_pred", "score"
    )


def mixed_corpus(
    spark: SparkSession,
    sf_dir: str,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Mix and shuffle the sources. Each source's weight defaults to the square root of its size."""
    docs = read_table(spark, sf_dir, "documents")
    return mix_sources(
        docs, compute_repetition_rates(docs, weights, epochs=epochs), seed
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each document's near-duplicates and cluster at Jaccard 0.75 on five-word shingles."""
    return find_jaccard_duplicates(read_table(spark, sf_dir, "documents"))


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(read_table(spark, sf_dir, "documents"), path)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's benchmark overlap (matches of ten or more words) and longest match."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    max_length = F.array_max("matches.length")
    longest_match = F.get(
        "matches", (F.array_position("matches.length", max_length) - 1).cast("int")
    )
    return find_contamination(docs, read_table(spark, sf_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(max_length, F.lit(0)).alias("longest_match"),
        longest_match["start"].alias("longest_match_start"),
        longest_match["item_id"].alias("longest_match_item"),
    )


def page_verdicts(
    spark: SparkSession, sf_dir: str, blocklist: str, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Classify each page as allowed or blocked using host rules and URL blocklist text files."""
    line = strip_text("value")
    url = F.when(line.rlike(r"^[^/?#]*://"), line).otherwise(
        F.concat(F.lit("http://"), line)
    )
    blocklist_urls = (
        spark.read.text(blocklist)
        .filter(~line.startswith("#"))
        .select(url.alias("url"))
    )
    return classify_urls(
        read_table(spark, sf_dir, "pages").select("page_id", "url"),
        blocklist_urls,
        rules,
    )


def apply_site_rules(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Classify each page using ``SITE_RULES`` and a URL blocklist DataFrame."""
    classified = classify_urls(pages.select("page_id", "url"), blocklist, SITE_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "listed")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out one of five folds."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").filter(assign_fold("doc_id") != 0)
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select("doc_id", _is_held_out(), "score", "predicted")


def hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine (anchor, positive, negative) triplets whose negative scores 50-95% of the positive."""
    return mine_sampled_anchors(read_table(spark, sf_dir, "embeddings"))


def mine_sampled_anchors(embeddings: DataFrame) -> DataFrame:
    """Compute :func:`hard_negatives` for a DataFrame, using ids divisible by 50 as anchors."""
    return mine_hard_negatives(embeddings, F.col("vec_id") % 50 == 0)


def periodic_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's run count, longest run, and digests of its runs and collapsed text."""
    return summarise_runs(read_table(spark, sf_dir, "documents"))


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Compute :func:`periodic_runs` for a DataFrame of documents."""

    def format_run(run: Column) -> Column:
        return F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])

    longest_position = F.array_position("runs.length", F.array_max("runs.length"))
    longest_run = F.get("runs", (longest_position - 1).cast("int"))
    with_runs = find_periodic_runs(docs.select("doc_id", "text")).withColumn(
        "longest", longest_run
    )
    return with_runs.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document toxicity, holding out one of three folds from training and calibration."""
    docs = read_table(spark, sf_dir, "documents")
    fold = assign_fold("doc_id", 3)
    labels = read_table(spark, sf_dir, "labels").filter(fold != 1)
    scored = score_toxicity(docs, train_toxicity_model(docs, labels))
    scored = materialize(scored.select("doc_id", "lang", "score"), "toxicity")
    return flag_toxic(scored, calibrate_thresholds(scored, labels)).select(
        "doc_id",
        fold.eqNullSafe(1).alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        F.col("threshold").alias("lang_threshold"),
        "flagged",
    )


def _is_held_out() -> Column:
    """Flag rows in fold 0. Rows with a null id have no fold and are not held out or trained on."""
    return assign_fold("doc_id").eqNullSafe(0).alias("held_out")
