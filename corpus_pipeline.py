"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage consumes the full output of the previous one. Results are materialized as Parquet in the
shared directory, so losing an executor only recomputes part of one stage. Every stage processes
texts without truncation, passes extra columns through, and returns empty output for empty input.

Run it with ``spark-submit corpus_pipeline.py DATA OUT``.
"""

from __future__ import annotations

import argparse
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.decontamination import remove_contaminated
from tallyforge.llm.frames import materialize, materialize_with_cleanup
from tallyforge.llm.jaccard_join import drop_near_duplicates
from tallyforge.llm.language_id import filter_by_language, train_language_model
from tallyforge.llm.mixing import mix_sources, compute_repetition_rates
from tallyforge.llm.pii import redact
from tallyforge.llm.queries import read_table
from tallyforge.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep texts that contain a letter and match a known language with probability above 0.5.

    The model is trained on the input's ``lang`` labels. If there are no labels, a warning is issued
    and every text that contains a letter is kept. Null and empty texts are dropped, and duplicate
    rows are kept or dropped together.
    """
    model = train_language_model(docs)
    if model.languages:
        return filter_by_language(docs, model)
    warnings.warn(
        "no text has a language label, so none is rejected as foreign", stacklevel=2
    )
    return docs.filter(F.col("text").rlike(r"\p{L}"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Null ids sort last, identical rows are kept once, and all texts without words are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item.

    Null and empty texts and items never match, and duplicate rows are kept or dropped together.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that reveal it, then recompute ``n_chars``.

    All rows are kept, including duplicates. A null text stays null and gets a null ``n_chars``.
    """
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_and_shuffle(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Null sources, ids and texts are treated as ordinary values, and duplicate rows are sampled
    identically. Existing ``copy``, ``n_copies`` and ``shuffle_key`` columns are overwritten.
    """
    return mix_sources(docs, compute_repetition_rates(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("mixing", mix_and_shuffle),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Output files are range-partitioned by ``shuffle_key``, in file name order.
    Intermediate results, most of which still contain PII, are deleted at the end.
    """

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_with_cleanup(spark, STAGES[-1][0], run_stages)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
