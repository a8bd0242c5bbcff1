"""Test the five pipeline stages on a synthetic corpus with a test case injected for each."""

import random

import pytest

import corpus_pipeline
from tallyforge.llm.frames import materialize
from tests.helpers import table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    assert_conflicting_columns_preserved,
    nothing_left_of,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_mixing import reference_mix


def write_corpus(spark, data_dir, rows, benchmark_texts):
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows),
        "score",
        "spans",
        "matches",
        "component_id",
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = table(
        spark, "item_id long, text string", list(enumerate(benchmark_texts))
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return docs


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        (generate_text(rng, 80, lang), lang) for lang in SYLLABLES for _ in range(20)
    ]
    texts.append((generate_text(rng, 150_000), "north"))
    rows = [
        (n, text, lang, f"site{n % 2}", len(text))
        for n, (text, lang) in enumerate(texts)
    ]
    benchmark_text = generate_text(rng, 30)
    message = generate_text(rng, 40)
    injected_texts = {
        None: generate_text(rng, 50),
        100: None,
        101: "",
        102: "12 34",
        110: texts[0][0].upper().replace("Å", "å"),
        111: f"{texts[1][0]} vin",
        120: f"{generate_text(rng, 60)} {benchmark_text}",
        130: f"{message} vin@post.test",
    }
    rows += [
        rows[5],
        *((doc_id, text, None, None, None) for doc_id, text in injected_texts.items()),
    ]
    docs = write_corpus(spark, tmp_path, rows, [benchmark_text])
    columns, expected = docs.columns, [row[:2] for row in rows]

    def exclude_ids(*ids):
        return [row for row in expected if row[0] not in ids]

    expected_builders = [
        lambda: exclude_ids(100, 101, 102),
        lambda: list(set(exclude_ids(110, 111))),
        lambda: exclude_ids(120),
        lambda: [*exclude_ids(130), (130, f"{message} [EMAIL]")],
    ]
    for (name, stage), build_expected in zip(corpus_pipeline.STAGES, expected_builders):
        docs, expected = (
            materialize(stage(spark, docs, str(tmp_path)), name),
            build_expected(),
        )
        assert docs.columns == columns
        assert sorted((row[:2] for row in docs.collect()), key=str) == sorted(
            expected, key=str
        )

    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert mixed and {row[:2] for row in mixed} <= set(expected)
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert_conflicting_columns_preserved(mixed)
    expected_mix = reference_mix(docs.select("doc_id", "text", "source").collect())
    assert [(row.doc_id, *row[-3:]) for row in mixed] == expected_mix

    with nothing_left_of(spark, "vin@post.test"):
        assert (
            corpus_pipeline.run(spark, str(tmp_path)).orderBy("shuffle_key").collect()
            == mixed
        )


def test_corpus_without_language_labels_is_kept_with_warning(spark):
    rows = [(1, "vin skor"), (2, "да"), (3, "12"), (4, None)]
    with pytest.warns(UserWarning, match="language label"):
        filtered_df = corpus_pipeline.keep_known_languages(
            spark, table(spark, DOCUMENTS_SCHEMA, rows), ""
        )
    assert [row.doc_id for row in filtered_df.collect()] == [1, 2]


@pytest.mark.filterwarnings("ignore:no text has a language label")
@pytest.mark.parametrize("rows", [[], [(None,) * 5]])
def test_empty_or_all_null_corpus_returns_empty_mix(spark, tmp_path, rows):
    docs = write_corpus(spark, tmp_path, rows, [])
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.columns == [*docs.columns, "copy", "n_copies", "shuffle_key"]
    assert mixed_df.collect() == []
