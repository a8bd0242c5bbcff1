"""Tests for CSV I/O, batch directories and the shared checkpoint directory."""

import csv
from datetime import date, datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyforge.sources import batches
from tallyforge.sources.csv import (
    MultilineRecordError,
    read_csv,
    read_csv_inferred,
    find_unsplittable_lines,
    write_csv,
)
from tallyforge.sources.mapping import CsvSource, read_mapped_table
from tallyforge.sources.workspace import materialize, scratch_folder, get_shared_folder
from tests.helpers import count_rows_by_batch, collect_sorted_rows, settings, table

# Strings designed to expose quoting, escaping and encoding bugs in CSV readers and writers.
EDGE_CASE_TEXTS = [
    "a,b",
    '"',
    '""',
    ' "a" ',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\r",
    "\n",
    "\t",
    " x ",
]
EDGE_CASE_TEXTS += ["#x", "\x00a", "\ufeffx", "NA", "null", "Ñ漢😀", "long " * 30_000]


def test_csv_round_trip_preserves_text_and_numbers(spark, tmp_path):
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1e21, None]
    rows = [
        (text, numbers[n % 5], text) for n, text in enumerate([*EDGE_CASE_TEXTS, None])
    ]
    df = table(spark, "first string, number double, last string", rows)
    for _ in range(2):
        write_csv(df, tmp_path)
    assert collect_sorted_rows(
        read_csv(spark, tmp_path, df.schema)
    ) == collect_sorted_rows(df)


def test_writes_standard_csv_with_empty_fields_for_nulls(spark, tmp_path):
    row = ('say "hi"', None, "", date(1871, 1, 1), datetime(2026, 3, 8, 2, 30), 2.0)
    schema = "a string, b string, c string, d date, e timestamp_ntz, f double"
    write_csv(table(spark, schema, [row]).coalesce(1), tmp_path)
    (part,) = tmp_path.glob("part-*")
    assert (
        part.read_text()
        == 'a,b,c,d,e,f\n"say ""hi""",,,1871-01-01,2026-03-08 02:30:00,2.0\n'
    )
    assert read_csv(spark, tmp_path, schema).first() == (*row[:2], None, *row[3:])


@pytest.mark.parametrize("name", ["notes.csv", "part-00000.parquet"])
def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep me")
    with pytest.raises(FileExistsError, match=name):
        write_csv(spark.range(1), tmp_path)
    assert (tmp_path / name).exists()


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,two\n"])
@pytest.mark.parametrize("single_line", [False, True])
def test_read_csv_raises_on_header_or_type_mismatch(
    spark, tmp_path, content, single_line
):
    (tmp_path / "input.csv").write_text(content)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, tmp_path, "a int, b int", single_line).collect()


def test_single_line_mode_splits_large_file_across_partitions(spark, tmp_path):
    texts = [text for text in EDGE_CASE_TEXTS[:-1] if text.splitlines() == [text]]
    rows = [(n, texts[n % len(texts)]) for n in range(30_000)] + [
        (-1, EDGE_CASE_TEXTS[-1] + '"' * 9000)
    ]
    write_csv(table(spark, "n int, text string", rows).coalesce(1), tmp_path)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        for single_line, min_partitions, max_partitions in [
            (False, 1, 1),
            (True, 10, 20),
        ]:
            df = read_csv(spark, tmp_path, "n int, text string", single_line)
            actual = collect_sorted_rows(df.withColumn("task", F.spark_partition_id()))
            assert [row[:2] for row in actual] == sorted(rows)
            assert min_partitions <= len({row[2] for row in actual}) <= max_partitions


@pytest.mark.parametrize(
    "record", ['1,"x\n2,y"', '1,"x\r2,y"', '5" disk,"x\n2,y"', " "]
)
def test_single_line_mode_raises_with_filename_on_unsplittable_record(
    spark, tmp_path, record
):
    (tmp_path / "fine.csv").write_text('a,b\n1,"x"\n')
    (tmp_path / "broken.csv").write_bytes(f"a,b\n{record}\n".encode())
    with pytest.raises(MultilineRecordError, match="broken.csv"):
        read_csv(spark, tmp_path, "a string, b string", single_line=True)


def test_find_unsplittable_lines_matches_stdlib_csv_parser(spark, tmp_path):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    (tmp_path / "lines.csv").write_text("\n".join(lines))
    expected = [line for line in lines if len(list(csv.reader([line, "next"]))) == 1]
    assert [
        row.line for row in find_unsplittable_lines(spark, tmp_path).collect()
    ] == expected


def test_schema_inference_uses_all_rows(spark, tmp_path):
    header = "whole,late.float,flag,code,day,nothing,huge,gappy,padded"
    row = "-1,1,TRUE,1,2024-01-01,,1,NA,1"
    last_row = f"+2,1e3,false,7d,2024-01-02,,{10**20},5, 1"
    (tmp_path / "input.csv").write_bytes(
        "\r\n".join([header, *[row] * 5000, last_row]).encode()
    )
    df = read_csv_inferred(spark, tmp_path, null_words=["NA"])
    assert dict(df.dtypes) == {
        "whole": "bigint",
        "late.float": "double",
        "flag": "boolean",
        "code": "string",
        "day": "string",
        "nothing": "string",
        "huge": "decimal(38,0)",
        "gappy": "bigint",
        "padded": "string",
    }
    assert df.tail(1) == [(2, 1000.0, False, "7d", "2024-01-02", None, 10**20, 5, " 1")]


def test_mapping_to_unknown_column_raises(spark):
    with pytest.raises(ValueError, match="crm_reps has no column e_mail"):
        read_mapped_table(
            spark, "crm_reps", [CsvSource("unread", columns={"e_mail": "Mail"})]
        )


def write_batch(spark, path, batch_number, **values):
    batches.write_batch(
        table(spark, "k string, v int", list(values.items())), path, batch_number
    )


def latest(spark, path):
    return collect_sorted_rows(
        batches.get_latest_rows(batches.read_batches(spark, path), ["k"])
    )


def test_later_batches_upsert_whole_rows_across_snapshots(spark, tmp_path):
    changes = [
        {"a": 1, "b": 1, None: 1},
        {"a": None, None: 2},
        {None: 3},
        {"c": 4},
        {},
        {"b": 6},
    ]
    expected = {}
    for batch_number, updates in enumerate(changes):
        batch_df = table(spark, "k string, v int", list(updates.items()))
        batches.write_batch(batch_df, tmp_path, batch_number)
        if batch_number == 3:
            batches.write_snapshot(spark, tmp_path, ["k"])
        expected |= {key: (key, value, batch_number) for key, value in updates.items()}
        assert sorted(latest(spark, tmp_path), key=str) == sorted(
            expected.values(), key=str
        )
    assert count_rows_by_batch(tmp_path) == [3, 2, 1, 1, 4, 0, 1]
    assert batches.read_batches(spark, tmp_path).count() == 4 + 0 + 1


def test_uncommitted_batches_are_ignored_and_retries_are_idempotent(spark, tmp_path):
    assert batches.get_latest_batch_number(spark, tmp_path) is None
    with pytest.raises(FileNotFoundError):
        batches.read_batches(spark, tmp_path)
    write_batch(spark, tmp_path, 1, a=1)
    write_batch(spark, tmp_path, 2, a=2)
    batches.write_snapshot(spark, tmp_path, ["k"])
    for marker in sorted(tmp_path.glob("*/_SUCCESS"))[1:]:
        marker.unlink()
    assert batches.get_latest_batch_number(spark, tmp_path) == 1
    for _ in range(2):
        write_batch(spark, tmp_path, 2, b=3)
    assert collect_sorted_rows(batches.read_batches(spark, tmp_path)) == [
        ("a", 1, 1),
        ("b", 3, 2),
    ]


def test_intermediate_results_are_stored_in_shared_folder(spark):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    initial_paths = set(shared_dir.iterdir())
    materialized_df = materialize(spark.range(5))
    with scratch_folder(spark) as scratch_uri:
        scratch_dir = Path(urlparse(scratch_uri).path)
        assert scratch_dir.parent == shared_dir and scratch_dir.is_dir()
    assert not scratch_dir.exists()
    assert set(shared_dir.iterdir()) - initial_paths
    assert materialized_df.count() == 5


def test_shared_folder_uses_session_checkpoint_dir(spark, tmp_path):
    mutable_conf = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, mutable_conf), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        materialize(spark.range(5))
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
