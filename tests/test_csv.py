"""Tests for CSV field splitting, type inference and reading. All edge-case and corrupted text is synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, to_tuples, write_files
from twinarm.functions.csv_fields import (
    NULL_TOKENS,
    CsvFormat,
    column_name,
    column_names,
    split_fields,
    unquoted,
    infer_value_kind,
)
from twinarm.scratch import scratch_path
from twinarm.sources.csv_exports import (
    infer_schemas,
    read_csv,
    table_name,
    write_export,
)
from twinarm.sources.shop_exports import read_lookup_exports, read_visit_details


def as_csv(records, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    return buffer.getvalue()


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_edge_case_fields_round_trip_through_lines_and_files(
    spark, frame, tmp_path, quoting
):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices("a,\"\\ #é🙂'", k=rng.randrange(6))) for _ in range(3)]
        for _ in range(2000)
    ]
    records.append(['",' * 50_000, "", "x" * 100_000])
    text = as_csv(records, quoting)

    lines_df = frame(zip(text.splitlines()), "line string")
    assert_rows(
        lines_df.select(F.transform(split_fields(F.col("line")), unquoted)),
        zip(records),
    )

    write_files(tmp_path, {"t.csv": "a,b,c\n" + text})
    loaded_df = read_csv(spark, [f"{tmp_path}/t.csv"], "a string, b string, c string")
    assert_rows(loaded_df, [[field or None for field in record] for record in records])


def test_normalises_table_and_column_names(frame):
    assert table_name("some/where/Ab Data-v2.csv") == "ab_data_v2"
    assert [column_name(field) for field in (" User ID ", "A-b", "Größe")] == [
        "user_id",
        "a-b",
        "größe",
    ]
    headers_df = frame(
        [(' User ID ,"A-b",Größe',), ("a,",), (None,)], "line string"
    ).select(column_names(F.col("line")))
    assert to_tuples(headers_df) == [
        (["user_id", "a-b", "größe"],),
        (["a", ""],),
        (None,),
    ]


def test_types_are_inferred_from_every_value(spark, tmp_path):
    expected_types = {
        ("007", " -2 ", "NA"): "bigint",
        ("9223372036854775807", "-9223372036854775808", ""): "bigint",
        ("1", "9223372036854775808", "1.5"): "string",
        ("1", "2", "2.5"): "double",
        (".5", "1E-3", "-inf"): "double",
        ("NULL", "", "#N/A"): "double",
        ("True", "FALSE", "None"): "boolean",
        ("true", "1", "0"): "string",
        ("y", "n", "y"): "string",
        ("1d", "2d", "3f"): "string",
        ("１", "2", "3"): "string",
        ("22:11.5", "00:01.0", ""): "string",
        ("2025-01-01", "2025-01-02 10:00:00", ""): "string",
    }
    text = as_csv([range(len(expected_types)), *zip(*expected_types)])
    write_files(tmp_path, {"t.csv": text, "header only.csv": "a\n", "e.csv": ""})
    inferred_df = (
        infer_schemas(spark, str(tmp_path))
        .orderBy("file_path", "position")
        .select("column_type", "records")
    )
    assert to_tuples(inferred_df) == [
        ("string", 0),
        *((data_type, 3) for data_type in expected_types.values()),
    ]


def test_null_tokens_are_matched_exactly_whether_quoted_or_not(spark, tmp_path):
    near_misses = [" NA", "Null", "none"]
    records = [(1, token) for token in (*NULL_TOKENS, *near_misses)]
    write_files(
        tmp_path,
        {"t.csv": "id,note\n" + as_csv(records) + as_csv(records, csv.QUOTE_ALL)},
    )
    notes_df = read_csv(spark, [f"{tmp_path}/t.csv"], "note string")
    assert_rows(notes_df, zip(([None] * len(NULL_TOKENS) + near_misses) * 2))


def test_visit_details_are_read_by_column_name_and_invalid_values_become_null(
    spark, tmp_path
):
    lines = [
        "\N{ZERO WIDTH NO-BREAK SPACE}Seen At, User ID ,Load Seconds,Is Mobile,Other",
        "2025-03-09 02:30:00,1152921507646985749,1e-3,TRUE,x",
        "2025-02-30 10:00:00,1.0,inf,y,x",
        "   ",
        "2025-03-01,7",
        "2025-03-01 10:00:00,8,1,true,x,",
    ]
    write_files(tmp_path, {"v.csv": "\r\n".join(lines)})
    details_df = read_visit_details(spark, f"{tmp_path}/v.csv")
    expected = [
        (1152921507646985749, 0.001, True, datetime(2025, 3, 9, 2, 30), None),
        [None] * 5,
        [7] + [None] * 4,
    ]
    assert_rows(details_df, expected)
    assert details_df.count() == 3
    assert (
        read_visit_details(spark, f"{tmp_path}/missing.csv").dtypes == details_df.dtypes
    )


def test_lookups_use_per_export_headers_and_preserve_na_country_code(spark, tmp_path):
    files = {
        "a/countries.csv": "user_id,country\n1,NA\n2,N/A\n",
        "b [1]+%20/countries.csv/part-0": "Country,User ID,country\nUK,3,US\n",
        "b [1]+%20/countries.csv/part-1": "Country,User ID,country\nDE,4,US\n",
        "c/countries.csv": "",
        "c/countries.csv.bak": "user_id,country\n5,US\n",
    }
    write_files(tmp_path, files)
    single_file_path, multipart_path = (
        f"file:{tmp_path}/{subdir}/countries.csv" for subdir in ("a", "b [1]+%20")
    )
    expected = [
        (single_file_path, 1, "NA"),
        (single_file_path, 2, None),
        (multipart_path, 3, "UK"),
        (multipart_path, 4, "DE"),
    ]
    assert_rows(read_lookup_exports(spark, str(tmp_path)), expected)


def test_multi_line_option_allows_quoted_newlines(spark, tmp_path):
    write_files(
        tmp_path,
        {"t.csv": 'id,note\n1,"two\nlines, here"\n2\n3,"a\nb",surplus\n4,plain\n'},
    )
    df = read_csv(
        spark,
        [f"{tmp_path}/t.csv"],
        "id bigint, note string",
        CsvFormat(multi_line=True),
    )
    assert_rows(df, [(1, "two\nlines, here"), (2, None), (4, "plain")])


def test_discovers_and_reads_exports_with_hidden_paths(spark, tmp_path):
    names = [
        "_extra.csv",
        ".dot.csv",
        "_old/t.csv",
        ".older/_t.csv",
        "part-1/part-2/t.csv",
    ]
    write_files(
        tmp_path,
        {
            **dict.fromkeys([*names, "_parts.csv/part-0"], "a\n1\n"),
            "_parts.csv/_SUCCESS": "",
        },
    )
    inferred_df = infer_schemas(spark, str(tmp_path)).select("file_path", "records")
    assert_rows(
        inferred_df, [(f"file:{tmp_path}/{name}", 1) for name in (*names, "_parts.csv")]
    )


@pytest.mark.parametrize("multi_line", [False, True])
def test_skips_whitespace_only_lines(spark, tmp_path, multi_line):
    write_files(tmp_path, {"t.csv": 'a,b\n\n  \n\t\n" "\n,\n'})
    df = read_csv(
        spark, [f"{tmp_path}/t.csv"], "a string", CsvFormat(multi_line=multi_line)
    )
    assert_rows(df, [(" ",), (None,)])


def test_single_column_export_preserves_null_and_whitespace_values(
    spark, frame, tmp_path
):
    values = [(None,), (" ",), ("a",), ("\r\n",)]
    write_export(frame(values, "note string").coalesce(1), f"{tmp_path}/t.csv")
    assert_rows(
        read_csv(
            spark, [f"{tmp_path}/t.csv"], "note string", CsvFormat(multi_line=True)
        ),
        values,
    )


@pytest.mark.parametrize("multi_line", [False, True])
def test_reads_hidden_files_in_place(spark, tmp_path, multi_line):
    single_files = [
        "_x.csv",
        "_X.CSV",
        ".a b+%20[1]{é}.c v%",
        "y.csv._COPYING_",
        "plain.csv",
    ]
    part_files = ["parts.csv/_part-0", "parts.csv/part-1"]
    write_files(
        tmp_path,
        {name: f"name\n{name}\n" for name in single_files + part_files}
        | {"parts.csv/_empty": ""},
    )
    paths = [f"{tmp_path}/{name}" for name in (*single_files, "parts.csv")]
    df = read_csv(
        spark,
        paths,
        "name string",
        CsvFormat(multi_line=multi_line),
        path_column="path",
    )
    assert_rows(
        df,
        [
            (f"file:{tmp_path}/{name.partition('/')[0]}", name)
            for name in single_files + part_files
        ],
    )
    scratch_dir = Path(urlparse(scratch_path(spark, "probe")).path).parent
    assert not list(scratch_dir.rglob("*_x.csv"))


def test_infer_value_kind_distinguishes_typed_values_from_text(frame):
    examples_by_kind = {
        "number": ["inf", "Infinity  ", " INF", "-1e-3"],
        "boolean": ["true", "FALSE"],
        "date and time": ["2025-01-02 10:00:00"],
        "integer beyond 64 bits": ["9" * 19],
        "text": [
            "info",
            "true ",
            "trues",
            "treatment",
            "-1:58.3",
            "1:58",
            ":",
            "é",
            "2025-02-30 10:00:00",
        ],
    }
    expected = [
        (text, kind) for kind, texts in examples_by_kind.items() for text in texts
    ]
    fields_df = frame([row[:1] for row in expected], "field string")
    assert_rows(fields_df.select("field", infer_value_kind(F.col("field"))), expected)
