"""Tests for whole-file CSV loading. The malformed files are synthetic."""

import re
from itertools import product

import pytest

from musterkit.functions.csv_fields import MISSING_TOKENS
from musterkit.plans.ingest import csv_files_load
from musterkit.sources.csv_tables import column_names, load_files
from tests.helpers import assert_rows, make_df, read_rows


def rows_by_hand(content):
    """Parse CSV content with a reference state machine. Rows with invalid quoting become None."""
    rows = []
    fields = [""]
    state = "start"
    is_malformed = False
    for char in content.removeprefix("\ufeff") + "\n":
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char in "\r\n":
            if fields != [""] or state != "start":
                rows.append(None if is_malformed else fields)
            fields, state, is_malformed = [""], "start", False
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            fields[-1] += char if state == "closed" else ""
            state = "quoted"
        else:
            is_malformed = is_malformed or state == "closed"
            state = "plain"
            fields[-1] += char
    return [*rows, None] if state == "quoted" else rows


def parse_reference_table(contents):
    """Return the typed values of each column and the number of rejected rows."""
    names, records, n_rejected = set(), [], 0
    for header, *rows in filter(None, map(rows_by_hand, contents)):
        file_cols = column_names(header or [])
        valid_records = [
            dict(zip(file_cols, row))
            for row in rows
            if row and len(row) == len(file_cols)
        ]
        names, records = names | set(file_cols), records + valid_records
        n_rejected += len(rows) - len(valid_records)
    columns = {}
    for name in names:
        texts = [
            None if row.get(name, "") in MISSING_TOKENS else row[name]
            for row in records
        ]
        decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        dtype = (
            float
            if all(re.fullmatch(decimal_pattern, text) for text in texts if text)
            else str
        )
        is_integer = all(re.fullmatch("[+-]?[0-9]+", text or "") for text in texts)
        if is_integer and all(-(2**63) <= int(text) < 2**63 for text in texts):
            dtype = int
        columns[name] = [text and dtype(text) for text in texts]
    return columns, n_rejected


def assert_load_matches_reference(spark, contents):
    files_df = make_df(
        spark,
        "file_path string, content string",
        [("f", content) for content in contents],
    )
    loaded, (columns, n_rejected) = load_files(files_df), parse_reference_table(
        contents
    )
    assert sorted(loaded.header_names) == sorted(columns)
    assert_rows(loaded.records, zip(*(columns[name] for name in loaded.header_names)))
    assert loaded.rejected.count() == n_rejected


def test_quote_comma_and_newline_combinations_match_reference(spark):
    bodies = [
        "".join(chars) for n in range(6) for chars in product('",x\r\n', repeat=n)
    ]
    assert_load_matches_reference(spark, [f"a,b\n{body}" for body in bodies])


def test_edge_case_headers_and_long_field_match_reference(spark):
    long_field = '""x\n' * 100_000
    contents = ['\ufeff"a",A,,a,NA\r\n1,2,3,4,5', f'`b.c`,a\n"{long_field}",+06\n']
    contents += ['"a"x\n1\n', "", "d\n"]
    assert_load_matches_reference(spark, contents)


def test_empty_input_yields_no_columns(spark):
    assert_load_matches_reference(spark, [])


def test_sample_files_match_reference(spark, medium_dir):
    files = read_rows(medium_dir, "csv_files")
    expected = []
    for folder in {file["folder"] for file in files}:
        columns, n_rejected = parse_reference_table(
            f["content"] for f in files if f["folder"] == folder
        )
        for name, values in columns.items():
            python_types = {type(value) for value in values if value is not None} or {
                float
            }
            spark_type = {int: "bigint", float: "double", str: "string"}[
                python_types.pop()
            ]
            expected.append(
                (folder, name, spark_type, len(values), values.count(None), n_rejected)
            )
    assert_rows(csv_files_load(spark, medium_dir), expected)


def test_directory_load_aligns_columns_by_name(spark, tmp_path):
    (tmp_path / "in" / "day=2").mkdir(parents=True)
    (tmp_path / "in" / "list.csv").write_text("age,fare\n22,7.25\n")
    (tmp_path / "in" / "day=2" / "list.csv").write_text("fare,age\n71,38\nbroken\n")
    csv_files_load(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/table-files/records"),
        [(22, 7.25), (38, 71.0)],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/table-files/quarantine")
    assert_rows(quarantine_df, [("day=2/list.csv", 3, "broken", "field_count")])


@pytest.mark.parametrize(
    ("header", "wanted"),
    [
        ("a,a,a.1,a", "a,a.2,a.1,a.3"),
        (",b,", "Unnamed: 0,b,Unnamed: 2"),
        ("a,A", "a,A"),
    ],
)
def test_column_names(header, wanted):
    assert column_names(header.split(",")) == wanted.split(",")
