import csv
import math
from collections import Counter
from itertools import product

import pandas as pd
import pytest
from pyspark.sql.types import StructType

from musterkit.plans.holdout import split_export_csv
from musterkit.plans.ingest import csv_scan
from musterkit.plans.profiling import schema_summary
from musterkit.sources.csv_files import read_csv, read_exported_csv, write_csv
from musterkit.sources.tables import (
    MANIFEST_HEADER,
    MULTI_LINE_SETTING,
    PASSENGERS_SCHEMA,
    load_passengers,
)
from tests.helpers import assert_rows, make_df, read_rows, setting

SAMPLE_CSV = """id,gappy,Fare.paid,name,day,nothing
1,4,7.25,"Doe, Ms. Jo ""Joey"", Jr",2025-03-01,
2,NA,1e2, padded ,2025-03-02,NULL
+3,6,.5,n/a,2025-03-03,
"""


def test_inferred_types_and_values_match_pandas(spark, tmp_path):
    path = tmp_path / "sample.csv"
    path.write_text(SAMPLE_CSV)
    df = read_csv(spark, str(path))
    expected = pd.read_csv(path)
    spark_types = {"int64": "bigint", "float64": "double"}
    assert df.dtypes == [
        (name, spark_types.get(expected[name].dtype.name, "string"))
        for name in expected
    ]
    assert_rows(
        df, expected.astype(object).where(expected.notna(), None).to_numpy().tolist()
    )


def test_explicit_schema_selects_and_casts_columns_by_name(spark, tmp_path):
    path = tmp_path / "sample.csv"
    schema = StructType.fromDDL("a int, b string")
    path.write_bytes(
        'B,other,a\r\n"two\nlines",x,1.0\r\n007,y,NA\r\n'.encode("utf-8-sig")
    )
    df = read_csv(spark, str(path), schema, aliases={"B": "b"}, multi_line=True)
    assert_rows(df, [(1, "two\nlines"), (None, "007")])
    with pytest.raises(ValueError, match="no such column: b"):
        read_csv(spark, str(path), schema)


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize("line", ["1,2,3", "1"])
def test_malformed_line_raises_regardless_of_column_pruning(
    spark, tmp_path, line, multi_line
):
    path = tmp_path / "sample.csv"
    path.write_text(f"a,b\n1,2\n{line}\n")
    df = read_csv(
        spark, str(path), StructType.fromDDL("a int, b int"), multi_line=multi_line
    )
    for action in (df.collect, df.select("a").collect, df.count):
        with pytest.raises(Exception, match="MALFORMED"):
            action()


def test_quoted_newline_raises_when_multi_line_is_disabled(spark, tmp_path):
    (tmp_path / "sample.csv").write_text('a,b\n1,"two\nlines"\n')
    assert_rows(csv_scan(spark, str(tmp_path)), [(1, "two\nlines")])
    with setting(spark, MULTI_LINE_SETTING, "false"), pytest.raises(
        Exception, match="MALFORMED"
    ):
        csv_scan(spark, str(tmp_path))


@pytest.mark.parametrize("multi_line", [False, True])
def test_reads_subdirectories_and_rejects_mismatched_headers(
    spark, tmp_path, multi_line
):
    (tmp_path / "late").mkdir()
    (tmp_path / "top.csv").write_text("age,fare\n22,7\n")
    (tmp_path / "late" / "same.csv").write_text("age,fare\n38,71\n")
    assert_rows(
        read_csv(spark, str(tmp_path), multi_line=multi_line), [(22, 7), (38, 71)]
    )
    (tmp_path / "swapped.csv").write_text("fare,age\n8,26\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), multi_line=multi_line)


def test_load_passengers_resolves_reordered_columns_by_name(spark, tmp_path):
    header = (
        MANIFEST_HEADER.replace("Age", "@").replace("Fare", "Age").replace("@", "Fare")
    )
    (tmp_path / "passengers.csv").write_text(
        f"{header}\n1,0,3,Al,male,7.25,1,0,T,22,,S\n"
    )
    assert_rows(
        load_passengers(spark, str(tmp_path)).select("age", "fare"), [(22.0, 7.25)]
    )


def test_exported_passengers_csv_is_valid_job_input(spark, medium_dir, tmp_path):
    write_csv(load_passengers(spark, medium_dir), f"{tmp_path}/passengers.csv")
    row_counts = {row.n_rows for row in schema_summary(spark, str(tmp_path)).collect()}
    assert row_counts == {len(read_rows(medium_dir, "passengers"))}


def test_load_passengers_reads_csv_file(spark, tmp_path):
    line = '1,0,3,"Doe, Mr. Al",male,,1,0,A/5 21,7.25,,S'
    (tmp_path / "passengers.csv").write_text(f"{MANIFEST_HEADER}\n{line}\n")
    expected = (1, 0, 3, "Doe, Mr. Al", "male", None, 1, 0, "A/5 21", 7.25, None, "S")
    assert_rows(load_passengers(spark, str(tmp_path)), [expected])


def test_export_round_trips_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for n in range(1, 5)
        for chars in product('",\n\r\\ #\0', repeat=n)
    ]
    rows = [(text, i, text) for i, text in enumerate(texts)]
    df = make_df(spark, "first string, i int, last string", rows)
    write_csv(df, str(tmp_path / "out"))
    assert_rows(read_exported_csv(spark, str(tmp_path / "out"), df.schema), rows)


def test_write_csv_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "input.csv").write_text("kept")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_csv(make_df(spark, "a int", [1]), str(tmp_path))
    assert (tmp_path / "input.csv").read_text() == "kept"


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_split_export_round_trips_without_data_loss(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    exported_df = split_export_csv(spark, data_dir, str(tmp_path))

    passengers = read_rows(data_dir, "passengers")
    expected = [
        [None if pd.isna(v) or v == "" else v for v in row.values()]
        for row in passengers
    ]
    assert_rows(exported_df.drop("side"), expected)

    split_sizes = Counter(row.side for row in exported_df.collect())
    assert split_sizes["test"] == math.ceil(len(passengers) / 10)
    names_by_id = {row["passenger_id"]: row["full_name"] or "" for row in passengers}
    for split, size in split_sizes.items():
        actual = []
        for path in (tmp_path / split).glob("*.csv"):
            with open(path, newline="", encoding="utf-8") as file:
                header, *rows = csv.reader(file)
            assert header == PASSENGERS_SCHEMA.names
            actual += rows
        assert len(actual) == size
        assert all(row[3] == names_by_id[int(row[0])] for row in actual)
