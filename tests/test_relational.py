from math import nan

import pytest

from musterkit.operators.quality import category_coverage, token_count_check, run_checks
from musterkit.operators.relational import (
    except_values,
    select_columns,
    split_features_and_label,
    union_with_origin,
)
from musterkit.operators.sql import run_scalar_queries, run_sql
from musterkit.plans.selection import separate_features_label
from musterkit.sources.tables import load_passengers
from tests.helpers import assert_rows, collect_column, make_df


def test_unknown_column_raises(spark):
    df = make_df(spark, "id int, label int", [(1, 0)])
    with pytest.raises(ValueError, match="no such column: age"):
        select_columns(df, ["id", "age"])
    with pytest.raises(ValueError, match="no such column: target"):
        split_features_and_label(df, "target", "id")


def test_joining_features_and_saved_labels_restores_source_table(
    spark, awkward_dir, tmp_path
):
    features_df = separate_features_label(spark, awkward_dir, str(tmp_path))
    labels_df = spark.read.parquet(str(tmp_path / "labels"))
    source_df = load_passengers(spark, awkward_dir)
    assert_rows(
        features_df.join(labels_df, "passenger_id").select(source_df.columns),
        source_df.collect(),
    )


def test_union_aligns_columns_by_name_and_keeps_duplicates(spark):
    dfs = {
        "x": make_df(spark, "a int", [1, 1]),
        "y": make_df(spark, "b int, a int", [(2, 3)]),
    }
    assert_rows(
        union_with_origin(dfs, "origin"), [("x", 1, None), ("x", 1, None), ("y", 3, 2)]
    )


def test_set_difference_ignores_missing_values_and_duplicates(spark):
    left_df = make_df(spark, "x double", [1.0, 1.0, 2.0, 2.0, nan, None])
    assert_rows(
        except_values(left_df, make_df(spark, "x double", [2.0, 3.0]), "x"), [(1.0,)]
    )


def test_category_coverage_counts_train_only_and_test_only_values(spark):
    train_df = make_df(spark, "port string", ["S", "C", "Q", None])
    test_df = make_df(spark, "port string", ["S", "Z", "Z"])
    expected = [("port", "train_only", 2, False), ("port", "test_only", 1, False)]
    assert_rows(category_coverage(train_df, test_df, ["port"]), expected)
    assert collect_column(
        category_coverage(train_df, train_df, ["port"]), "passed"
    ) == [True, True]


def test_token_count_check_ignores_nulls(spark):
    df = make_df(spark, "s string", ["a,b", "a", "a,b,c", "a,", "", None])
    assert_rows(
        run_checks(df, [token_count_check("s")]), [("two_pieces", "s", 3, False)]
    )


def test_run_sql_scopes_table_aliases_to_the_query(spark):
    spark.range(7).createOrReplaceTempView("crew")
    tables = {
        "crew": make_df(spark, "s string", ["aa", "b", "aa"]),
        "other list": make_df(spark, "s string", ["aa"]),
    }
    query = """WITH doubles AS (SELECT * FROM crew WHERE s RLIKE 'a{2}')
               SELECT count(*) FROM doubles JOIN `other list` USING (s);"""
    assert_rows(run_sql(spark, query, tables), [(2,)])
    assert spark.table("crew").count() == 7
    assert not spark.catalog.tableExists("`other list`")


def test_scalar_query_with_no_matching_rows_returns_zero(spark):
    queries = {
        "all": "SELECT count(*) FROM t -- every row",
        "none": "SELECT count(*) FROM t WHERE x > 5",
        "null_sum": "SELECT sum(1) FROM t WHERE x > 5",
    }
    counts_df = run_scalar_queries(
        spark, queries, {"t": make_df(spark, "x int", [1, 2])}
    )
    assert_rows(counts_df, [("all", 2), ("none", 0), ("null_sum", 0)])
