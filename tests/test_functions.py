from math import inf, nan

import pytest

from musterkit.functions.missing import filled, finite, is_missing, presence_flag
from musterkit.functions.text import (
    family_name,
    format_percent,
    given_names,
    count_split_parts,
    split_literal,
    title,
)
from tests.helpers import collect_column, make_df


def test_null_and_nan_are_missing_but_infinity_is_only_non_finite(spark):
    df = make_df(spark, "`x.y` double", [0.0, None, nan, inf, -inf])
    assert collect_column(df, is_missing(df, "x.y")) == [
        False,
        True,
        True,
        False,
        False,
    ]
    assert collect_column(df, finite("x.y")) == [0.0, None, None, None, None]
    assert collect_column(df, filled(df, "x.y", 7.0)) == [0.0, 7.0, 7.0, 7.0, 7.0]


def test_string_is_missing_only_when_null(spark):
    df = make_df(spark, "s string", ["", " ", "NaN", "NA", None])
    assert collect_column(df, presence_flag(df, "s")) == [1, 1, 1, 1, 0]


@pytest.mark.parametrize("separator", [",", ".", "|", "\\E", "aa", " ", "é"])
def test_split_is_literal_and_keeps_empty_parts(spark, separator):
    texts = ["", "a", "a,b", "a,", ",,", "a.b|c", "x\\Ey", "aaaaa", " é é"]
    df = make_df(spark, "s string", [*texts, None])
    expected = [text.split(separator) for text in texts]
    assert collect_column(df, split_literal("s", separator)) == [*expected, None]
    assert collect_column(df, count_split_parts("s", separator)) == [
        *map(len, expected),
        None,
    ]


def test_split_literal_rejects_empty_separator(spark):
    with pytest.raises(ValueError, match="separator"):
        split_literal("s", "")


@pytest.mark.parametrize(
    ("name", "parts"),
    [
        ("Doe, Mr. John J. Jr", ("Doe", "Mr", "John J. Jr")),
        ("St. Clair,  the Countess . Ann ", ("St. Clair", "the Countess", "Ann")),
        ("Doe, Sr, Mr. Al", ("Doe", "Sr, Mr", "Al")),
        ("Doe, John", ("Doe", None, "John")),
        ("Doe,\nMr.\tAl\n", ("Doe", "\nMr", "\tAl\n")),
        (" , . ", (None, None, None)),
        ("Mr. Doe", (None, None, None)),
        (None, (None, None, None)),
    ],
)
def test_name_parts(spark, name, parts):
    df = make_df(spark, "s string", [name])
    assert (
        tuple(df.select(family_name("s"), title("s"), given_names("s")).first())
        == parts
    )


def test_format_percent_rounds_half_to_even(spark):
    cases = {
        (13, 16): "81.2%",
        (3, 16): "18.8%",
        (1, 2000): "0.0%",
        (3, 2000): "0.2%",
        (10**12 + 1, 2 * 10**15): "0.1%",
        (0, 5): "0.0%",
        (5, 5): "100.0%",
        (0, 0): None,
    }
    df = make_df(spark, "part bigint, whole bigint", cases)
    assert collect_column(df, format_percent("part", "whole")) == list(cases.values())
