"""Data quality checks. Failures are reported as rows and never fail the job."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from musterkit.functions.columns import explode_rows, to_column, to_columns
from musterkit.functions.missing import as_category, finite, is_missing
from musterkit.functions.text import count_split_parts
from musterkit.operators.joins import lookup_join
from musterkit.operators.profile import categories, distinct_values, value_ranges
from musterkit.operators.relational import set_membership


@dataclass(frozen=True, eq=False)
class Check:
    """A named validation rule for one column, with a predicate that matches violating rows."""

    name: str
    column: str
    violated: Column


def token_count_check(
    column: str, separator: str = ",", expected: int = 2, name: str = "two_pieces"
) -> Check:
    """Build a check that a string splits into exactly ``expected`` tokens. Nulls pass."""
    return Check(name, column, count_split_parts(column, separator) != expected)


def not_missing_check(df: DataFrame, column: str) -> Check:
    """Build a check that the column is neither null nor NaN."""
    return Check("not_missing", column, is_missing(df, column))


def _add_passed_flag(report: DataFrame) -> DataFrame:
    return report.withColumn("passed", col("n_violations") == 0)


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    by: Sequence[str] = (),
    applies: Column | None = None,
) -> DataFrame:
    """Run all checks in one scan, returning ``*by, check_name, column_name, n_violations, passed``.

    With ``by``, the report covers each group plus an overall total with null keys. Only rows
    matching ``applies`` are checked, but groups with no matching rows still appear in the report.
    """
    aliases = [f"_check_{i}" for i in range(len(checks))]
    applies = lit(True) if applies is None else applies
    counts = df.groupBy(*to_columns(by)).agg(
        *(
            count_if(applies & check.violated).alias(name)
            for check, name in zip(checks, aliases)
        )
    )
    if by:
        overall = counts.agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in aliases)
        )
        counts = counts.unionByName(overall, allowMissingColumns=True)
    report_rows = explode_rows(
        {
            "check_name": check.name,
            "column_name": check.column,
            "n_violations": col(name),
        }
        for check, name in zip(checks, aliases)
    )
    return _add_passed_flag(counts.select(*to_columns(by), report_rows))


def category_coverage(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count categories found in only one dataset: ``column_name, direction, n_violations, passed``.

    ``train_only`` categories are never tested; ``test_only`` ones are unknown to a fitted encoder.
    """
    membership = set_membership(
        categories(train_df, columns), categories(test_df, columns)
    )
    directions = {"train_only": ~col("in_right"), "test_only": ~col("in_left")}
    report_rows = explode_rows(
        {
            "column_name": name,
            "direction": direction,
            "n_violations": count_if((col("column_name") == name) & condition),
        }
        for name in columns
        for direction, condition in directions.items()
    )
    return _add_passed_flag(membership.agg(report_rows))


def find_input_anomalies(
    train_df: DataFrame,
    new_df: DataFrame,
    key: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> DataFrame:
    """Find values in ``new_df`` that are missing or not covered by the training data.

    Returns deduplicated rows of ``key, column_name, problem``, where ``problem`` is ``missing``,
    ``below_range``, ``above_range`` or ``unseen_category``.
    """
    ranges = value_ranges(train_df, numeric)
    checks = []
    for name in numeric:
        value, (low, high) = finite(name), ranges.get(name, (None, None))
        problem = (
            when(value.isNull(), "missing")
            .when(value < lit(low), "below_range")
            .when(value > lit(high), "above_range")
        )
        checks.append({"column_name": name, "category": None, "problem": problem})
    for name in categorical:
        category = as_category(new_df, name)
        problem = when(category.isNull(), "missing").otherwise("unseen_category")
        checks.append({"column_name": name, "category": category, "problem": problem})

    candidates = new_df.select(to_column(key), explode_rows(checks)).filter(
        col("problem").isNotNull()
    )
    known_categories = distinct_values(train_df, categorical).withColumn(
        "known", lit(True)
    )
    joined = lookup_join(
        candidates, known_categories, ["column_name", "category"], spread_by=key
    )
    anomalies = joined.filter(col("known").isNull())
    return anomalies.select(to_column(key), "column_name", "problem").distinct()
