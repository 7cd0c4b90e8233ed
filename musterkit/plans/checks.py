"""Data quality checks on the passenger tables. Violations are reported without failing the job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from musterkit.operators.quality import (
    Check,
    category_coverage,
    find_input_anomalies,
    not_missing_check,
    token_count_check,
    run_checks,
)
from musterkit.operators.sampling import (
    DEFAULT_SEED,
    DEFAULT_TEST_SHARE,
    train_test_split,
)
from musterkit.operators.sql import run_scalar_queries
from musterkit.sources.tables import (
    CATEGORICAL_INPUTS,
    KEY,
    LABEL,
    NUMERIC_INPUTS,
    load_new_passengers,
    load_passengers,
)

CHECK_STATEMENTS = (
    (
        "bad_names",
        "SELECT count_if(array_size(split(full_name, ',')) <> 2) FROM passengers",
    ),
    ("missing_survived", "SELECT count_if(survived IS NULL) FROM passengers"),
    ("missing_age", "SELECT count_if(age IS NULL OR isnan(age)) FROM passengers"),
)


def record_checks(records: DataFrame) -> dict[str, Check]:
    """Return the checks applied to every incoming record, keyed by violation count name."""
    return {
        "n_bad_names": token_count_check("full_name"),
        "n_missing_survived": not_missing_check(records, LABEL),
        "n_missing_age": not_missing_check(records, "age"),
    }


def sql_check_counts(
    spark: SparkSession,
    data_dir: str,
    statements: Sequence[tuple[str, str]] = CHECK_STATEMENTS,
) -> DataFrame:
    """Run count queries against ``passengers``, given as ``(name, sql)`` pairs.

    This lets analysts add checks without writing Python. Returns ``statement_name, n``.
    """
    tables = {"passengers": load_passengers(spark, data_dir)}
    return run_scalar_queries(spark, dict(statements), tables)


def check_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the name format and check every column for missing values, in a single scan.

    Returns ``check_name, column_name, n_violations, passed``.
    """
    passengers = load_passengers(spark, data_dir)
    completeness_checks = [
        not_missing_check(passengers, name) for name in passengers.columns
    ]
    return run_checks(
        passengers, [token_count_check("full_name"), *completeness_checks]
    )


def category_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both passenger tables contain the same ports, sexes and tickets.

    For each ``column_name``, ``n_violations`` counts the values found only in the labelled table
    (direction ``train_only``) or only in the unlabelled table (``test_only``).
    """
    train_df = load_passengers(spark, data_dir)
    test_df = load_new_passengers(spark, data_dir)
    return category_coverage(train_df, test_df, [*CATEGORICAL_INPUTS, "ticket"])


def holdout_coverage_check(
    spark: SparkSession,
    data_dir: str,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Check that the training and holdout splits contain the same ports and sexes.

    A ``train_only`` category is never evaluated, and a ``test_only`` one is unseen by the model.
    Returns ``column_name, direction, n_violations, passed``.
    """
    train_df, test_df = train_test_split(
        load_passengers(spark, data_dir), [KEY], test_share, seed
    )
    return category_coverage(train_df, test_df, CATEGORICAL_INPUTS)


def scoring_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, out-of-range or unseen model inputs in the unlabelled table.

    Predictions based on these inputs are less reliable. Returns deduplicated ``passenger_id,
    column_name, problem`` rows.
    """
    train_df = load_passengers(spark, data_dir)
    scoring_df = load_new_passengers(spark, data_dir)
    return find_input_anomalies(
        train_df, scoring_df, KEY, NUMERIC_INPUTS, CATEGORICAL_INPUTS
    )
