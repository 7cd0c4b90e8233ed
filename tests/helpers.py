"""Test helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.pandas.types import to_arrow_schema

from musterkit.operators.frames import create_small_dataframe
from musterkit.sources.tables import SCHEMAS


def make_df(spark, ddl: str, rows):
    """Create a DataFrame from rows. For a single-column schema, rows may be scalars."""
    return create_small_dataframe(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], ddl
    )


def collect_column(df, expression) -> list:
    """Collect the values of an expression into a list, in row order."""
    return [row[0] for row in df.select(expression).collect()]


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the table's schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _sort_key(value):
    if isinstance(value, list | tuple):
        return (2, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.7g}"))
    return (0, 0) if value is None else (2, value)


def _values_equal(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-13)
    return type(left) is type(right) and left == right


def assert_rows(df, expected) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    result = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in result.description]
    assert_rows(df, result.fetchall())


@contextmanager
def setting(spark, name: str, value: str):
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class ScanCounter:
    """Counts how many times a DataFrame is scanned across all Spark jobs in a test."""

    def __init__(self, spark):
        self._n_read = spark.sparkContext.accumulator(0)
        self._n_rows = None

    def watch(self, df):
        """Return the same rows, instrumented to update an accumulator on every evaluation."""
        n_read, self._n_rows = self._n_read, df.count()

        @arrow_udf("boolean")
        def count_rows(mask: pa.Array) -> pa.Array:
            n_read.add(len(mask))
            return mask

        return df.where(count_rows.asNondeterministic()(lit(True)))

    @property
    def n_scans(self) -> float:
        return self._n_read.value / self._n_rows
