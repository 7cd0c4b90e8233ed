"""Run user-supplied SQL against existing DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from musterkit.functions.columns import explode_rows, quoted


def run_sql(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a Spark SQL query against ``tables``, a mapping of table names to DataFrames.

    The names are scoped to this query, so no session views are added or replaced.
    """
    if not tables:
        raise ValueError("give at least one table")

    def escape_braces(text: str) -> str:
        return text.replace("{", "{{").replace("}", "}}")

    bindings = {f"table_{i}": df for i, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"{escape_braces(quoted(name))} AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, bindings, strict=True)
    )
    return spark.sql(
        f"WITH {ctes} (\n{escape_braces(query.strip().rstrip(';'))}\n)", **bindings
    )


def run_scalar_queries(
    spark: SparkSession, statements: Mapping[str, str], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run named queries that each produce a single number, and return ``(statement_name, n)``.

    The queries run as scalar subqueries of one plan, so Spark can merge aggregates over the same
    rows into a single scan.
    """
    subqueries = [
        run_sql(spark, query, tables).scalar().cast("bigint").alias(f"n_{i}")
        for i, query in enumerate(statements.values())
    ]
    rows = explode_rows(
        {"statement_name": name, "n": coalesce(f"n_{i}", lit(0))}
        for i, name in enumerate(statements)
    )
    return spark.range(1, numPartitions=1).select(*subqueries).select(rows)
