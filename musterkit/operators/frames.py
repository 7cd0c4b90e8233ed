"""Helpers for reshaping DataFrames and moving small datasets between Spark and the driver."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, stack
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from musterkit.functions.columns import quoted


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the columns is missing from the DataFrame."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"no such column: {', '.join(missing)} (has {', '.join(df.columns)})"
        )


def melt(
    df: DataFrame,
    values: Mapping[str, Column],
    value_name: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot named expressions to ``(*id_cols, column_name, value_name)``.

    Grouping the result aggregates any number of columns with one scan and one shuffle.
    """
    wide = df.select(*id_cols, *(value.alias(name) for name, value in values.items()))
    return wide.unpivot(
        list(id_cols), [quoted(name) for name in values], "column_name", value_name
    )


def melt_fields(
    df: DataFrame,
    values: Mapping[str, Mapping[str, Column]],
    types: Mapping[str, str],
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Like `melt`, with multiple output fields of the given types. Omitted fields are null."""
    nulls = {field: lit(None).cast(dtype) for field, dtype in types.items()}
    exprs = []
    for name, fields in values.items():
        exprs += [lit(name), *(fields.get(field, nulls[field]) for field in types)]
    return df.select(
        *id_cols, stack(lit(len(values)), *exprs).alias("column_name", *types)
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if the input would use at most half of the cores.

    Use before expensive per-row work. A large table already has enough partitions and is never
    shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def row_count(weight_col: str | None = None) -> Column:
    """Return an aggregate expression that counts rows, weighted by ``weight_col`` if given."""
    return F.sum(weight_col) if weight_col else count("*")


def collect_bounded(df: DataFrame, limit: int, error_message: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` rather than truncating if they exceed ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(error_message)
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
