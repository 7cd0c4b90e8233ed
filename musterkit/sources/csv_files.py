"""Readers and writers for CSV files that are expected to be well formed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import DataType, IntegralType, StructType

from musterkit.functions.columns import quoted, to_column
from musterkit.functions.csv_fields import (
    MISSING_TOKENS,
    inferred_type,
    nullify_missing_tokens,
)
from musterkit.functions.missing import nan_to_null
from musterkit.operators.frames import require_columns
from musterkit.storage import write_partitions

# By default, Spark escapes quotes with a backslash and trims fields on write.
CSV_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which the parser would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    # Validate each file's header against the first instead of matching columns by position.
    "enforceSchema": False,
    # With column pruning enabled, the parser does not validate the field count.
    "columnPruning": False,
    "recursiveFileLookup": True,
}

# Files with quoted line breaks are not splittable, so cap their size.
MAX_ROWS_PER_FILE = 2_000_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    aliases: Mapping[str, str] | None = None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file with a header, or all files under a directory recursively.

    ``schema`` selects and casts columns by name, and ``aliases`` maps header names to schema names.
    Without a schema, a full scan infers each column as bigint, double or string. Empty fields and
    ``missing_tokens`` are read as null. Set ``multi_line`` if fields contain line breaks; each file
    is then read by a single task.

    Regardless of which columns are selected, the read fails on a column missing from the header,
    mismatched headers, or a wrong field count (including a line break in a field when
    ``multi_line`` is not set).
    """
    raw_df = spark.read.options(
        **CSV_DIALECT_OPTIONS, **STRICT_READ_OPTIONS, multiLine=multi_line
    ).csv(path)
    column_names = [(aliases or {}).get(name, name) for name in raw_df.columns]
    string_df = raw_df.select(
        *(
            nullify_missing_tokens(to_column(name), missing_tokens)
            for name in raw_df.columns
        )
    )
    string_df = string_df.toDF(*column_names)
    target_schema = _infer_schema(string_df) if schema is None else schema
    require_columns(string_df, target_schema.names)
    return string_df.select(
        *(
            _cast_text(to_column(f.name), f.dataType).alias(f.name)
            for f in target_schema
        )
    )


def _infer_schema(string_df: DataFrame) -> StructType:
    types = string_df.agg(
        *(inferred_type(to_column(name)) for name in string_df.columns)
    ).first()
    column_defs = (
        f"{quoted(name)} {dtype or 'string'}"
        for name, dtype in zip(string_df.columns, types)
    )
    return StructType.fromDDL(", ".join(column_defs))


def _cast_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        text = regexp_replace(text, r"\.0+\z", "")
    return text.cast(data_type)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of UTF-8 CSV files, each with a header.

    Nulls, NaNs and empty strings are written as empty fields. All other values round-trip through
    `read_exported_csv`.
    """
    _save_csv(_nan_to_null(df).write, path)


def write_partitioned_csv(
    df: DataFrame, partition_column: str, partition_values: Sequence[str], path: str
) -> None:
    """Like `write_csv`, but write one directory per partition value, in a single scan."""
    write_partitions(
        _nan_to_null(df), partition_column, partition_values, path, _save_csv
    )


def _nan_to_null(df: DataFrame) -> DataFrame:
    return df.select(*(nan_to_null(df, name).alias(name) for name in df.columns))


def _save_csv(writer: DataFrameWriter, path: str) -> None:
    writer = writer.options(**CSV_DIALECT_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE)
    writer.csv(path, emptyValue="", lineSep="\n")


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output. Only empty fields become null, so the string ``NA`` is preserved."""
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT_OPTIONS, **STRICT_READ_OPTIONS
    )
    return reader.csv(path, multiLine=True, lineSep="\n")
