"""Schemas and loaders for the three passenger tables in a data directory.

``passengers`` is labelled and has unique ids. ``new_passengers`` is unlabelled and contains
duplicate rows. ``manifest_lines`` holds additional labelled passengers as raw CSV lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from musterkit.operators.frames import repartition_if_needed
from musterkit.sources.csv_files import read_csv
from musterkit.sources.csv_lines import LINES_SCHEMA, CsvLayout, scan_lines
from musterkit.storage import glob_paths

KEY = "passenger_id"
LABEL = "survived"
VALID_LABELS = (0, 1)
NUMERIC_INPUTS = ("age", "fare")
CATEGORICAL_INPUTS = ("embarked", "sex")
MODEL_INPUTS = NUMERIC_INPUTS + CATEGORICAL_INPUTS

PASSENGERS_SCHEMA = StructType(
    [
        StructField("passenger_id", LongType()),
        StructField("survived", IntegerType()),
        StructField("pclass", IntegerType()),
        StructField("full_name", StringType()),
        StructField("sex", StringType()),
        StructField("age", DoubleType()),
        StructField("sibsp", IntegerType()),
        StructField("parch", IntegerType()),
        StructField("ticket", StringType()),
        StructField("fare", DoubleType()),
        StructField("cabin", StringType()),
        StructField("embarked", StringType()),
    ]
)
SCHEMAS = {
    "passengers": PASSENGERS_SCHEMA,
    "new_passengers": StructType(
        [field for field in PASSENGERS_SCHEMA if field.name != LABEL]
    ),
    "manifest_lines": LINES_SCHEMA,
}

# Header row of a manifest CSV file. Its fields map to the columns of the passengers table.
MANIFEST_HEADER = (
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
)
MANIFEST = CsvLayout(tuple(MANIFEST_HEADER.split(",")), PASSENGERS_SCHEMA)

# Disabling multi-line fields lets Spark split a large CSV file across tasks.
MULTI_LINE_SETTING = "spark.musterkit.csv.multiLine"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def allows_line_breaks(spark: SparkSession) -> bool:
    """Return whether CSV fields may contain line breaks (`MULTI_LINE_SETTING`, default true)."""
    return spark.conf.get(MULTI_LINE_SETTING, "true").lower() != "false"


def _load_passenger_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    parquet_path = table_path(data_dir, table_name)
    csv_path = f"{data_dir}/{table_name}.csv"
    if glob_paths(spark, csv_path) and not glob_paths(spark, parquet_path):
        aliases = dict(zip(MANIFEST.header, PASSENGERS_SCHEMA.names, strict=True))
        multi_line = allows_line_breaks(spark)
        return read_csv(
            spark, csv_path, SCHEMAS[table_name], aliases=aliases, multi_line=multi_line
        )
    return spark.read.schema(SCHEMAS[table_name]).parquet(parquet_path)


def load_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled list, from ``passengers.parquet`` or else ``passengers.csv``."""
    return _load_passenger_table(spark, data_dir, "passengers")


def load_new_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The list to be scored, from ``new_passengers.parquet`` or else ``new_passengers.csv``."""
    return _load_passenger_table(spark, data_dir, "new_passengers")


def load_passenger_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the labelled and unlabelled passenger tables, keyed by table name."""
    return {
        name: _load_passenger_table(spark, data_dir, name)
        for name in ("passengers", "new_passengers")
    }


def load_manifest_lines(spark: SparkSession, source: str) -> DataFrame:
    """Load the raw manifest CSV lines.

    ``source`` is a data directory, a table of lines whose path ends in ``.parquet``, or a CSV
    file or directory of CSV files. CSV input is read with `scan_lines`.
    """
    is_parquet = source.rstrip("/").endswith(".parquet")
    parquet_path = source if is_parquet else table_path(source, "manifest_lines")
    if glob_paths(spark, parquet_path):
        return repartition_if_needed(
            spark.read.schema(LINES_SCHEMA).parquet(parquet_path)
        )
    return scan_lines(spark, source)


def filter_valid_labels(df: DataFrame) -> DataFrame:
    """Return the rows labelled 0 or 1, which are usable for training and evaluation."""
    return df.filter(col(LABEL).isin(*VALID_LABELS))


def filter_invalid_labels(df: DataFrame) -> DataFrame:
    """Return the rows with a null or invalid label, the complement of `filter_valid_labels`."""
    return df.filter(col(LABEL).isNull() | ~col(LABEL).isin(*VALID_LABELS))
