"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from musterkit.llm.texts import use_small_batches
from musterkit.operators.frames import repartition_if_needed
from musterkit.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``embeddings`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for heavy Python processing, repartitioning a small one across all cores."""
    use_small_batches(spark)
    return repartition_if_needed(read_table(spark, data_dir, name))
