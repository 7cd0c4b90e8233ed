"""A copy-on-write table, range-partitioned by key so that updates rewrite only affected files.

Each version is a directory with a ``files`` manifest listing every data file and its min and max
key. Its ``data`` directory holds only the files it wrote; the rest belong to earlier versions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.types import StructType

from musterkit.functions.columns import to_column
from musterkit.operators.frames import create_small_dataframe
from musterkit.session import changed_setting
from musterkit.storage import list_committed_versions

ROWS_PER_FILE = 4_000_000
FILES_SCHEMA = "low bigint, high bigint, path string"
CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class DataFile(NamedTuple):
    """A data file covering keys ``low`` to ``high``. Its path starts with the version name."""

    low: int
    high: int
    path: str


@dataclass(frozen=True)
class RangeTable:
    """A snapshot of a table with a non-null integer key. File key ranges never overlap."""

    spark: SparkSession
    folder: str
    schema: StructType
    key: str
    files: tuple[DataFile, ...] = ()

    def at_version(self, version_dir: str | None) -> Self:
        """Return the snapshot at ``version_dir``, or the initial empty table if it is None."""
        files = list_data_files(self.spark, version_dir) if version_dir else ()
        return type(self)(self.spark, self.folder, self.schema, self.key, files)

    def read(self) -> DataFrame:
        """Read all rows in this snapshot."""
        return self._read(self.files)

    def rewrite(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        version_dir: str,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        """Write a new version, replacing the key ranges that ``keys`` fall into.

        ``transform`` receives the rows in those ranges and returns their replacements. A range
        that exceeds ``rows_per_file`` is split. No other data files are read or written.
        """
        affected_files = set()
        if self.files:
            range_indices = keys.select(self._range_number()).distinct().collect()
            affected_files = {self.files[index] for (index,) in range_indices}
        key = to_column(self.key)
        data_dir = f"{version_dir}/data"
        output_df = (
            transform(self._read(affected_files))
            .repartitionByRange(key)
            .withColumn("_range", self._range_number())
            .sortWithinPartitions("_range", key)
        )
        # Concurrent writers fall back to sorting by range only, which loses key order on a spill.
        with changed_setting(self.spark, CONCURRENT_WRITERS_SETTING, "0"):
            writer = output_df.write.option("maxRecordsPerFile", rows_per_file)
            writer.partitionBy("_range").parquet(data_dir)
        written_df = self.spark.read.schema(self.schema).parquet(data_dir)
        file_stats = (
            written_df.groupBy("_metadata.file_path")
            .agg(F.min(key), F.max(key))
            .collect()
        )
        version_name = version_dir.rpartition("/")[2]
        files = [
            DataFile(
                low, high, version_name + unquote(path).rpartition(version_name)[2]
            )
            for path, low, high in file_stats
        ]
        files += [file for file in self.files if file not in affected_files]
        if any(
            file.high >= next_file.low for file, next_file in pairwise(sorted(files))
        ):
            raise ValueError(f"the files of {version_dir} overlap in {self.key}")
        create_small_dataframe(self.spark, files, FILES_SCHEMA).coalesce(
            1
        ).write.parquet(f"{version_dir}/files")

    def _read(self, files) -> DataFrame:
        paths = [f"{self.folder}/{file.path}" for file in files]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _range_number(self) -> Column:
        """Return the index of the last file that starts at or below each key, or 0 if none does."""
        if len(self.files) < 2:
            return lit(0)
        min_keys = np.array([file.low for file in self.files[1:]])

        @arrow_udf("int")
        def range_number(keys: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(min_keys, keys.to_numpy(), side="right"), pa.int32()
            )

        return range_number(to_column(self.key))


def list_data_files(spark: SparkSession, version_dir: str) -> tuple[DataFile, ...]:
    """Return the data files in a version's manifest, sorted by key range."""
    rows = spark.read.schema(FILES_SCHEMA).parquet(f"{version_dir}/files").collect()
    return tuple(sorted(DataFile(*row) for row in rows))


def list_expired_files(
    spark: SparkSession, table_dir: str, keep_versions: int
) -> list[str]:
    """Return the data files not referenced by any of the latest ``keep_versions`` versions.

    These files were written by earlier runs, so deleting them is left to the directory's owner.
    """
    if keep_versions < 1:
        raise ValueError(f"keep_versions must be at least 1, not {keep_versions}")
    manifests = [
        f"{version}/files" for version in list_committed_versions(spark, table_dir)
    ]
    reader = spark.read.schema(FILES_SCHEMA)
    old_files = reader.parquet(*manifests[:-keep_versions])
    retained_files = reader.parquet(*manifests[-keep_versions:])
    return sorted(
        f"{table_dir}/{row.path}"
        for row in old_files.subtract(retained_files).collect()
    )
