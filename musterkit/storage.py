"""Storage utilities for job outputs and intermediate tables.

All data is written to shared storage, so results survive executor loss. Nothing is overwritten:
writing to an existing path fails. A run only deletes the randomly named directories that it
created itself.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
STAGE_FOLDER_SETTING = "spark.musterkit.stageFolder"
COMMIT_MARKER = "_COMMITTED"


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="musterkit-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique staging path in the shared directory."""
    return f"{shared_folder(spark)}/musterkit/{purpose}-{uuid.uuid4().hex}"


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory, truncating its lineage.

    The table is not cleaned up unless it is created inside a `releasing_stages` block.
    """
    spark = frame.sparkSession
    if folder := spark.conf.get(STAGE_FOLDER_SETTING, ""):
        return write_table(frame, f"{folder}/{uuid.uuid4().hex}")
    return write_table(frame, new_staging_path(spark, "stage"))


def write_partitions(
    frame: DataFrame,
    partition_col: str,
    partition_values: Sequence[str],
    folder: str,
    save: Callable[[DataFrameWriter, str], None] = DataFrameWriter.parquet,
) -> None:
    """Write the rows for each of ``partition_values`` to a new subdirectory named after the value.

    All partitions are written in a single pass. The output does not include ``partition_col``.
    """
    spark = frame.sparkSession
    staging_dir = f"{folder}/_parts-{uuid.uuid4().hex}"
    fs = _file_system(spark, folder)
    for value in partition_values:
        if fs.exists(_hadoop_path(spark, f"{folder}/{value}")):
            raise FileExistsError(f"{folder}/{value} exists already")
    try:
        save(frame.write.partitionBy(partition_col), staging_dir)
        for value in partition_values:
            source, target = (
                _hadoop_path(spark, f"{staging_dir}/{partition_col}={value}"),
                f"{folder}/{value}",
            )
            if not fs.exists(source):
                save(frame.drop(partition_col).limit(0).write, target)
            elif not fs.rename(source, _hadoop_path(spark, target)):
                raise OSError(f"could not move the written rows to {target}")
    finally:
        _delete_folder(spark, staging_dir)


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitioning and row order.

    Use this instead of `materialize` for aggregates that are read in full.
    """
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(frame.sparkSession))
    return frame.checkpoint()


class Scratch:
    """Context manager that holds a computation's intermediate data and deletes it on exit.

    Inside the block, Spark also removes each action's shuffle files as soon as it completes, so
    peak disk usage depends on the largest step rather than the sum of all steps. Results needed
    after the block must be collected or written elsewhere, for example with `materialize`.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_staging_path(spark, "scratch")

    def __enter__(self) -> "Scratch":
        self._cleanup_before = self._spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        self._spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        return self

    def __exit__(self, *_) -> None:
        self._spark.conf.set(SHUFFLE_CLEANUP_SETTING, self._cleanup_before)
        _delete_folder(self._spark, self._folder)

    def path(self) -> str:
        """Return a unique path in the scratch directory, which is deleted on exit."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def table(self, frame: DataFrame) -> DataFrame:
        """Materialize a DataFrame and truncate its lineage. The result is valid until exit."""
        return write_table(frame, self.path())


@contextmanager
def releasing_stages(spark: SparkSession) -> Iterator[None]:
    """Delete on exit every table that `materialize` creates inside the block.

    Wrap both the job and the write of its result, since the write may read those tables.
    """
    previous_folder = spark.conf.get(STAGE_FOLDER_SETTING, "")
    with Scratch(spark) as scratch:
        spark.conf.set(STAGE_FOLDER_SETTING, scratch.path())
        try:
            yield
        finally:
            spark.conf.set(STAGE_FOLDER_SETTING, previous_folder)


def _hadoop_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    return _hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    _file_system(spark, own_folder).delete(_hadoop_path(spark, own_folder), True)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob on any Hadoop file system, in sorted order."""
    matches = _file_system(spark, pattern).globStatus(_hadoop_path(spark, pattern))
    return sorted(match.getPath().toString() for match in matches or [])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark resolves it, for non-Spark readers and writers."""
    return _file_system(spark, path).makeQualified(_hadoop_path(spark, path)).toString()


def folder_depth(spark: SparkSession, path: str) -> int:
    """Return a directory's depth, using the parent for a file and the base directory for a glob."""
    fs = _file_system(spark, path)
    base_path = re.sub(r"[^/]*[*?[{].*", "", path) or "."
    root = fs.makeQualified(_hadoop_path(spark, base_path))
    return root.depth() - fs.isFile(root)


def list_committed_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of all committed versions under ``folder``, oldest first."""
    markers = glob_paths(spark, f"{folder}/v*/{COMMIT_MARKER}")
    return [marker.rpartition("/")[0] for marker in markers]


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version under ``folder``, or None."""
    newest_first = reversed(glob_paths(spark, f"{folder}/v*"))
    committed = (
        path for path in newest_first if glob_paths(spark, f"{path}/{COMMIT_MARKER}")
    )
    return next(committed, None)


class VersionPublisher:
    """Publishes sequential versions under a directory. Concurrent publishers are not supported.

    If ``keep_versions`` is set, only that many of this publisher's latest versions are retained.
    Versions from earlier runs are never deleted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keep_versions: int | None = None
    ):
        if keep_versions is not None and keep_versions < 1:
            raise ValueError(f"keep_versions must be at least 1, not {keep_versions}")
        latest_path = latest_version(spark, folder)
        self._number = (
            int(re.search(r"/v(\d+)-\w+$", latest_path)[1]) if latest_path else 0
        )
        self._spark = spark
        self._folder = folder
        self._keep_versions = keep_versions
        self._published: list[str] = []

    def publish(self, write: Callable[[str], object]) -> str:
        """Call ``write`` with the next version's path, then commit that version and return its path.

        Readers see the previous version until the commit, so partial writes are never visible.
        """
        path = f"{self._folder}/v{self._number + 1:010d}-{uuid.uuid4().hex[:8]}"
        write(path)
        marker = _hadoop_path(self._spark, f"{path}/{COMMIT_MARKER}")
        _file_system(self._spark, path).createNewFile(marker)
        self._number += 1
        self._published.append(path)
        if self._keep_versions and len(self._published) > self._keep_versions:
            _delete_folder(self._spark, self._published.pop(0))
        return path


def publish_version(
    spark: SparkSession, folder: str, write: Callable[[str], object]
) -> str:
    """Publish a single version under ``folder``. See `VersionPublisher.publish`."""
    return VersionPublisher(spark, folder).publish(write)
