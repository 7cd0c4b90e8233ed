from pathlib import Path
from types import SimpleNamespace

import pytest

from musterkit.storage import (
    VersionPublisher,
    Scratch,
    checkpoint_dataframe,
    list_committed_versions,
    latest_version,
    glob_paths,
    materialize,
    publish_version,
    releasing_stages,
    shared_folder,
    write_partitions,
)


def make_stub_session(master, settings):
    """Return a minimal SparkSession stub for resolving the shared directory."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_uses_configured_checkpoint_dir():
    spark = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert shared_folder(spark) == "hdfs:///shared"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", {}))


def test_shared_folder_reuses_temp_dir_in_local_mode():
    spark = make_stub_session("local[8]", {})
    assert shared_folder(spark) == shared_folder(spark)
    assert Path(shared_folder(spark)).is_dir()


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_checkpoint_is_unaffected_by_source_changes(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("before")
    checkpointed_df = checkpoint_dataframe(spark.read.text(str(tmp_path)))
    (tmp_path / "lines.txt").write_text("after!")
    assert checkpointed_df.first().value == "before"


def test_latest_version_ignores_uncommitted_versions(spark, tmp_path):
    def failing_write(path):
        Path(path).mkdir()
        raise InterruptedError

    base_dir = str(tmp_path)
    assert latest_version(spark, base_dir) is None
    for _ in range(11):
        committed_version = publish_version(
            spark, base_dir, lambda path: Path(path).mkdir()
        )
        with pytest.raises(InterruptedError):
            publish_version(spark, base_dir, failing_write)
        assert latest_version(spark, base_dir).endswith(committed_version)


def test_publisher_deletes_only_its_own_old_versions(spark, tmp_path):
    def write(path):
        Path(path).mkdir()

    existing_version = publish_version(spark, str(tmp_path), write)
    publisher = VersionPublisher(spark, str(tmp_path), keep_versions=2)
    published_versions = [publisher.publish(write) for _ in range(5)]
    assert list_committed_versions(spark, str(tmp_path)) == [
        f"file:{v}" for v in (existing_version, *published_versions[-2:])
    ]


def test_scratch_tables_are_deleted_on_error(spark):
    with pytest.raises(InterruptedError), Scratch(spark) as scratch:
        scratch_df = scratch.table(spark.range(1))
        materialized_df = materialize(spark.range(1))
        raise InterruptedError
    assert (
        not glob_paths(spark, scratch_df.inputFiles()[0])
        and materialized_df.count() == 1
    )


def test_releasing_stages_deletes_only_tables_materialized_in_scope(spark):
    outer_df = materialize(spark.range(1))
    with releasing_stages(spark):
        inner_df = materialize(spark.range(1))
        assert inner_df.count() == 1
    assert not glob_paths(spark, inner_df.inputFiles()[0])
    assert outer_df.count() == materialize(spark.range(1)).count() == 1


def test_write_partitions_writes_empty_partitions_and_rejects_overwrite(
    spark, tmp_path
):
    df = spark.range(3).selectExpr("id", "'full' AS part")
    write_partitions(df, "part", ["full", "none"], str(tmp_path))
    with pytest.raises(FileExistsError):
        write_partitions(df, "part", ["full"], str(tmp_path))
    counts = {
        path.name: spark.read.parquet(str(path)).count() for path in tmp_path.iterdir()
    }
    assert counts == {"full": 3, "none": 0}
