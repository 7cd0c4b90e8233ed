from pathlib import Path

import pytest
from pyspark.sql.functions import array_position, col, lit

from musterkit.operators.range_table import (
    RangeTable,
    list_expired_files,
    list_data_files,
)
from musterkit.plans import ingest
from musterkit.plans.ingest import merge_deliveries
from musterkit.plans.ingest_sql import MERGED_PASSENGERS, REJECTED_LINES
from musterkit.sources.tables import load_manifest_lines, load_passengers
from musterkit.storage import latest_version
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    collect_column,
    setting,
    write_rows,
)


@pytest.fixture
def base(spark, awkward_dir):
    return load_passengers(spark, awkward_dir)


@pytest.fixture
def lines(spark, awkward_dir):
    return load_manifest_lines(spark, awkward_dir)


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 1, 1, 0)])
def test_merge_is_order_independent_and_idempotent(
    awkward_dir, base, lines, tmp_path, order
):
    batch_col = array_position(lit(["file_5.csv", "file_6.csv"]), col("file_name"))
    for batch_id in order:
        merged_df = merge_deliveries(
            base, lines.filter(batch_col == batch_id), str(tmp_path)
        )
    assert_matches_sql(merged_df, MERGED_PASSENGERS, awkward_dir)


def test_rerun_recovers_from_interrupted_merge(
    spark, awkward_dir, base, lines, tmp_path
):
    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "merge_latest", raise_interrupted)
        merge_deliveries(base, lines, str(tmp_path))
    assert latest_version(spark, str(tmp_path)) is None

    assert_matches_sql(
        merge_deliveries(base, lines, str(tmp_path)), MERGED_PASSENGERS, awkward_dir
    )
    version_dir = latest_version(spark, str(tmp_path))
    quarantine_df = spark.read.parquet(f"{version_dir}/quarantine")
    rejected_df = quarantine_df.select("file_name", "line_no", "line_text", "reason")
    assert_matches_sql(rejected_df, REJECTED_LINES, awkward_dir)
    assert set(
        collect_column(spark.read.parquet(f"{version_dir}/without_id"), "passenger_id")
    ) == {None}


def test_small_upsert_rewrites_only_affected_key_ranges(spark, tmp_path):
    ids = range(0, 2_000, 2)
    table_dir = f"{tmp_path}/the table"
    write_rows(
        tmp_path / "passengers.parquet",
        "passengers",
        [{"passenger_id": i} for i in ids],
    )

    def merge_csv(file_name, upsert_ids):
        (tmp_path / file_name).write_text(
            "".join(f"{i},1,3,Al,male,,0,0,T,1,,S\n" for i in upsert_ids)
        )
        csv_path = f"{tmp_path}/{file_name}"
        merged_df = ingest.merge_csv_deliveries(
            spark, str(tmp_path), table_dir, csv_path, 50
        )
        return merged_df, list_data_files(spark, latest_version(spark, table_dir))

    _, files_before = merge_csv("first.csv", [])
    merged_df, files_after = merge_csv("second.csv", [-5, 1_000, 2**62])
    expected = dict.fromkeys(ids) | dict.fromkeys([-5, 1_000, 2**62], "second.csv")
    assert_rows(merged_df.select("passenger_id", "source_file"), expected.items())

    replaced_files = set(files_before) - set(files_after)
    assert len(files_before) >= 20 and len(replaced_files) == 3
    assert all(prev.high < curr.low for prev, curr in zip(files_after, files_after[1:]))
    assert list_expired_files(spark, table_dir, keep_versions=2) == []
    expired_paths = list_expired_files(spark, table_dir, keep_versions=1)
    assert set(expired_paths) == {f"{table_dir}/{file.path}" for file in replaced_files}
    assert all(Path(path).is_file() for path in expired_paths)
    assert merge_csv("third.csv", [])[1] == files_after


@pytest.fixture
def spilling_sorts(spark):
    """Force every sort to spill after a few rows to simulate sorting a large table."""
    conf_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    conf.set(conf_key, "30")
    yield
    conf.remove(conf_key)


def test_split_ranges_do_not_overlap_when_write_spills(spark, tmp_path, spilling_sorts):
    table = RangeTable(spark, str(tmp_path), spark.range(0).schema, "id")
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "4"):
        for start in (0, 1):
            new_df, version_dir = (
                spark.range(start, 1_000, 2),
                f"{tmp_path}/version{start}",
            )
            table.rewrite(new_df, new_df.union, version_dir, rows_per_file=50)
            table = table.at_version(version_dir)
    assert all(prev.high < curr.low for prev, curr in zip(table.files, table.files[1:]))
    assert sorted(collect_column(table.read(), "id")) == list(range(1_000))


def test_duplicate_key_across_files_raises(spark, tmp_path):
    duplicates_df = spark.range(1).union(spark.range(1))
    table = RangeTable(spark, str(tmp_path), duplicates_df.schema, "id")
    with pytest.raises(ValueError, match="overlap in id"):
        table.rewrite(
            duplicates_df, duplicates_df.union, f"{tmp_path}/version", rows_per_file=1
        )
