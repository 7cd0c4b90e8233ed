"""Test that streaming jobs match batch results despite out-of-order input and restarts."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from musterkit.ml.forest import ForestModel, ForestSettings
from musterkit.plans.ingest_sql import CSV_RECORDS, REJECTED_LINES
from musterkit.plans.scoring import score_new_passengers
from musterkit.plans.survival_sql import SURVIVAL_BY_CLASS
from musterkit.sources.tables import MANIFEST, load_manifest_lines, filter_valid_labels
from musterkit.storage import COMMIT_MARKER, VersionPublisher, latest_version
from musterkit.streaming import jobs, jobs_sql, runtime
from musterkit.streaming.runtime import TriggerSettings
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    executed_plan,
    read_rows,
    write_rows,
)

ONE_FILE_PER_BATCH = TriggerSettings(files_per_batch=1)


class FileStreamSimulator:
    """Simulate a file source by shuffling a table from ``source_dir`` into three part files."""

    def __init__(self, source_dir, table, base_dir):
        self.data_dir = str(base_dir / "data")
        self.output_dir = str(base_dir / "out")
        self.table = table
        self.table_dir = base_dir / "data" / f"{table}.parquet"
        self.table_dir.mkdir(parents=True)
        if table != "passengers":
            shutil.copy(f"{source_dir}/passengers.parquet", self.data_dir)
        self.rows = read_rows(source_dir, table)
        random.Random(0).shuffle(self.rows)

    def deliver(self, *part_ids):
        for part_id in part_ids:
            # Stage and rename atomically so a running stream never reads a partial file.
            staging_path = self.table_dir / "_staged"
            write_rows(staging_path, self.table, self.rows[part_id::3])
            staging_path.replace(self.table_dir / f"part-{part_id}.parquet")

    def run(self, spark, job, pace=ONE_FILE_PER_BATCH, **options):
        return job(spark, self.data_dir, self.output_dir, pace=pace, **options)

    def run_with_restarts(self, spark, job, **options):
        for part_ids in [(2,), (0, 1), ()]:
            self.deliver(*part_ids)
            result_df = self.run(spark, job, **options)
        return result_df


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (jobs.stream_daily_quality, "manifest_lines", jobs_sql.DAILY_QUALITY),
        (jobs.stream_survival_by_class, "passengers", SURVIVAL_BY_CLASS),
        (jobs.stream_unseen_categories, "new_passengers", jobs_sql.UNSEEN_CATEGORIES),
    ],
    ids=["daily quality", "survival by class", "unseen categories"],
)
def test_aggregations_count_each_row_exactly_once(
    spark, awkward_dir, tmp_path, job, table, sql
):
    result_df = FileStreamSimulator(awkward_dir, table, tmp_path).run_with_restarts(
        spark, job
    )
    assert_matches_sql(result_df, sql, awkward_dir)


def test_csv_load_ingests_each_line_exactly_once(spark, awkward_dir, tmp_path):
    simulator = FileStreamSimulator(awkward_dir, "manifest_lines", tmp_path)
    result_df = simulator.run_with_restarts(spark, jobs.stream_csv_load)
    assert_matches_sql(result_df, jobs_sql.LOADED_FILES, awkward_dir)
    for name, sql in {"records": CSV_RECORDS, "quarantine": REJECTED_LINES}.items():
        assert_matches_sql(
            spark.read.parquet(f"{simulator.output_dir}/{name}"), sql, awkward_dir
        )


def test_csv_load_resumes_after_failed_batch(spark, awkward_dir, tmp_path):
    simulator = FileStreamSimulator(awkward_dir, "manifest_lines", tmp_path)
    simulator.deliver(0, 1)
    # Simulate a corrupt file, which is replaced with a valid one before the restart.
    (simulator.table_dir / "part-2.parquet").write_text("cut short")
    with pytest.raises(StreamingQueryException):
        simulator.run(spark, jobs.stream_csv_load)
    assert not spark.streams.active
    simulator.deliver(2)
    assert_matches_sql(
        simulator.run(spark, jobs.stream_csv_load), jobs_sql.LOADED_FILES, awkward_dir
    )


def test_replaying_published_but_uncommitted_batch_is_idempotent(
    spark, awkward_dir, tmp_path
):
    original_publish = VersionPublisher.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise InterruptedError

    simulator = FileStreamSimulator(awkward_dir, "passengers", tmp_path)
    simulator.deliver(0, 1, 2)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionPublisher, "publish", publish_then_fail)
        simulator.run(spark, jobs.stream_survival_by_class)
    result_df = simulator.run(spark, jobs.stream_survival_by_class)
    assert_matches_sql(result_df, SURVIVAL_BY_CLASS, awkward_dir)


def test_processing_time_trigger_publishes_until_stopped(spark, awkward_dir, tmp_path):
    simulator = FileStreamSimulator(awkward_dir, "passengers", tmp_path)
    simulator.deliver(0)
    trigger = TriggerSettings(interval="200 milliseconds", files_per_batch=1)

    def wait_for_versions(min_count):
        deadline = time.monotonic() + 60
        while (
            len(list(tmp_path.glob(f"out/survival_by_class/*/{COMMIT_MARKER}")))
            < min_count
        ):
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            simulator.run, spark, jobs.stream_survival_by_class, trigger
        )
        try:
            wait_for_versions(1)
            simulator.deliver(1, 2)
            wait_for_versions(3)
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(future.result(), SURVIVAL_BY_CLASS, awkward_dir)


@pytest.mark.parametrize("job", [jobs.stream_csv_load, jobs.stream_daily_quality])
def test_empty_source_returns_empty_result(spark, awkward_dir, tmp_path, job):
    assert (
        FileStreamSimulator(awkward_dir, "manifest_lines", tmp_path)
        .run(spark, job)
        .isEmpty()
    )


def test_streaming_scores_match_deduplicated_batch_scores(spark, awkward_dir, tmp_path):
    settings = ForestSettings(n_trees=3, max_depth=4)
    simulator = FileStreamSimulator(awkward_dir, "new_passengers", tmp_path)
    streamed_df = simulator.run_with_restarts(
        spark, jobs.stream_score_passengers, settings=settings
    )
    batch_df = score_new_passengers(spark, awkward_dir, settings=settings)
    assert_rows(streamed_df, batch_df.distinct().collect())
    assert len(list((tmp_path / "out" / "model").iterdir())) == 1


def test_streaming_confusion_matrix_matches_saved_model(spark, medium_dir, tmp_path):
    simulator = FileStreamSimulator(medium_dir, "manifest_lines", tmp_path)
    confusion_df = simulator.run_with_restarts(spark, jobs.stream_model_confusion)

    model = ForestModel.load(latest_version(spark, f"{simulator.output_dir}/model"))
    labeled_df = filter_valid_labels(
        MANIFEST.records(load_manifest_lines(spark, medium_dir))
    )
    pairs = [
        tuple(row)
        for row in model.score(labeled_df).select("survived", "predicted").collect()
    ]
    labels = [actual for actual, _ in pairs]
    expected = [
        (*pair, pairs.count(pair), labels.count(pair[0]))
        for pair in product((0, 1), (0, 1))
    ]
    assert_rows(confusion_df, expected)
    n_correct = pairs.count((0, 0)) + pairs.count((1, 1))
    assert n_correct - max(labels.count(0), labels.count(1)) >= 0.08 * len(pairs)


def test_run_retains_only_latest_versions(spark, awkward_dir, tmp_path):
    simulator = FileStreamSimulator(awkward_dir, "passengers", tmp_path)
    simulator.deliver(0, 1, 2)
    result_df = simulator.run(
        spark, jobs.stream_survival_by_class, TriggerSettings(None, 1, keep_versions=2)
    )
    assert_matches_sql(result_df, SURVIVAL_BY_CLASS, awkward_dir)
    assert len(list((tmp_path / "out" / "survival_by_class").iterdir())) == 2


def test_deduplicate_stream_can_run_without_python_udf(spark):
    deduplicated_df = runtime.deduplicate_stream(
        spark.range(9).selectExpr("id % 3 AS id"), "id", False
    )
    assert deduplicated_df.count() == 3 and "Arrow" not in executed_plan(
        deduplicated_df
    )
