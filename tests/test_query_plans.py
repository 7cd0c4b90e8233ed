"""Check the physical plan properties that let jobs scale: scan counts, shuffles and pushdown."""

import re

import pytest

from musterkit.ml.forest import ForestSettings
from musterkit.operators.merge import latest_per_key
from musterkit.plans import (
    checks,
    features,
    holdout,
    ingest,
    profiling,
    rules,
    selection,
    survival,
    workflows,
)
from musterkit.sources.tables import (
    MANIFEST,
    load_manifest_lines,
    load_passengers,
    filter_valid_labels,
)
from tests.helpers import ScanCounter, executed_plan

TWO_TREE_SETTINGS = ForestSettings(n_trees=2)


def by_name(value):
    return getattr(value, "__name__", None)


@pytest.mark.parametrize(
    ("job", "n_scans"),
    [
        (checks.check_all_columns, 1),
        (checks.sql_check_counts, 1),
        (checks.category_coverage_check, 2),
        (ingest.csv_quality_report, 1),
        (profiling.category_counts, 1),
        (profiling.compare_feature_distributions, 2),
        (profiling.approx_frequent_values, 1),
        (rules.baseline_accuracy, 1),
        (rules.baseline_confusion_matrix, 1),
        (survival.survival_subtotals, 1),
        (survival.survival_by_class_interval, 1),
    ],
    ids=by_name,
)
def test_report_scans_each_table_once(spark, small_dir, job, n_scans):
    plan = executed_plan(job(spark, small_dir))
    assert plan.count("FileScan") == n_scans
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython|Window", plan)


@pytest.mark.parametrize(
    "job",
    [
        holdout.holdout_split,
        features.feature_matrix,
        features.one_hot_encode,
        features.impute_age_by_title_class,
        selection.preview_first_rows,
    ],
    ids=by_name,
)
def test_plan_has_no_shuffle(spark, small_dir, job):
    assert "ShuffleQueryStage" not in executed_plan(job(spark, small_dir))


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = executed_plan(survival.survival_by_class(spark, small_dir))
    assert "ReadSchema: struct<survived:int,pclass:int>" in plan
    assert "PushedFilters: [IsNotNull(pclass)]" in plan


def test_latest_per_key_partially_deduplicates_before_shuffle(spark, small_dir):
    records_df = MANIFEST.records(load_manifest_lines(spark, small_dir))
    plan = executed_plan(
        latest_per_key(records_df, "passenger_id", ["file_name", "line_no"])
    )
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_filtering_records_does_not_reparse_lines(spark, small_dir):
    records_df = filter_valid_labels(
        MANIFEST.records(load_manifest_lines(spark, small_dir))
    )
    assert executed_plan(records_df).count("regexp_extract_all") == 1


def test_exploration_report_scans_passengers_twice(spark, medium_dir):
    counter = ScanCounter(spark)
    profiling.build_exploration_report(
        counter.watch(load_passengers(spark, medium_dir))
    ).collect()
    assert counter.n_scans == 2


def test_explore_export_train_scans_at_most_ten_times(spark, medium_dir, monkeypatch):
    counter = ScanCounter(spark)
    passengers_df = counter.watch(load_passengers(spark, medium_dir))
    monkeypatch.setattr(workflows, "load_passengers", lambda *_: passengers_df)
    workflows.explore_export_train(
        spark, medium_dir, settings=TWO_TREE_SETTINGS
    ).collect()
    assert 0 < counter.n_scans <= 10


def test_csv_report_scans_records_at_most_seven_times(spark, medium_dir, monkeypatch):
    lines_counter = ScanCounter(spark)
    records_counter = ScanCounter(spark)

    def land_lines_spy(lines_df, output_dir):
        landed = ingest.land_lines(lines_counter.watch(lines_df), output_dir)
        return landed._replace(records=records_counter.watch(landed.records))

    monkeypatch.setattr(workflows, "land_lines", land_lines_spy)
    workflows.csv_to_model_report(
        spark, medium_dir, settings=TWO_TREE_SETTINGS
    ).collect()
    assert lines_counter.n_scans == 1 and 0 < records_counter.n_scans <= 7
