"""Tests that jobs with exact results match their reference SQL on sample and edge-case data."""

import pytest

from musterkit.plans import (
    checks,
    checks_sql,
    features,
    features_sql,
    holdout,
    holdout_sql,
    ingest,
    ingest_sql,
    profiling,
    profiling_sql,
    rules,
    rules_sql,
    selection,
    selection_sql,
    survival,
    survival_sql,
    text,
    text_sql,
)
from musterkit.sources.tables import SCHEMAS
from musterkit.streaming import jobs as streams
from musterkit.streaming import jobs_sql as streams_sql
from tests.helpers import assert_matches_sql, write_rows

REFERENCE_SQL = {
    ingest.csv_load: ingest_sql.CSV_RECORDS,
    ingest.csv_rejected_lines: ingest_sql.REJECTED_LINES,
    ingest.csv_infer_types: ingest_sql.INFERRED_TYPES,
    ingest.csv_quality_report: ingest_sql.QUALITY_REPORT,
    ingest.merge_csv_deliveries: ingest_sql.MERGED_PASSENGERS,
    selection.preview_first_rows: selection_sql.FIRST_ROWS,
    selection.select_model_columns: selection_sql.MODEL_COLUMNS,
    selection.separate_features_label: selection_sql.FEATURES_WITHOUT_LABEL,
    selection.rows_missing_age_or_label: selection_sql.ROWS_MISSING_AGE_OR_LABEL,
    selection.complete_model_rows: selection_sql.COMPLETE_MODEL_ROWS,
    selection.tickets_only_labelled: selection_sql.TICKETS_ONLY_IN_LABELLED,
    selection.stack_passenger_lists: selection_sql.ALL_PASSENGERS,
    text.text_piece_counts: text_sql.TOKEN_COUNTS,
    text.malformed_name_rows: text_sql.MALFORMED_NAMES,
    text.split_ticket_pieces: text_sql.TICKET_TOKENS,
    text.parse_names: text_sql.NAME_PARTS,
    profiling.schema_summary: profiling_sql.SCHEMA_SUMMARY,
    profiling.missing_value_profile: profiling_sql.MISSING_VALUE_PROFILE,
    profiling.missing_value_mask: profiling_sql.MISSING_VALUE_MASK,
    profiling.distinct_categories: profiling_sql.DISTINCT_CATEGORIES,
    profiling.category_counts: profiling_sql.CATEGORY_COUNTS,
    profiling.numeric_histograms: profiling_sql.HISTOGRAMS,
    profiling.compare_feature_distributions: profiling_sql.FEATURE_DISTRIBUTIONS,
    profiling.exploration_report: profiling_sql.EXPLORATION_REPORT,
    checks.sql_check_counts: checks_sql.CHECK_COUNTS,
    checks.check_all_columns: checks_sql.ALL_COLUMN_CHECKS,
    checks.category_coverage_check: checks_sql.CATEGORY_COVERAGE,
    checks.scoring_input_check: checks_sql.SCORING_INPUT_PROBLEMS,
    survival.survival_by_class: survival_sql.SURVIVAL_BY_CLASS,
    survival.survival_by_cabin_flag: survival_sql.SURVIVAL_BY_CABIN_FLAG,
    survival.survival_by_family_size: survival_sql.SURVIVAL_BY_FAMILY_SIZE,
    survival.survival_by_age_bin: survival_sql.SURVIVAL_BY_AGE_BIN,
    survival.survival_by_title: survival_sql.SURVIVAL_BY_TITLE,
    survival.survival_subtotals: survival_sql.SURVIVAL_SUBTOTALS,
    features.impute_median: features_sql.MEDIAN_IMPUTED,
    features.impute_mean: features_sql.MEAN_IMPUTED,
    features.impute_most_frequent: features_sql.MODE_IMPUTED,
    features.impute_age_by_title_class: features_sql.AGE_BY_TITLE_AND_CLASS,
    features.minmax_scale: features_sql.MINMAX_SCALED,
    features.one_hot_encode: features_sql.ONE_HOT_INDICATORS,
    features.fit_preparation: features_sql.PREPROCESSOR_SLOTS,
    holdout.export_reload_check: holdout_sql.RELOADED_VALUE_COUNTS,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    features.engineered_feature_table: features_sql.ENGINEERED_FEATURES,
    features.ticket_group_features: features_sql.TICKET_GROUP_FEATURES,
    rules.baseline_accuracy: rules_sql.BASELINE_ACCURACY,
    rules.baseline_confusion_matrix: rules_sql.BASELINE_CONFUSION,
    rules.best_split_per_feature: rules_sql.BEST_SPLITS,
    rules.grow_decision_tree: rules_sql.DECISION_TREE,
    streams.stream_csv_load: streams_sql.LOADED_FILES,
    streams.stream_daily_quality: streams_sql.DAILY_QUALITY,
    streams.stream_survival_by_class: survival_sql.SURVIVAL_BY_CLASS,
    streams.stream_unseen_categories: streams_sql.UNSEEN_CATEGORIES,
}


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), REFERENCE_SQL[job], data_dir)


# These jobs fit imputation values, ranges or categories, so they require non-empty input.
FITTING_JOBS = {
    profiling.compare_feature_distributions,
    features.impute_median,
    features.impute_mean,
    features.impute_most_frequent,
    features.minmax_scale,
    features.one_hot_encode,
    features.fit_preparation,
    features.feature_matrix,
    features.engineered_feature_table,
    rules.grow_decision_tree,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_handles_empty_tables(spark, tmp_path, job):
    for table in SCHEMAS:
        write_rows(tmp_path / f"{table}.parquet", table, [])
    if job in FITTING_JOBS:
        with pytest.raises(ValueError, match="column (age|embarked)"):
            job(spark, str(tmp_path))
    else:
        assert_matches_sql(job(spark, str(tmp_path)), REFERENCE_SQL[job], str(tmp_path))
