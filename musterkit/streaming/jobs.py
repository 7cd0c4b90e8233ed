"""Streaming jobs that incrementally process incoming passengers and CSV lines.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. Results do not depend
on arrival order, batch size or restarts. The transformation logic is shared with the batch jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    to_date,
)

from musterkit.functions.columns import explode_rows
from musterkit.ml.forest import ForestModel, ForestSettings
from musterkit.ml.metrics import CONFUSION_OUTCOMES, confusion_count_exprs
from musterkit.operators.joins import broadcast_if_small
from musterkit.operators.profile import categories, distinct_values
from musterkit.operators.relational import union_with_origin
from musterkit.plans.checks import record_checks
from musterkit.plans.scoring import score_passengers, train_survival_model
from musterkit.plans.survival import survival_rates
from musterkit.sources.tables import (
    CATEGORICAL_INPUTS,
    KEY,
    LABEL,
    MANIFEST,
    MODEL_INPUTS,
    SCHEMAS,
    load_passengers,
    table_path,
    filter_valid_labels,
)
from musterkit.storage import latest_version, new_staging_path, publish_version
from musterkit.streaming.runtime import (
    TriggerSettings,
    append_to_tables,
    deduplicate_stream,
    publish_snapshots,
    read_stream,
)


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str, pace: TriggerSettings
) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table), SCHEMAS[table], pace)


def _load_or_train_model(
    spark: SparkSession, data_dir: str, output_dir: str, settings: ForestSettings
) -> ForestModel:
    """Load the job's model, training it only on the first run so restarts score consistently."""

    def train_and_save(path: str) -> None:
        train_survival_model(load_passengers(spark, data_dir), settings).save(path)

    model_dir = f"{output_dir}/model"
    return ForestModel.load(
        latest_version(spark, model_dir)
        or publish_version(spark, model_dir, train_and_save)
    )


def stream_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Append incoming CSV lines to ``records`` and ``quarantine``, and summarize both per file.

    Each line is written exactly once. Returns ``file_name, n_records, n_rejected, n_ids,
    n_survived, max_fare`` from the written tables.
    """
    output_dir = output_dir or new_staging_path(spark, "stream_csv_load")
    lines_df = _read_table_stream(spark, data_dir, "manifest_lines", pace)
    streams = {
        "records": MANIFEST.records(lines_df),
        "quarantine": MANIFEST.rejected(lines_df),
    }
    written_df = union_with_origin(
        append_to_tables(streams, output_dir, pace), "table_name"
    )
    return written_df.groupBy("file_name").agg(
        count_if(col("table_name") == "records").alias("n_records"),
        count_if(col("table_name") == "quarantine").alias("n_rejected"),
        count_distinct(KEY).alias("n_ids"),
        count_if(col(LABEL) == 1).alias("n_survived"),
        F.max("fare").alias("max_fare"),
    )


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Maintain ``daily_quality``, the data quality check results per delivery day.

    Late-arriving lines count towards their original delivery day. ``passed`` is true when no
    record for the day has an invalid name, a missing label or a missing age.
    """
    output_dir = output_dir or new_staging_path(spark, "stream_daily_quality")
    parsed_df = MANIFEST.parse(
        _read_table_stream(spark, data_dir, "manifest_lines", pace)
    )
    checks = record_checks(parsed_df)
    is_record = col("is_record")
    daily_counts_df = parsed_df.groupBy(
        to_date("delivered_at").alias("delivery_day")
    ).agg(
        count_if(is_record).alias("n_records"),
        count_if(MANIFEST.is_data_line() & ~is_record).alias("n_rejected"),
        *(
            count_if(is_record & check.violated).alias(name)
            for name, check in checks.items()
        ),
    )
    report_df = daily_counts_df.withColumn("passed", greatest(*checks) == 0)
    return publish_snapshots(report_df, "daily_quality", output_dir, pace)


def stream_survival_by_class(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Maintain ``survival_by_class`` from the stream of labelled passengers.

    Returns ``pclass, n, n_labelled, survival_rate``, matching the batch job.
    """
    output_dir = output_dir or new_staging_path(spark, "stream_survival_by_class")
    rates_df = survival_rates(
        _read_table_stream(spark, data_dir, "passengers", pace), ["pclass"]
    )
    return publish_snapshots(rates_df, "survival_by_class", output_dir, pace)


def stream_unseen_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Maintain ``unseen_categories``: ``embarked`` and ``sex`` values absent from labelled data.

    Scoring rejects these passengers, so a growing ``n_rows`` means the model needs retraining.
    """
    output_dir = output_dir or new_staging_path(spark, "stream_unseen_categories")
    labelled_df = load_passengers(spark, data_dir)
    known_df = broadcast_if_small(distinct_values(labelled_df, CATEGORICAL_INPUTS))
    incoming_df = categories(
        _read_table_stream(spark, data_dir, "new_passengers", pace), CATEGORICAL_INPUTS
    )
    # Aggregate before the join so it sees one row per category, regardless of skew.
    counts_df = incoming_df.groupBy(*known_df.columns).agg(count("*").alias("n_rows"))

    def filter_unseen(batch_df: DataFrame) -> DataFrame:
        return batch_df.join(known_df, known_df.columns, "left_anti")

    return publish_snapshots(
        counts_df, "unseen_categories", output_dir, pace, filter_unseen
    )


def stream_score_passengers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
    pace: TriggerSettings = TriggerSettings(),
    thin_repeats: bool = True,
) -> DataFrame:
    """Deduplicate incoming passengers by id and append one score for each to ``scores``.

    Duplicates can arrive arbitrarily late, so every id stays in state. `build_session` configures
    RocksDB as the state store. ``thin_repeats`` deduplicates before the shuffle to mitigate hot
    keys, at the cost of an extra Python step.
    """
    output_dir = output_dir or new_staging_path(spark, "stream_score_passengers")
    model = _load_or_train_model(spark, data_dir, output_dir, settings)
    incoming_df = _read_table_stream(spark, data_dir, "new_passengers", pace).select(
        KEY, *MODEL_INPUTS
    )
    scores_df = score_passengers(
        model, deduplicate_stream(incoming_df, KEY, thin_repeats)
    )
    return append_to_tables({"scores": scores_df}, output_dir, pace)["scores"]


def stream_model_confusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Maintain the saved model's ``confusion_matrix`` over incoming labelled records.

    Use it to monitor model performance on new data. Returns ``actual, predicted, n`` and
    ``n_actual``, the number of records with that actual label.
    """
    output_dir = output_dir or new_staging_path(spark, "stream_model_confusion")
    model = _load_or_train_model(spark, data_dir, output_dir, settings)
    records_df = MANIFEST.records(
        _read_table_stream(spark, data_dir, "manifest_lines", pace)
    )
    counts_df = model.score(filter_valid_labels(records_df)).agg(
        *confusion_count_exprs(LABEL)
    )
    n_actual = [col("tn") + col("fp"), col("fn") + col("tp")]
    matrix_rows = explode_rows(
        {
            "actual": actual,
            "predicted": predicted,
            "n": col(name),
            "n_actual": n_actual[actual],
        }
        for name, (actual, predicted) in CONFUSION_OUTCOMES.items()
    )
    return publish_snapshots(
        counts_df.select(matrix_rows), "confusion_matrix", output_dir, pace
    )
