"""CSV ingestion jobs: loading, quarantining, data quality checks and upserts.

``source`` is a data directory, a Parquet table of raw lines, a CSV file or a directory of CSV files.
"""

from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from musterkit.operators.frames import (
    collect_bounded,
    create_small_dataframe,
    repartition_if_needed,
)
from musterkit.operators.merge import merge_latest
from musterkit.operators.profile import column_summary
from musterkit.operators.quality import run_checks
from musterkit.operators.range_table import ROWS_PER_FILE, RangeTable
from musterkit.plans.checks import record_checks
from musterkit.session import run_concurrently
from musterkit.sources.csv_files import read_csv
from musterkit.sources.csv_lines import (
    LINE_KEY,
    LINE_POSITION_COLUMNS,
    LINES_SCHEMA,
    compute_line_offsets,
    with_line_numbers,
)
from musterkit.sources.csv_tables import load_files, read_files
from musterkit.sources.tables import (
    KEY,
    MANIFEST,
    allows_line_breaks,
    load_manifest_lines,
    load_passengers,
    table_path,
)
from musterkit.storage import (
    Scratch,
    latest_version,
    glob_paths,
    new_staging_path,
    publish_version,
    write_partitions,
    write_table,
)

# Deduplication order: for each passenger, keep the record that sorts last by these columns.
DELIVERY_ORDER = ("delivered_at", "file_name", "line_no")

# Limit the directory count, since each one is loaded as a table by separate Spark jobs.
MAX_FOLDERS = 1_000


class LandedLines(NamedTuple):
    """The parsed records and quarantined lines written by `land_lines`."""

    records: DataFrame
    quarantine: DataFrame


def land_lines(lines_df: DataFrame, output_dir: str) -> LandedLines:
    """Write the typed ``records`` and ``quarantine`` tables in a single pass over the lines.

    Lines read directly from files have no line numbers yet, so they are written with their
    positions, along with the ``skipped`` line positions and the ``line_offsets`` table. Line
    numbers are then added on read.
    """
    has_line_numbers = "line_no" in lines_df.columns
    partition_names = ["records", "quarantine"] + (
        [] if has_line_numbers else ["skipped"]
    )
    partition_expr = when(col("is_record"), "records").when(
        col("reason").isNotNull(), "quarantine"
    )
    classified_df = (
        MANIFEST.triage(lines_df)
        .withColumn("part", partition_expr.otherwise("skipped"))
        .drop("is_record")
    )
    write_partitions(
        classified_df.filter(col("part").isin(partition_names)),
        "part",
        partition_names,
        output_dir,
    )

    reader = lines_df.sparkSession.read.schema(classified_df.drop("part").schema)
    partition_dfs = [reader.parquet(f"{output_dir}/{name}") for name in partition_names]
    records_df, quarantine_df = partition_dfs[:2]
    if not has_line_numbers:
        positions_df = reduce(DataFrame.union, partition_dfs).select(
            *LINE_POSITION_COLUMNS
        )
        offsets_df = write_table(
            compute_line_offsets(positions_df), f"{output_dir}/line_offsets"
        )
        records_df, quarantine_df = (
            with_line_numbers(df, offsets_df) for df in partition_dfs[:2]
        )
    return LandedLines(
        records_df.select(*LINE_KEY, "delivered_at", *MANIFEST.schema.names),
        quarantine_df.select(*LINE_KEY, "line_text", "reason"),
    )


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a well-formed CSV file or directory with a header row, inferring the schema.

    Columns are inferred as bigint, double or string. Mismatched headers and malformed rows raise
    errors; use `csv_files_load` to align headers and quarantine malformed rows instead.
    """
    return read_csv(spark, path, multi_line=allows_line_breaks(spark))


def csv_files_load(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files with per-file headers into typed tables, aligning columns by name.

    ``source`` is a directory of files for one table, or a data directory whose ``csv_files`` holds
    the files for several tables. Writes ``records`` and ``quarantine`` for each table, and returns
    ``folder, column_name, inferred_type, n_records, n_missing, n_rejected``.
    """
    output_dir = output_dir or new_staging_path(spark, "csv_files_load")
    if glob_paths(spark, table_path(source, "csv_files")):
        files_df = repartition_if_needed(
            spark.read.parquet(table_path(source, "csv_files"))
        )
    else:
        files_df = read_files(spark, source).withColumn("folder", lit("files"))
    error_message = f"more than {MAX_FOLDERS} folders of CSV files"
    folders = collect_bounded(
        files_df.select("folder").distinct(), MAX_FOLDERS, error_message
    )

    def load_folder(folder: str) -> list[tuple]:
        load_result = load_files(files_df.filter(col("folder") == folder))
        table_dir = f"{output_dir}/table-{quote(folder, safe='')}"
        n_rejected = write_table(
            load_result.rejected, f"{table_dir}/quarantine"
        ).count()
        if not load_result.header_names:
            return []
        records_df = write_table(load_result.records, f"{table_dir}/records")
        column_stats = column_summary(records_df).orderBy("column_no").collect()
        return [
            (folder, column, dtype, row.n_rows, row.n_missing, n_rejected)
            for column, (_, dtype), row in zip(
                load_result.header_names, records_df.dtypes, column_stats
            )
        ]

    reports = run_concurrently(
        spark, *(partial(load_folder, row.folder) for row in folders)
    )
    return create_small_dataframe(
        spark,
        [row for report in reports for row in report],
        "folder string, column_name string, inferred_type string, "
        "n_records bigint, n_missing bigint, n_rejected bigint",
    )


def csv_load(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV data into a typed table and quarantine malformed lines.

    Writes ``records`` and ``quarantine``. Returns each record with its ``file_name`` and
    ``line_no``; duplicates and records with a null ID are kept.
    """
    output_dir = output_dir or new_staging_path(spark, "csv_load")
    return land_lines(load_manifest_lines(spark, source), output_dir).records.drop(
        "delivered_at"
    )


def csv_rejected_lines(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed lines with their file name, line number and rejection reason.

    Writes and returns ``quarantine``, which the data provider can use to fix the source files.
    ``reason`` is ``quoting``, ``field_count`` or ``number``.
    """
    output_dir = output_dir or new_staging_path(spark, "csv_rejected_lines")
    lines_df = load_manifest_lines(spark, source)
    if "line_no" in lines_df.columns:
        return write_table(MANIFEST.rejected(lines_df), f"{output_dir}/quarantine")
    with Scratch(spark) as scratch:
        positions_df = scratch.table(
            MANIFEST.triage(lines_df).select(
                *LINE_POSITION_COLUMNS, "line_text", "reason"
            )
        )
        rejected_df = with_line_numbers(
            positions_df.dropna(subset="reason"), compute_line_offsets(positions_df)
        )
        return write_table(rejected_df, f"{output_dir}/quarantine")


def csv_infer_types(spark: SparkSession, source: str) -> DataFrame:
    """Infer column types per file to detect numeric columns that would be read as strings.

    Returns ``file_name, header_name, n_fields, n_missing, inferred_type``.
    """
    return MANIFEST.infer_types(load_manifest_lines(spark, source))


def csv_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Run data quality checks on names, labels and ages, per file and overall.

    Returns ``file_name, check_name, column_name, n_violations, passed``, with a null ``file_name``
    for the overall totals. Rejected lines are not checked, and a file with no records passes.
    """
    parsed_df = MANIFEST.parse(load_manifest_lines(spark, source))
    checks = list(record_checks(parsed_df).values())
    return run_checks(parsed_df, checks, by=["file_name"], applies=col("is_record"))


def merge_deliveries(
    base: DataFrame,
    lines_df: DataFrame,
    table_dir: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Upsert incoming records into the `RangeTable` at ``table_dir``, initialized from ``base``.

    Each call publishes a new version, rewriting only the key ranges that contain incoming IDs.
    The version also stores the incoming ``records`` and the rejected rows (``quarantine``,
    ``without_id``). The table tracks row lineage, so merges are idempotent and order-independent.
    """
    spark = base.sparkSession
    initial_df = base.withColumns(
        {
            column: lit(None).cast(LINES_SCHEMA[column].dataType)
            for column in DELIVERY_ORDER
        }
    )
    previous_version = latest_version(spark, table_dir)
    table = RangeTable(spark, table_dir, initial_df.schema, KEY).at_version(
        previous_version
    )

    def write_version(path: str) -> None:
        records_df = land_lines(lines_df, path).records
        updates_df = records_df.filter(col(KEY).isNotNull())

        def upsert(affected_df: DataFrame) -> DataFrame:
            return merge_latest(
                affected_df if previous_version else initial_df,
                updates_df,
                KEY,
                DELIVERY_ORDER,
            )

        run_concurrently(
            spark,
            lambda: table.rewrite(updates_df, upsert, path, rows_per_file),
            lambda: records_df.filter(col(KEY).isNull()).write.parquet(
                f"{path}/without_id"
            ),
        )

    current_df = table.at_version(
        publish_version(spark, table_dir, write_version)
    ).read()
    return current_df.select(*base.columns, col("file_name").alias("source_file"))


def merge_csv_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Upsert new passengers, labels and corrections from CSV into the labelled dataset.

    ``deliveries`` defaults to the manifest lines in ``data_dir``. Reuse ``output_dir`` to merge
    more files incrementally; only the data files containing the incoming IDs are rewritten.
    """
    output_dir = output_dir or new_staging_path(spark, "merge_csv_deliveries")
    lines_df = load_manifest_lines(spark, deliveries or data_dir)
    return merge_deliveries(
        load_passengers(spark, data_dir), lines_df, output_dir, rows_per_file
    )
