"""Parse raw CSV text line by line, so that a malformed line does not affect any other.

A *lines DataFrame* has the columns of `LINES_SCHEMA`. Each line is either skipped (empty or the
header), parsed as a record, or rejected. Spark's built-in CSV parser silently repairs bad quoting
and does not report why a line failed, so lines are validated against regexes for the CSV dialect.
Parsing runs row by row in the JVM and also supports streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from musterkit.functions.columns import quoted
from musterkit.functions.csv_fields import (
    FIELD,
    field_pattern,
    unquote_field,
    parse_field,
    inferred_type,
    matches_pattern,
    split_raw_fields,
)
from musterkit.operators.joins import lookup_join
from musterkit.storage import folder_depth

LINE_KEY = ("file_name", "line_no")
LINE_POSITION_COLUMNS = ("file_name", "block_start", "position")
LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("delivered_at", TimestampNTZType()),
        StructField("line_text", StringType()),
    ]
)

# Enough to broadcast the offsets of a million blocks, which is 128 TB of text.
MAX_OFFSET_BYTES = 256 * 2**20


def relative_path(spark: SparkSession, source: str) -> Column:
    """Return each row's file path relative to ``source``, for use in a scan of that path."""
    scheme_pattern = "^[^/]*(?://[^/]*)?"
    dirs_pattern = f"(?:/[^/]+){{{folder_depth(spark, source)}}}/"
    encoded_path = regexp_replace(
        "_metadata.file_path", scheme_pattern + dirs_pattern, ""
    )
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or all files under a directory recursively, as unnumbered lines.

    ``file_name`` is the relative path and ``delivered_at`` is the modification time. Large files
    are read in parallel blocks, so the number of preceding lines is unknown during the scan.
    Instead of ``line_no``, each line has the `LINE_POSITION_COLUMNS`, from which it is derived
    using `compute_line_offsets`. Positions are not deterministic across scans, so they must be read
    from a single materialized copy.
    """
    return spark.read.text(path, recursiveFileLookup=True).select(
        relative_path(spark, path).alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("position"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("delivered_at"),
        col("value").alias("line_text"),
    )


def compute_line_offsets(line_positions: DataFrame) -> DataFrame:
    """Compute the per-block offset that converts a ``position`` to a line number.

    ``line_positions`` must include every line of the scan.
    """
    block_stats = line_positions.groupBy("file_name", "block_start").agg(
        count("*").alias("n"), F.max("position").alias("last")
    )
    last_line_no = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    return block_stats.select(
        "file_name", "block_start", (last_line_no - col("last")).alias("offset")
    )


def with_line_numbers(df: DataFrame, offsets: DataFrame) -> DataFrame:
    """Replace ``block_start`` and ``position`` with ``line_no``."""
    joined_df = lookup_join(
        df, offsets, ["file_name", "block_start"], "position", MAX_OFFSET_BYTES
    )
    other_columns = [name for name in df.columns if name not in LINE_POSITION_COLUMNS]
    return joined_df.selectExpr(
        "file_name", "position + offset AS line_no", *map(quoted, other_columns)
    )


def _add_raw_fields(lines: DataFrame, condition: Column) -> DataFrame:
    """Add ``_fields``, the raw fields of the lines that match ``condition``.

    The column is produced by a generator to block predicate pushdown. Otherwise, a downstream
    filter on a parsed value would repeat the regex match and split for each line.
    """
    fields = when(condition, split_raw_fields(col("line_text")))
    return lines.withColumn("_fields", explode(array(fields)))


@dataclass(frozen=True)
class CsvLayout:
    """The expected header and schema of incoming CSV lines."""

    header: tuple[str, ...]
    schema: StructType

    def __post_init__(self):
        if len(self.header) != len(self.schema):
            raise ValueError(
                "the header and the schema must have the same number of columns"
            )

    def is_data_line(self) -> Column:
        """Return a predicate that is true for lines that are neither empty nor the header."""
        return ~col("line_text").isin("", ",".join(self.header))

    def _has_fields(self, patterns: Sequence[str]) -> Column:
        return self.is_data_line() & matches_pattern(
            col("line_text"), ",".join(patterns)
        )

    def _is_well_formed(self) -> Column:
        return self._has_fields([FIELD] * len(self.header))

    def _is_record(self) -> Column:
        return self._has_fields(
            [field_pattern(field.dataType) for field in self.schema]
        )

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add ``is_record`` and the typed columns to every line, with nulls for non-records."""
        fields = col("_fields")
        parsed_columns = {
            field.name: parse_field(get(fields, index), field.dataType)
            for index, field in enumerate(self.schema)
        }
        tokenized_df = _add_raw_fields(lines, self._is_record())
        return tokenized_df.withColumns(
            {"is_record": fields.isNotNull(), **parsed_columns}
        ).drop("_fields")

    def records(
        self, lines: DataFrame, metadata_columns: Sequence[str] = LINE_KEY
    ) -> DataFrame:
        """Return the valid lines as typed rows, with ``metadata_columns`` first."""
        return (
            self.parse(lines)
            .filter("is_record")
            .select(*metadata_columns, *self.schema.names)
        )

    def _reason(self) -> Column:
        has_valid_quoting = matches_pattern(col("line_text"), f"{FIELD}(?:,{FIELD})*+")
        return (
            when(~has_valid_quoting, "quoting")
            .when(~self._is_well_formed(), "field_count")
            .otherwise("number")
        )

    def rejected(self, lines: DataFrame) -> DataFrame:
        """Return the data lines that fail validation, each with the first applicable ``reason``.

        The reasons are ``quoting``, ``field_count`` and ``number``.
        """
        invalid_lines = lines.filter(self.is_data_line() & ~self._is_record())
        return invalid_lines.select(
            *LINE_KEY, "line_text", self._reason().alias("reason")
        )

    def triage(self, lines: DataFrame) -> DataFrame:
        """Combine `parse` and `rejected` in a single pass.

        ``reason`` and ``line_text`` are null except for rejected lines.
        """
        is_rejected = self.is_data_line() & ~col("is_record")
        rejection_columns = {"reason": self._reason(), "line_text": col("line_text")}
        rejection_columns = {
            name: when(is_rejected, value) for name, value in rejection_columns.items()
        }
        return self.parse(lines).withColumns(rejection_columns)

    def infer_types(self, lines: DataFrame) -> DataFrame:
        """Infer each file's column types from its well-formed lines, ignoring the schema.

        Returns ``file_name, header_name, n_fields, n_missing, inferred_type``.
        """
        tokenized_df = _add_raw_fields(lines, self._is_well_formed())
        fields_df = tokenized_df.select(
            "file_name", posexplode("_fields").alias("at", "field")
        )
        unquoted_df = fields_df.withColumn("text", unquote_field(col("field")))
        column_stats = unquoted_df.groupBy("file_name", "at").agg(
            count("*").alias("n_fields"),
            count_if(col("text").isNull()).alias("n_missing"),
            inferred_type(col("text")).alias("inferred_type"),
        )
        header_name = get(lit(list(self.header)), "at").alias("header_name")
        return column_stats.select(
            "file_name", header_name, "n_fields", "n_missing", "inferred_type"
        )
