"""Load whole CSV files whose headers are not known in advance and may differ between files.

A *files DataFrame* has the columns ``file_path`` and ``content``. Each file's first row is its
header, and files are aligned by column name. Quoted fields may contain line breaks. A row with
invalid quoting, or a field count that differs from its header, is rejected without failing the load.

Rows are split and validated in the JVM. Each file is held in memory by a single task, so this suits
many moderately sized files. Use `csv_files.read_csv` to read large, well-formed files in parallel.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    get,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from musterkit.functions.csv_fields import (
    FIELD,
    unquote_field,
    inferred_type,
    matches_pattern,
    split_raw_fields,
    unquoted,
)
from musterkit.operators.frames import collect_bounded, create_small_dataframe
from musterkit.sources.csv_lines import relative_path
from musterkit.storage import materialize

# A row ends at the first unquoted line break. An unterminated quote consumes the rest of the file.
LENIENT_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"?+)?+[^,\r\n]*+'
ROW_PATTERN = rf"(?=[^\r\n]){LENIENT_FIELD_PATTERN}(?:,{LENIENT_FIELD_PATTERN})*+"

MAX_HEADERS = 100_000


@dataclass(frozen=True)
class LoadedFiles:
    """The typed ``records`` and ``rejected`` rows loaded from a set of files.

    Spark column names are case-insensitive, so names that differ only by case get a suffix in
    ``records``. ``header_names`` lists each column's name as it appears in the files.
    """

    records: DataFrame
    header_names: list[str]
    rejected: DataFrame


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files under a directory recursively, as ``file_path, content`` rows."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(relative_path(spark, path), "value").toDF(
        "file_path", "content"
    )


def column_names(header: Sequence[str], key: Callable[[str], str] = str) -> list[str]:
    """Return unique column names for a header.

    Empty fields are named by position, and duplicates get the first unused suffix: ``.1``, ``.2``.
    """
    names = [name or f"Unnamed: {position}" for position, name in enumerate(header)]
    reserved, seen = set(map(key, names)), set()
    for position, name in enumerate(names):
        if key(name) in seen:
            candidates = (f"{name}.{n}" for n in count(1))
            names[position] = next(
                candidate for candidate in candidates if key(candidate) not in reserved
            )
            reserved.add(key(names[position]))
        seen.add(key(name))
    return names


def load_files(files: DataFrame, max_headers: int = MAX_HEADERS) -> LoadedFiles:
    """Align the files by header name, and infer each column's type from all its values.

    Columns follow the order of the most frequent header, with any others appended. A column is null
    for files that do not have it. Fails if there are more than ``max_headers`` distinct headers.
    Rejected rows have ``file_path, row_no, row_text, reason``; the header is row 1.
    """
    rows_df = materialize(_split(files))
    headers_df = (
        rows_df.filter("row_no = 1 AND reason IS NULL")
        .groupBy("header_id", "fields")
        .count()
    )
    headers_df = headers_df.withColumn("fields", transform("fields", unquoted))
    headers = collect_bounded(
        headers_df, max_headers, f"more than {max_headers} different headers"
    )
    headers.sort(key=lambda header: (-header["count"], header.fields))
    indices_by_header = {
        header.header_id: dict(zip(column_names(header.fields), count()))
        for header in headers
    }
    names = list(
        dict.fromkeys(
            name for indices in indices_by_header.values() for name in indices
        )
    )

    layouts = [
        (header_id, [indices.get(name, -1) for name in names])
        for header_id, indices in indices_by_header.items()
    ]
    layouts = create_small_dataframe(
        files.sparkSession, layouts, "header_id string, places array<int>"
    )
    string_df = (
        rows_df.filter("row_no > 1 AND reason IS NULL")
        .join(broadcast(layouts), "header_id")
        .select(
            *(unquote_field(get("fields", get("places", i))) for i in range(len(names)))
        )
        .toDF(*(f"_{i}" for i in range(len(names))))
    )
    columns = [col(name) for name in string_df.columns]
    types = string_df.agg(*map(inferred_type, columns)).first() if columns else []
    records = string_df.select(
        *(column.cast(dtype or "string") for column, dtype in zip(columns, types))
    )
    rejected = rows_df.filter("row_no > 1 AND reason IS NOT NULL")
    return LoadedFiles(
        records.toDF(*column_names(names, str.lower)),
        names,
        rejected.select("file_path", "row_no", "row_text", "reason"),
    )


def _split(files: DataFrame) -> DataFrame:
    """Split files into rows of raw ``fields``, with ``row_text`` and ``reason`` set if rejected."""
    content = regexp_replace("content", r"\A\ufeff", "")
    valid_row_pattern = f"{FIELD}(?:,{FIELD})*+"
    header = get("rows", 0)
    row_text = col("row_text")
    file_rows_df = files.select(
        "file_path", regexp_extract_all(content, lit(ROW_PATTERN), 0)
    )
    file_rows_df = file_rows_df.toDF("file_path", "rows").withColumns(
        {
            "header_id": md5(header),
            "n_columns": when(
                matches_pattern(header, valid_row_pattern),
                array_size(split_raw_fields(header)),
            ),
        }
    )
    reason = (
        when(col("n_columns").isNull(), "header")
        .when(col("fields").isNull(), "quoting")
        .when(array_size("fields") != col("n_columns"), "field_count")
    )
    return (
        file_rows_df.select("*", posexplode("rows").alias("position", "row_text"))
        .withColumn(
            "fields",
            when(
                matches_pattern(row_text, valid_row_pattern), split_raw_fields(row_text)
            ),
        )
        .select(
            "file_path",
            (col("position") + 1).cast("bigint").alias("row_no"),
            "header_id",
            "fields",
            reason.alias("reason"),
            when(reason.isNotNull(), row_text).alias("row_text"),
        )
    )
