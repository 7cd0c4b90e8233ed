"""Exact column statistics from a bounded-size summary, without shuffling the raw values.

One scan counts the values of categorical columns and builds a histogram of each numeric column,
using buckets about 1% wide that track their min and max. This is enough for ranges, means and
modes. Medians need further scans that split only the bucket containing the median: usually one
scan, and at most four. Unlike a quantile sketch, the histogram is independent of row order and
partitioning.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log2, signum, when

from musterkit.functions.missing import as_category, filled, finite
from musterkit.operators.frames import (
    collect_bounded,
    melt_fields,
    require_columns,
    row_count,
)

BUCKETS_PER_OCTAVE = 64
# Positive and negative doubles each span 2,098 octaves (powers of two).
MAX_BUCKETS = 2 * 2_100 * BUCKETS_PER_OCTAVE
SPLIT_BUCKETS = 2**14
# A bucket holding more than this fraction of a column is too coarse for quantile binning.
DENSE_BUCKET_SHARE = 1 / 8

# Each category adds a slot to every feature vector, so higher cardinality is an error by default.
MAX_CATEGORIES = 10_000


class Bucket(NamedTuple):
    """A histogram bucket of ``n`` values, with observed minimum ``low`` and maximum ``high``."""

    low: float
    high: float
    n: int
    total: float


def log_bucket(value: Column) -> Column:
    """Return a non-decreasing, log-scale bucket ID with at most `MAX_BUCKETS` distinct values."""
    # The smallest positive double is 2 ** -1074, so the offset keeps every magnitude positive.
    magnitude = floor((log2(F.abs(value)) + 1075) * BUCKETS_PER_OCTAVE)
    return signum(value).cast("bigint") * coalesce(magnitude, lit(0))


def _sub_bucket(value: Column, buckets: Sequence[Bucket]) -> Column:
    """Return the value's equal-width sub-bucket ID, or null if it is outside ``buckets``."""
    n_sub_buckets = SPLIT_BUCKETS // len(buckets)
    return coalesce(
        *(
            when(
                value.between(low, high),
                floor((value - low) / (high - low) * n_sub_buckets),
            )
            + i * (n_sub_buckets + 1)
            for i, (low, high, *_) in enumerate(buckets)
        )
    )


def _aggregate_counts(
    df: DataFrame, fields: Mapping[str, Mapping], weight: str | None
) -> DataFrame:
    """Aggregate each column by ``bucket`` (with ``value`` statistics) or by ``category``."""
    field_types = {"bucket": "bigint", "value": "double", "category": "string"}
    melted_df = melt_fields(df, fields, field_types, [weight] if weight else [])
    return melted_df.groupBy("column_name", "bucket", "category").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        row_count(weight).alias("n"),
        F.sum(col("value") * col(weight) if weight else "value").alias("total"),
    )


def _value_at_rank(buckets: Sequence[Bucket], rank: int) -> float | Bucket:
    """Return the value at zero-based ``rank``, or its bucket if the exact value is unknown."""
    cumulative_counts = list(accumulate(bucket.n for bucket in buckets))
    index = bisect_right(cumulative_counts, rank)
    bucket = buckets[index]
    if bucket.low == bucket.high or rank == cumulative_counts[index] - bucket.n:
        return bucket.low
    return bucket.high if rank == cumulative_counts[index] - 1 else bucket


def _compute_cut_points(buckets: Sequence[Bucket], n_bins: int) -> list[float]:
    n_total = sum(bucket.n for bucket in buckets)
    n_seen = 0
    cut_points = []
    for bucket, next_bucket in pairwise(buckets):
        completes_bin = (
            n_bins * (n_seen + bucket.n) // n_total > n_bins * n_seen // n_total
        )
        if completes_bin or n_bins * next_bucket.n >= n_total:
            cut_points.append(bucket.high / 2 + next_bucket.low / 2)
        n_seen += bucket.n
    return cut_points


@dataclass(frozen=True)
class Summary:
    """Sorted histograms of a DataFrame's finite numeric values, and its category counts."""

    frame: DataFrame
    weight: str | None
    buckets: dict[str, list[Bucket]]
    categories: dict[str, Counter]
    n_missing: Counter

    def ranges(self) -> dict[str, tuple[float, float]]:
        """Return the minimum and maximum of each numeric column."""
        return {
            name: (hist[0].low, hist[-1].high) for name, hist in self.buckets.items()
        }

    def means(self) -> dict[str, float]:
        """Return the mean of each numeric column."""
        return {
            name: sum(bucket.total for bucket in hist) / self._n_values(name)
            for name, hist in self.buckets.items()
        }

    def sorted_categories(self) -> dict[str, list[str]]:
        """Return the categories of each categorical column, in code point order."""
        return {name: sorted(counts) for name, counts in self.categories.items()}

    def modes(self) -> dict[str, str]:
        """Return the mode of each categorical column, breaking ties by the smallest value."""
        return {
            name: max(sorted(counts), key=counts.get)
            for name, counts in self.categories.items()
        }

    def medians(self) -> dict[str, float]:
        """Return each numeric column's exact median, averaging the middle values if needed."""
        middles = self.refined()._middles()
        return {
            name: sum(value / len(values) for value in values)
            for name, values in middles.items()
        }

    def refined(self, for_bins: bool = False) -> Self:
        """Return a summary with buckets split, over repeated scans, until every median is exact.

        With ``for_bins``, the first scan also splits the dense buckets that `quantile_cuts` would.
        """
        to_split = self._crowded() if for_bins else {name: [] for name in self.buckets}
        for name, middles in self._middles().items():
            to_split[name] = sorted(
                {*to_split[name], *(b for b in middles if isinstance(b, Bucket))}
            )
        return self._split(to_split).refined() if any(to_split.values()) else self

    def quantile_cuts(self, n_bins: int) -> dict[str, list[float]]:
        """Return cut points for about ``n_bins`` equal-frequency bins of each numeric column.

        Each cut point is the midpoint of two adjacent values. A bucket large enough to fill a bin
        gets its own bin, so there are fewer than ``2 * n_bins`` cut points.
        """
        buckets = self._split(self._crowded()).buckets
        return {
            name: _compute_cut_points(hist, n_bins) for name, hist in buckets.items()
        }

    def filled(self, fill_values: Mapping[str, float | str]) -> Self:
        """Return the summary with missing values imputed, without rescanning the data."""
        buckets = dict(self.buckets)
        categories = dict(self.categories)
        for name, n in self.n_missing.items():
            fill_value = fill_values[name]
            if name in categories:
                categories[name] = categories[name] + Counter({fill_value: n})
                continue
            matching_buckets = (
                b for b in buckets[name] if b.low <= fill_value <= b.high
            )
            old = next(matching_buckets, Bucket(fill_value, fill_value, 0, 0.0))
            new = old._replace(n=old.n + n, total=old.total + n * fill_value)
            buckets[name] = sorted({*buckets[name], new} - {old})
        columns = {
            name: filled(self.frame, name, value) for name, value in fill_values.items()
        }
        return Summary(
            self.frame.withColumns(columns), self.weight, buckets, categories, Counter()
        )

    def _crowded(self) -> dict[str, list[Bucket]]:
        max_counts = {
            name: DENSE_BUCKET_SHARE * self._n_values(name) for name in self.buckets
        }
        return {
            name: [
                bucket
                for bucket in hist
                if bucket.n > max_counts[name] and bucket.low < bucket.high
            ]
            for name, hist in self.buckets.items()
        }

    def _middles(self) -> dict[str, set[float | Bucket]]:
        return {
            name: {
                _value_at_rank(hist, (self._n_values(name) - offset) // 2)
                for offset in (1, 0)
            }
            for name, hist in self.buckets.items()
        }

    def _n_values(self, name: str) -> int:
        return sum(bucket.n for bucket in self.buckets[name])

    def _split(self, to_split: Mapping[str, Sequence[Bucket]]) -> Self:
        """Rescan the data and replace the given buckets with about `SPLIT_BUCKETS` finer ones."""
        fields = {
            name: {
                "bucket": _sub_bucket(finite(name), coarse_buckets),
                "value": finite(name),
            }
            for name, coarse_buckets in to_split.items()
            if coarse_buckets
        }
        if not fields:
            return self
        buckets = {
            name: set(hist) - set(to_split[name]) for name, hist in self.buckets.items()
        }
        for row in (
            _aggregate_counts(self.frame, fields, self.weight)
            .dropna(subset="bucket")
            .collect()
        ):
            buckets[row.column_name].add(Bucket(row.low, row.high, row.n, row.total))
        return replace(
            self, buckets={name: sorted(hist) for name, hist in buckets.items()}
        )


def summarize(
    df: DataFrame,
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
    weight: str | None = None,
    max_categories: int = MAX_CATEGORIES,
) -> Summary:
    """Summarize the columns in one scan.

    Raises an error naming the column if it does not exist, has no valid values, or has more than
    ``max_categories`` categories. Categories are never dropped.
    """
    columns = [*numeric, *categorical]
    require_columns(df, columns)
    if not columns or len(set(columns)) < len(columns):
        raise ValueError(f"name at least one column, and each only once, not {columns}")
    fields = {
        name: {"bucket": log_bucket(finite(name)), "value": finite(name)}
        for name in numeric
    }
    fields |= {name: {"category": as_category(df, name)} for name in categorical}
    error_message = (
        f"more than {max_categories} categories in column {' or '.join(categorical)}"
    )
    max_rows = len(numeric) * MAX_BUCKETS + len(categorical) * (max_categories + 1)

    buckets = {name: [] for name in numeric}
    categories = {name: Counter() for name in categorical}
    n_missing = Counter()
    for row in collect_bounded(
        _aggregate_counts(df, fields, weight), max_rows, error_message
    ):
        if row.bucket is not None:
            buckets[row.column_name].append(Bucket(row.low, row.high, row.n, row.total))
        elif row.category is not None:
            categories[row.column_name][row.category] = row.n
        else:
            n_missing[row.column_name] = row.n

    if any(len(counts) > max_categories for counts in categories.values()):
        raise ValueError(error_message)
    require_values(
        fields, [name for name, stats in (buckets | categories).items() if stats]
    )
    buckets = {name: sorted(hist) for name, hist in buckets.items()}
    return Summary(df, weight, buckets, categories, n_missing)


def require_values(columns: Iterable[str], non_empty_columns: Container[str]) -> None:
    """Raise ``ValueError`` if any column has no valid values to fit on."""
    empty_columns = [name for name in columns if name not in non_empty_columns]
    if empty_columns:
        raise ValueError(f"nothing to learn from in column {', '.join(empty_columns)}")
