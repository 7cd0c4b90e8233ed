"""Exact-size random splits that are independent of row order and partitioning.

Each row gets a 64-bit hash of the seed and its key (``draw``), and each split is a hash range.
The range boundaries are found by counting hashes under progressively longer bit prefixes, which
takes two or three scans of the key and no sort or row shuffle. Assigning a row then only compares
its hash with constants, so the result is deterministic across task retries.

Rows with equal keys go to the same split, so the sizes are exact when the keys are unique.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, when, xxhash64

from musterkit.functions.columns import to_columns

DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = 0.1

# Each scan collects at most 2 ** bits counts for each boundary.
FIRST_SCAN_BITS = 10
LATER_SCAN_BITS = 16


class _RankBoundary(NamedTuple):
    """A split boundary after the first ``rank`` of the ``size`` hashes that share ``prefix``."""

    prefix: int
    rank: int
    size: int


def _seeded_hash(keys: Sequence[str], seed: int) -> Column:
    return xxhash64(lit(seed).cast("bigint"), *to_columns(keys))


def _prefix_counts(frame: DataFrame, draw: Column, shift: int) -> list[tuple[int, int]]:
    return sorted(map(tuple, frame.groupBy(shiftright(draw, shift)).count().collect()))


def _locate_rank(counts: Sequence[tuple[int, int]], rank: int) -> _RankBoundary:
    cumulative_counts = list(accumulate(size for _, size in counts))
    index = bisect_right(cumulative_counts, rank)
    prefix, size = counts[index]
    return _RankBoundary(prefix, rank - (cumulative_counts[index] - size), size)


def _find_hash_cutoffs(
    frame: DataFrame, draw: Column, ranks_fn: Callable[[int], Sequence[int]]
) -> list[int]:
    """Return a cutoff for each rank in ``ranks_fn(n)``, with that many hashes below it.

    Every rank must be less than the row count ``n``.
    """
    shift = 64 - FIRST_SCAN_BITS
    counts = _prefix_counts(frame, draw, shift)
    if not counts:
        return []
    boundaries = [
        _locate_rank(counts, rank) for rank in ranks_fn(sum(size for _, size in counts))
    ]
    while shift and any(boundary.rank for boundary in boundaries):
        fits_in_one_scan = (
            max(boundary.size for boundary in boundaries) <= 2**LATER_SCAN_BITS
        )
        bits = shift if fits_in_one_scan else min(shift, LATER_SCAN_BITS)
        boundary_df = frame.filter(
            shiftright(draw, shift).isin([b.prefix for b in boundaries])
        )
        shift -= bits
        counts = _prefix_counts(boundary_df, draw, shift)
        boundaries = [
            _locate_rank(
                [count for count in counts if count[0] >> bits == b.prefix], b.rank
            )
            for b in boundaries
        ]
    return [boundary.prefix << shift for boundary in boundaries]


def _split_index(draw: Column, cutoffs: Sequence[int]) -> Column:
    return sum(((draw >= cutoff).cast("int") for cutoff in cutoffs), lit(0))


def random_split_expr(
    frame: DataFrame, keys: Sequence[str], test_share: float, seed: int
) -> Column:
    """Return an expression that is ``test`` for exactly ``ceil(test_share * n)`` rows."""
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must be between 0 and 1, not {test_share}")
    # Use exact arithmetic: floating-point error can push test_share * n just above an integer.
    test_fraction = Fraction(str(test_share))
    draw = _seeded_hash(keys, seed)
    cutoffs = _find_hash_cutoffs(
        frame, draw, lambda n: [n - math.ceil(test_fraction * n)]
    )
    return when(_split_index(draw, cutoffs) == 0, "train").otherwise("test")


def assign_splits(
    frame: DataFrame,
    keys: Sequence[str],
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``side``: ``test`` for exactly ``ceil(test_share * n)`` random rows, else ``train``."""
    return frame.withColumn("side", random_split_expr(frame, keys, test_share, seed))


def filter_split(frame: DataFrame, side: str) -> DataFrame:
    """Return the rows that `assign_splits` put in the given split, without the ``side`` column."""
    return frame.filter(col("side") == side).drop("side")


def train_test_split(
    frame: DataFrame,
    keys: Sequence[str],
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into training and test DataFrames using `assign_splits`."""
    split_df = assign_splits(frame, keys, test_share, seed)
    return filter_split(split_df, "train"), filter_split(split_df, "test")


def assign_folds(
    frame: DataFrame, keys: Sequence[str], n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``fold`` column from 1 to ``n_folds``. Fold sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError(f"n_folds must be at least 2, not {n_folds}")
    draw = _seeded_hash(keys, seed)
    cutoffs = _find_hash_cutoffs(
        frame, draw, lambda n: [n * i // n_folds for i in range(1, n_folds)]
    )
    return frame.withColumn("fold", _split_index(draw, cutoffs) + 1)
