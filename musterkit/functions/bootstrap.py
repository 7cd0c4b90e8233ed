"""Poisson bootstrap weights: the number of times each row appears in each bootstrap sample.

Each row gets an independent Poisson(1) weight (Oza and Russell, 2001), which is also how MLlib
resamples. Weights depend only on a hash, so they are deterministic across task retries.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from musterkit.functions.columns import quoted

# The probability of a Poisson(1) draw exceeding this cap is below 1e-11.
MAX_DRAWS = 13


def group_bootstrap_weights(
    n_rows: Column, group_hash: Column, n_samples: int
) -> Column:
    """Return a group's total weight in each sample, as an array of Poisson(n_rows) draws."""

    @arrow_udf("array<bigint>")
    def sample_weights(sizes: pa.Array, hashes: pa.Array) -> pa.Array:
        generators = map(np.random.default_rng, hashes.to_numpy().view(np.uint64))
        weights = [
            rng.poisson(n, n_samples) for rng, n in zip(generators, sizes.to_numpy())
        ]
        return pa.array(weights, pa.list_(pa.int64()))

    return sample_weights(n_rows, group_hash)


def row_bootstrap_weights(keys: Sequence[str], n_samples: int, seed: int) -> Column:
    """Return an array of Poisson(1) weights, one per sample, derived from the row's ``keys``."""
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(MAX_DRAWS))
    cases = (
        f"WHEN draw < {int((p - 0.5) * 2**64)} THEN {k}" for k, p in enumerate(cdf)
    )
    key_sql = ", ".join(map(quoted, keys))
    hashes_sql = ", ".join(
        f"xxhash64({seed}L, {key_sql}, {sample})" for sample in range(n_samples)
    )
    weight_sql = f"CASE {' '.join(cases)} ELSE {MAX_DRAWS} END"
    return expr(f"transform(array({hashes_sql}), draw -> {weight_sql})")
