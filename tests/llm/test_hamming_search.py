from itertools import zip_longest
from math import nan
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from musterkit.llm import multi_index
from musterkit.llm.hamming_search import find_nearest_neighbors, sign_code
from musterkit.llm.multi_index import MultiIndex
from tests.helpers import assert_rows, collect_column, make_df

CODES_SCHEMA = "vec_id long, code array<long>"


def hamming_distance(left, right):
    return sum(
        (((a or 0) ^ (b or 0)) % 2**64).bit_count() for a, b in zip_longest(left, right)
    )


@pytest.mark.parametrize("block_codes", [100, 10_000])
def test_nearest_neighbors_match_brute_force(spark, block_codes):
    rng = Random(1)
    codes = [[rng.getrandbits(64) - 2**63, rng.getrandbits(5)] for _ in range(400)]
    codes += [codes[0]] * 200 + [[], [None, 3], [7], [0, 0, 1]]
    rng.shuffle(codes)
    rows = list(enumerate(codes))
    queries = rows[::20] + [(-1, [])]
    expected = [
        (query_id, rank, vec_id, distance)
        for query_id, query in queries
        for rank, (distance, vec_id) in enumerate(
            sorted((hamming_distance(query, c), i) for i, c in rows), 1
        )
        if rank <= 7
    ]
    null_rows = [(None, [1]), (999, None)]
    codes_df = make_df(spark, CODES_SCHEMA, rows + rows[:50] + null_rows).withColumn(
        "rank", lit("mine")
    )
    queries_df = make_df(spark, CODES_SCHEMA, queries * 2 + null_rows)
    assert_rows(
        find_nearest_neighbors(codes_df, queries_df, 7, block_codes=block_codes),
        expected,
    )


def test_handles_single_row_and_empty_inputs(spark):
    single_row_df = make_df(spark, CODES_SCHEMA, [(1, [5])])
    empty_df = make_df(spark, CODES_SCHEMA, [])
    assert_rows(find_nearest_neighbors(single_row_df, single_row_df), [(1, 1, 1, 0)])
    assert (
        find_nearest_neighbors(single_row_df, empty_df).collect()
        == find_nearest_neighbors(empty_df, single_row_df).collect()
        == []
    )


@pytest.mark.parametrize(
    ("n_codes", "n_bits"), [(1, 64), (3, 2), (500, 6), (3_000, 64)]
)
def test_multi_index_is_exact_with_small_batch_sizes(monkeypatch, n_codes, n_bits):
    monkeypatch.setattr(multi_index, "PROBES_PER_STEP", 500)
    monkeypatch.setattr(multi_index, "CANDIDATES_PER_STEP", 300)
    rng = np.random.default_rng(n_codes)
    codes = rng.integers(2**n_bits, size=(n_codes, 1), dtype=np.uint64)
    queries = rng.integers(2**64, size=(20, 1), dtype=np.uint64)
    pairwise_distances = np.bitwise_count(queries ^ codes.T)
    distances, indices = MultiIndex(codes).nearest(queries, 10)
    assert np.array_equal(
        indices, pairwise_distances.argsort(axis=1, kind="stable")[:, :10]
    )
    assert np.array_equal(distances, np.sort(pairwise_distances, axis=1)[:, :10])


def test_search_terminates_early_when_neighbors_are_close():
    rng = np.random.default_rng(0)
    centroids = rng.integers(2**64, size=(2_000, 1), dtype=np.uint64)
    bit_flips = np.uint64(1) << rng.integers(64, size=(20_000, 1), dtype=np.uint64)
    index = MultiIndex(centroids.repeat(10, axis=0) ^ bit_flips)
    assert index.nearest(centroids[:100], 10)[0].max() == 1
    assert index.n_verified < 100 * 100


def test_sign_code_sets_bits_for_positive_components(spark):
    vectors = [None, [], [1.0, 0.0, nan, None, -1.0, 0.5], [0.0] * 63 + [1.0, 1.0]]
    df = make_df(spark, "v array<double>", vectors)
    assert collect_column(df, sign_code("v")) == [None, [0], [0b100001], [-(2**63), 1]]
