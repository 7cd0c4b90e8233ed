"""Exact k-nearest-neighbour search over binary codes by Hamming distance.

Codes and queries are deduplicated and hash-partitioned into blocks of bounded size. Each query
block searches each code block with `MultiIndex`, and Spark merges the per-block top-k results.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    call_function,
    col,
    explode,
    greatest,
    isnan,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from musterkit.functions.columns import ColumnOrName, to_column
from musterkit.llm.multi_index import MultiIndex
from musterkit.storage import Scratch, materialize

BLOCK_CODES = 2**20


def sign_code(vector: ColumnOrName) -> Column:
    """Binarise a vector into 64-bit words, setting bit i if component i is positive.

    Null and NaN components produce a zero bit, and a null vector produces null.
    """
    vector = to_column(vector)

    def encode_bit(value: Column, position: Column) -> Column:
        mask = call_function("shiftleft", lit(1).cast("long"), position)
        return when((value > 0) & ~isnan(value), mask).otherwise(0)

    def pack_word(start: Column) -> Column:
        bits = transform(F.slice(vector, start, 64), encode_bit)
        return aggregate(bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit))

    word_starts = sequence(lit(1), greatest(array_size(vector), lit(1)), lit(64))
    return when(vector.isNotNull(), transform(word_starts, pack_word))


def find_nearest_neighbors(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    code_col: str = "code",
    block_codes: int = BLOCK_CODES,
) -> DataFrame:
    """Return ``(query_id, rank, neighbor_id, distance)`` for the ``k`` rows nearest to each query.

    Both inputs have an integer id and a code (an array of 64-bit words). Ranks start at 1, and ties
    are broken by ascending id. Self-matches are not excluded. If there are fewer than ``k`` rows,
    all are returned. ``block_codes`` limits per-task memory and does not affect the result.

    Shorter codes and null words are zero-filled. Rows and queries with a null id or code are
    dropped, and the rest are deduplicated. Extra columns are ignored, and the result is empty if
    either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    rows, queries = (
        df.select(
            to_column(id_col).cast("long").alias("id"),
            to_column(code_col).alias("code"),
        )
        for df in (rows, queries)
    )
    with Scratch(rows.sparkSession) as scratch:
        rows, queries = (
            scratch.table(df.dropna().distinct()) for df in (rows, queries)
        )
        # Among rows with the same code, only the k smallest ids can be returned. Spark applies this
        # limit before the shuffle, so a very frequent code does not cause partition skew.
        rank_in_code = row_number().over(Window.partitionBy("code").orderBy("id"))
        rows = scratch.table(
            rows.withColumn("rank", rank_in_code).filter(col("rank") <= k)
        )
        candidates = _search_blocks(rows.drop("rank"), queries, k, block_codes)
        distance_window = Window.partitionBy("query_id").orderBy(
            "distance", "neighbor_id"
        )
        rank = row_number().over(distance_window)
        ranked = candidates.select(
            "query_id", rank.alias("rank"), "neighbor_id", "distance"
        )
        return materialize(ranked.filter(col("rank") <= k))


def _search_blocks(
    rows: DataFrame, queries: DataFrame, k: int, block_codes: int
) -> DataFrame:
    """Return each query's k nearest neighbours within each row block."""
    n_row_blocks = max(1, -(-rows.count() // block_codes))
    # The index is most efficient on large row blocks, so split the queries to use idle cores.
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_query_blocks = max(
        -(-queries.count() * k // block_codes), -(-n_cores // n_row_blocks)
    )

    def group_by_block_pair(
        df: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other: int
    ) -> DataFrame:
        bucketed = df.withColumn(block_col, pmod(F.hash("id"), n_blocks))
        replicated = bucketed.withColumn(
            other_col, explode(sequence(lit(0), lit(n_other - 1)))
        )
        return replicated.groupBy("row_block", "query_block")

    def search_block(row_block: pa.Table, query_block: pa.Table) -> pa.Table:
        row_block = row_block.sort_by("id")
        distances = indices = np.zeros((len(query_block), 0), np.int64)
        if len(row_block) and len(query_block):
            codes = _to_word_matrix(
                pa.concat_arrays(row_block["code"].chunks + query_block["code"].chunks)
            )
            distances, indices = MultiIndex(codes[: len(row_block)]).nearest(
                codes[len(row_block) :], k
            )
        return pa.table(
            {
                "query_id": query_block["id"].to_numpy().repeat(indices.shape[1]),
                "neighbor_id": row_block["id"].to_numpy()[indices.ravel()],
                "distance": distances.ravel().astype(np.int32),
            }
        )

    return (
        group_by_block_pair(
            rows, "row_block", n_row_blocks, "query_block", n_query_blocks
        )
        .cogroup(
            group_by_block_pair(
                queries, "query_block", n_query_blocks, "row_block", n_row_blocks
            )
        )
        .applyInArrow(search_block, "query_id long, neighbor_id long, distance int")
    )


def _to_word_matrix(codes: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(codes).to_numpy()
    matrix = np.zeros((len(codes), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        codes.flatten().fill_null(0).to_numpy()
    )
    return matrix.view(np.uint64)
