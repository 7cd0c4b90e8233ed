"""Join helpers with size-checked broadcasting and salting for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from musterkit.functions.columns import to_column, to_columns
from musterkit.storage import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
SEGMENTS_PER_TASK = 4

# Estimated memory per row in a broadcast hash table, excluding string and binary data.
ROW_OVERHEAD_BYTES = 64
FIELD_BYTES = 16


def _materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame with a flat schema and estimate its in-memory size in bytes."""
    row_bytes = lit(ROW_OVERHEAD_BYTES + FIELD_BYTES * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += coalesce(octet_length(to_column(name)), lit(0))
    materialized = materialize(df)
    return materialized, materialized.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if its size is at most ``max_bytes``."""
    df, n_bytes = _materialize_with_size(df)
    return broadcast(df) if n_bytes <= max_bytes else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join ``df`` to a lookup table with one row per join key, handling skew in ``df``.

    A lookup table of at most ``max_bytes`` is broadcast to avoid shuffling ``df``. A larger one
    uses a sort-merge join in which skewed keys (including null) are salted across several tasks.
    The salt is derived from ``spread_by``, a high-cardinality column such as the row ID.
    """
    lookup_df, n_bytes = _materialize_with_size(lookup_df)
    if n_bytes <= max_bytes:
        return df.join(broadcast(lookup_df), list(keys), "left")

    skewed_keys = broadcast(_find_skewed_keys(df, keys))
    key_hash = xxhash64(*(to_column(key).cast(df.schema[key].dataType) for key in keys))
    n_salts = coalesce("_n_salts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined = side_df.withColumn("_key_hash", key_hash).join(
            skewed_keys, "_key_hash", "left"
        )
        return joined.withColumn("_salt", salt).drop("_key_hash", "_n_salts")

    salted_df = add_salt(df, pmod(F.hash(to_column(spread_by)), n_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    # The hint stops Spark from auto-broadcasting the lookup table based on its compressed size.
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], "left").drop(
        "_salt"
    )


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and number of salts for each skewed join key.

    The row count is divided into ``SEGMENTS_PER_TASK`` equal segments per shuffle partition. A
    key is skewed if its rows exceed one segment, so there are always fewer skewed keys than
    segments, regardless of data size.
    """
    n_segments = SEGMENTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = df.groupBy(xxhash64(*to_columns(keys)).alias("_key_hash")).count()
    n_salts = ceil(col("count") / counts.agg(F.sum("count")).scalar() * n_segments)
    return counts.select("_key_hash", n_salts.cast("int").alias("_n_salts")).filter(
        "_n_salts > 1"
    )
