import pytest
from pyspark.sql.functions import spark_partition_id

from musterkit.operators.joins import broadcast_if_small, lookup_join
from tests.helpers import assert_rows, collect_column, executed_plan, make_df, setting

# A third of the rows share one hot key, and a third have a null key.
SKEWED_ROWS = [(i, ["hot", None, f"key {i % 900}"][i % 3]) for i in range(9_000)]
LOOKUP_TABLE = {"hot": -1, "unused": -2} | {f"key {i}": i for i in range(600)}


@pytest.fixture
def rows(spark):
    return make_df(spark, "id int, key string", SKEWED_ROWS)


@pytest.fixture
def table(spark):
    return make_df(spark, "key string, found int", LOOKUP_TABLE.items())


@pytest.mark.parametrize("max_bytes", [0, 2**20])
def test_broadcast_and_salted_joins_return_same_rows(rows, table, max_bytes):
    joined_df = lookup_join(rows, table, ["key"], "id", max_bytes)
    assert_rows(joined_df, [(key, i, LOOKUP_TABLE.get(key)) for i, key in SKEWED_ROWS])
    assert ("SortMergeJoin" in executed_plan(joined_df)) == (max_bytes == 0)


def test_salting_spreads_hot_and_null_keys_across_partitions(spark, rows, table):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = lookup_join(rows, table, ["key"], "id", max_bytes=0)
        partition_sizes = collect_column(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert len(partition_sizes) == 8 and max(partition_sizes) < len(SKEWED_ROWS) / 4


def test_empty_lookup_table_preserves_all_rows(rows, table):
    assert_rows(
        lookup_join(rows, table.limit(0), ["key"], "id"),
        [(k, i, None) for i, k in SKEWED_ROWS],
    )


def test_string_length_counts_towards_broadcast_threshold(spark, rows):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        for length, is_broadcast in [(10, True), (10_000, False)]:
            keys_df = broadcast_if_small(
                make_df(spark, "key string", ["x" * length]), max_bytes=999
            )
            plan = executed_plan(rows.join(keys_df, "key", "left_anti"))
            assert ("BroadcastHashJoin" in plan) == is_broadcast
