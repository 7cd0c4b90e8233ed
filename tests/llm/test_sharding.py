import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from musterkit.llm.sharding import (
    SlotMap,
    assign_shards,
    add_shard_positions,
    plan_shards,
    rebalance,
    write_shards,
)
from tests.helpers import assert_rows
from tests.llm.corpus import make_docs_df


@pytest.fixture(scope="module")
def docs(spark):
    """Skewed corpus: a third of the rows share one hot text, and the rest are duplicate pairs."""
    text_expr = "if(id % 3 = 0, repeat('hot', 50), repeat('é' || (id DIV 3), int(id DIV 3 % 40) + 1))"
    return spark.range(30_000).selectExpr("id AS doc_id", f"{text_expr} AS text")


@pytest.fixture(scope="module")
def slot_map(docs):
    return plan_shards(docs, 10)


def collect_shard_assignments(docs, slot_map):
    pdf = (
        assign_shards(docs, slot_map)
        .select("record.*", "shard")
        .sort("doc_id")
        .toPandas()
    )
    return pdf.assign(size=pdf.text.str.encode("utf-8").str.len() + 16)


def test_shards_are_balanced_and_only_hot_slot_is_split(docs, slot_map):
    assignments = collect_shard_assignments(docs, slot_map)
    sizes = assignments.groupby("shard")["size"].sum()
    assert sizes.tolist() == slot_map.shard_bytes.tolist()
    assert sizes.max() / sizes.min() < 1.005
    shards_per_text = assignments.groupby("text").shard.nunique()
    assert slot_map.is_scattered.sum() == 1 and shards_per_text["hot" * 50] == 10
    assert (shards_per_text > 1).sum() < 10


@pytest.mark.parametrize(
    ("n_shards", "least_moved"), [(10, 0), (11, 1 / 11), (8, 2 / 10)]
)
def test_rebalance_data_movement_is_near_minimal(docs, slot_map, n_shards, least_moved):
    before = collect_shard_assignments(docs, slot_map)
    after = collect_shard_assignments(docs, rebalance(slot_map, docs, n_shards))
    sizes = after.groupby("shard")["size"].sum()
    assert len(sizes) == n_shards and sizes.max() / sizes.min() < 1.005
    assert (
        after["size"][before.shard != after.shard].sum() / sizes.sum()
        <= 1.05 * least_moved
    )


def test_all_slot_map_versions_remain_loadable(spark, docs, slot_map, tmp_path):
    first_version_path = slot_map.save(spark, str(tmp_path))
    rebalanced = rebalance(
        SlotMap.load(spark, str(tmp_path)), docs.where("doc_id < 5000")
    )
    rebalanced.save(spark, str(tmp_path))
    assert rebalanced.shard_bytes.max() / rebalanced.shard_bytes.min() < 1.005
    assert 0 < (rebalanced.shards != slot_map.shards).mean() < 0.05
    assert np.array_equal(SlotMap.load(spark, str(tmp_path)).shards, rebalanced.shards)
    assert np.array_equal(
        SlotMap.load(spark, first_version_path).shards, slot_map.shards
    )


def test_positions_are_contiguous_with_tied_sort_keys(docs, slot_map):
    numbered_df = add_shard_positions(
        assign_shards(docs, slot_map), col("record.doc_id") % 5_000
    )
    for _, rows in numbered_df.select("shard", "position").toPandas().groupby("shard"):
        assert sorted(rows.position) == list(range(len(rows)))


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    rows = [(None, None), (1, ""), (2, "a"), (2, "a"), (3, "x" * 3_000_000)]
    docs = make_docs_df(spark, rows).withColumns(
        {"shard": lit("old"), "record": lit(1)}
    )
    write_shards(docs, plan_shards(docs, 4), f"{tmp_path}/out")
    written_df = spark.read.parquet(f"{tmp_path}/out")
    assert_rows(
        written_df.where("shard BETWEEN 0 AND 3").select("doc_id", "text"), rows
    )


def test_empty_input_yields_uniform_slot_map(spark):
    docs = make_docs_df(spark, [])
    slot_map = plan_shards(docs, 4)
    assert set(np.bincount(slot_map.shards)) == {2_048}
    assert assign_shards(docs, slot_map).collect() == []


def test_plan_shards_rejects_zero_shards(docs):
    with pytest.raises(ValueError, match="number of shards"):
        plan_shards(docs, 0)
