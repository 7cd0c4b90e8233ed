"""Size-balanced sharding using a fixed number of virtual slots.

Each record is hashed to a virtual slot, and a small, versioned map assigns each slot to a shard.
When the corpus grows or the shard count changes, `rebalance` updates the map, and only records in
the reassigned slots change shards.

Identical texts hash to the same slot, so downstream steps can find duplicates within a shard. A
skewed slot that is too large to assign whole, such as the slot of a very common text, is marked as
scattered: its records are salted by id and spread across all slots.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from musterkit.functions.columns import to_column
from musterkit.storage import latest_version, publish_version

N_SLOTS = 8192
MAX_SLOTS = 2**22
RECORD_OVERHEAD_BYTES = 16

# A slot is salted when it exceeds the mean slot size by this fraction of the mean shard size.
HEAVY_SLOT_FRACTION = 0.25

# Rebalancing stops once shard sizes differ by at most this fraction of the mean shard size.
BALANCE_TOLERANCE = 0.002

# Each shard is split into this many buckets for row numbering, so no task sorts an entire shard.
RUNS_PER_SHARD = 256


@dataclass(frozen=True, eq=False)
class SlotMap:
    """The shard, salting flag and last measured size in bytes of each virtual slot."""

    n_shards: int
    shards: np.ndarray
    is_scattered: np.ndarray
    n_bytes: np.ndarray

    @property
    def shard_bytes(self) -> np.ndarray:
        return np.bincount(self.shards, self.n_bytes, self.n_shards)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the map as a DataFrame of at most `MAX_SLOTS` rows."""
        columns = {
            "virtual_slot": np.arange(len(self.shards)),
            "shard": self.shards.astype(np.int32),
            "is_scattered": self.is_scattered,
            "n_bytes": self.n_bytes,
        }
        return spark.createDataFrame(pa.table(columns)).withColumn(
            "n_shards", lit(self.n_shards)
        )

    def save(self, spark: SparkSession, base_dir: str) -> str:
        """Save the map as the next version under ``base_dir`` and return that version's path."""
        return publish_version(
            spark, base_dir, self.to_frame(spark).coalesce(1).write.parquet
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SlotMap":
        """Load the latest version under ``path``, or the specific version it points to."""
        slots_df = spark.read.parquet(latest_version(spark, path) or path)
        table = slots_df.toArrow().sort_by("virtual_slot")
        columns = (
            table[name].to_numpy() for name in ("shard", "is_scattered", "n_bytes")
        )
        return cls(table["n_shards"][0].as_py(), *columns)


class RecordKeys(NamedTuple):
    """The columns needed to shard a record. Persisting them avoids rescanning the texts."""

    id: Column
    text_hash: Column
    size: Column

    @classmethod
    def of_texts(cls, id_col: str = "doc_id", text_col: str = "text") -> "RecordKeys":
        """Build the default keys. Size is the UTF-8 byte length (0 if null) plus fixed overhead."""
        text = to_column(text_col)
        size = zeroifnull(octet_length(text)).cast("long") + RECORD_OVERHEAD_BYTES
        return cls(to_column(id_col), xxhash64(text), size)


def plan_shards(
    docs: DataFrame,
    n_shards: int,
    n_slots: int = N_SLOTS,
    keys: RecordKeys | None = None,
) -> SlotMap:
    """Build the initial slot map for a corpus. Use 100 or more slots per shard for a good balance.

    Slots are assigned greedily, largest first, to the least loaded shard; ties go to the lower
    index. Empty slots, including all slots of an empty table, are assigned round-robin.
    """
    if n_slots > MAX_SLOTS:
        raise ValueError(f"there can be at most {MAX_SLOTS} slots")
    empty_map = SlotMap(
        0, np.zeros(n_slots, np.int32), np.zeros(n_slots, bool), np.zeros(n_slots)
    )
    return rebalance(empty_map, docs, n_shards, keys)


def rebalance(
    slot_map: SlotMap,
    docs: DataFrame,
    n_shards: int | None = None,
    keys: RecordKeys | None = None,
) -> SlotMap:
    """Recompute slot sizes and reassign only the slots needed to balance the shards."""
    n_shards = slot_map.n_shards if n_shards is None else n_shards
    n_slots = len(slot_map.shards)
    if not 0 < n_shards <= n_slots:
        raise ValueError(
            f"the number of shards must be from 1 to {n_slots}, not {n_shards}"
        )
    n_bytes = _bytes_per_slot(docs, slot_map, keys)
    is_skewed = (
        n_bytes > n_bytes.mean() + HEAVY_SLOT_FRACTION * n_bytes.sum() / n_shards
    )
    is_scattered = slot_map.is_scattered | is_skewed
    if (is_scattered != slot_map.is_scattered).any():
        salted_map = SlotMap(n_shards, slot_map.shards, is_scattered, n_bytes)
        n_bytes = _bytes_per_slot(docs, salted_map, keys)

    shards = slot_map.shards.copy()
    is_assigned = shards < min(n_shards, slot_map.n_shards)
    loads = np.bincount(shards[is_assigned], n_bytes[is_assigned], n_shards)
    for slot in sorted(np.flatnonzero(~is_assigned), key=lambda slot: -n_bytes[slot]):
        shards[slot] = loads.argmin() if n_bytes[slot] else slot % n_shards
        loads[shards[slot]] += n_bytes[slot]
    _balance_shards(shards, n_bytes, loads)
    return SlotMap(n_shards, shards, is_scattered, n_bytes)


def assign_shards(
    docs: DataFrame, slot_map: SlotMap, keys: RecordKeys | None = None
) -> DataFrame:
    """Return ``(record, virtual_slot, shard)``, where ``record`` is a struct of all input columns.

    Requires no shuffle. Null texts are treated as equal, long texts are never split, rows with
    null ids are assigned normally, and duplicate rows are all kept in the same shard.
    """
    slots = broadcast(slot_map.to_frame(docs.sparkSession))
    keys = keys or RecordKeys.of_texts()
    n_slots = len(slot_map.shards)
    hashed = docs.select(
        struct("*").alias("record"),
        pmod(keys.text_hash, n_slots).alias("virtual_slot"),
        pmod(xxhash64(keys.text_hash, keys.id), n_slots).alias("scattered_slot"),
    )
    slot = when(col("is_scattered"), col("scattered_slot")).otherwise(
        col("virtual_slot")
    )
    assigned = hashed.join(slots, "virtual_slot").select(
        "record", slot.alias("virtual_slot")
    )
    return assigned.join(slots, "virtual_slot").select(
        "record", "virtual_slot", "shard"
    )


def add_shard_positions(sharded_df: DataFrame, key: Column) -> DataFrame:
    """Add ``position``, a zero-based row number within each shard, in hash order of ``key``.

    The input is scanned twice and shuffled, so keep it narrow. Ties are ordered arbitrarily.
    """
    bucketed = sharded_df.withColumn("run", pmod(xxhash64(key), RUNS_PER_SHARD))
    cumulative_window = Window.partitionBy("shard").orderBy("run")
    bucket_offset = (F.sum("count").over(cumulative_window) - col("count")).alias(
        "first"
    )
    bucket_offsets = (
        bucketed.groupBy("shard", "run").count().select("shard", "run", bucket_offset)
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "run").orderBy(xxhash64(key), key)
    )
    position = col("first") + row_number - 1
    numbered = bucketed.join(bucket_offsets, ["shard", "run"]).withColumn(
        "position", position
    )
    return numbered.select(*sharded_df.columns, "position")


def write_shards(
    docs: DataFrame, slot_map: SlotMap, path: str, keys: RecordKeys | None = None
) -> None:
    """Write a new Parquet table partitioned by ``shard``, replacing any column of that name."""
    assigned = assign_shards(docs, slot_map, keys)
    records = assigned.select(
        col("record").withField("shard", col("shard")).alias("record")
    )
    records.select("record.*").hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def _bytes_per_slot(
    docs: DataFrame, slot_map: SlotMap, keys: RecordKeys | None
) -> np.ndarray:
    keys_df = docs.select(*(keys or RecordKeys.of_texts())).toDF(*RecordKeys._fields)
    assigned = assign_shards(
        keys_df, slot_map, RecordKeys(*map(col, RecordKeys._fields))
    )
    slot_totals = assigned.groupBy("virtual_slot").agg(F.sum("record.size")).toArrow()
    n_bytes = np.zeros(len(slot_map.shards), np.int64)
    n_bytes[slot_totals[0].to_numpy()] = slot_totals[1].to_numpy()
    return n_bytes


def _balance_shards(shards: np.ndarray, n_bytes: np.ndarray, loads: np.ndarray) -> None:
    """Move slots from the most to the least loaded shards, in place, while that reduces the gap."""
    is_eligible_source = np.ones(len(loads), bool)
    while is_eligible_source.any():
        source = np.where(is_eligible_source, loads, -1).argmax()
        target = loads.argmin()
        gap = loads[source] - loads[target]
        if gap <= BALANCE_TOLERANCE * loads.mean():
            return
        movable_slots = np.flatnonzero(
            (shards == source) & (n_bytes > 0) & (n_bytes < gap)
        )
        if not len(movable_slots):
            is_eligible_source[source] = False
            continue
        ideal_bytes = min(gap / 2, loads[source] - loads.mean())
        slot = movable_slots[np.abs(n_bytes[movable_slots] - ideal_bytes).argmin()]
        shards[slot] = target
        loads[source] -= n_bytes[slot]
        loads[target] += n_bytes[slot]
