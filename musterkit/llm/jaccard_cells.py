"""Partition sets into cells of bounded size so that every similar pair shares a cell.

The input is a table of *ranked sets*. Each row has ``doc_id, n_shingles, n_copies``, the minimum
overlap for a link (``n_needed``), the expected overlap with similar sets (``usual_overlap``), and
the shingles that also occur in another set, rarest first (``shared``). A *cell* is a row holding
the ``sets`` of one or two blocks, which `signature_tree` joins.

Candidates come from prefix filtering: two similar sets must share one of their first few shingles
(Chaudhuri, Ganti and Kaushik, 2006). Each set is assigned to one block and replicated to the blocks
that contain one of its prefix shingles and pass the length filter. A pair of sets is compared in at
most one cell, the one for their two blocks.

A large cluster of near-duplicates spans many blocks, which would all be compared pairwise. When
only the connected components are needed, its sets are first joined with just their *hub*, the most
representative set in the cluster. The sets that link to the hub form a *core*: they are known to
be connected, so comparisons between them can be skipped.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from musterkit.functions.columns import explode_rows
from musterkit.llm.signature_tree import SimilarPairs, join_blocks
from musterkit.storage import Scratch

# Fixed load added per set on top of its shingle count, which bounds the number of sets per block.
SET_LOAD = 128

# Size bucket ratio: the sets in one block of a core differ in size by less than this factor.
CORE_SIZE_STEP = 1.05

JoinedCells = Iterator[tuple[pa.StructArray, SimilarPairs]]


@dataclass(frozen=True)
class CellJoin:
    """Similarity self-join of ``ranked``, in blocks of about ``block_load`` shingles."""

    ranked: DataFrame
    share: Fraction
    block_load: int
    scratch: Scratch

    def pairs(self) -> DataFrame:
        """Return all similar pairs as ``(left_id, right_id, overlap, similarity)``."""
        schema = "left_id long, right_id long, overlap long, similarity double"
        return self._joined(self._cells(*self._prefixes()), _emit_links, schema)

    def counted_links(self) -> DataFrame:
        """Return spanning edges ``(class_id, root)`` with per-cell link counts in ``n_links``."""
        return self._summed_up(self._cells(*self._prefixes()))

    def spanning_links(self) -> DataFrame:
        """Return edges ``(class_id, root)`` with the same components as the full link graph."""
        postings, sets = self._prefixes()
        if not sets.filter(col("hub").isNotNull()).isEmpty():
            linked = self._joined(
                self._hub_cells(sets), _find_linked_followers, "doc_id long"
            )
            flagged = sets.join(
                linked.withColumn("links_hub", lit(True)), "doc_id", "left"
            )
            core = expr("if(links_hub OR hub = doc_id, hub, NULL)")
            sets = self.scratch.table(flagged.withColumn("core", core))
        hub_edges = sets.select(
            col("doc_id").alias("class_id"), col("core").alias("root")
        )
        return (
            self._summed_up(self._cells(postings, sets))
            .drop("n_links")
            .union(hub_edges.dropna())
        )

    def _prefixes(self) -> tuple[DataFrame, DataFrame]:
        """Return the postings that could be a similar pair's first common shingle, and their sets.

        The number of shingles from a posting onward bounds the overlap, and therefore the maximum
        size of a matching set, which is stored as ``reach``.
        """
        n_shared = array_size("shared")
        n_needed = col("n_needed")
        size = col("n_shingles")
        num, denom = self.share.as_integer_ratio()

        def max_match_size(overlap: Column) -> Column:
            return (
                call_function("div", overlap.cast("long") * (num + denom), lit(num))
                - size
            )

        enriched = self.ranked.withColumns(
            {
                "n_shared": n_shared,
                "load": n_shared + SET_LOAD,
                "merit": struct(
                    max_match_size(F.round("usual_overlap")), "n_copies", "doc_id"
                ),
                # Blocking key: near-duplicates usually share the min hash of their common shingles.
                "home": array_min(F.slice("shared", -n_needed, n_needed)),
            }
        )
        prefix = posexplode(F.slice("shared", 1, n_shared - n_needed + 1))
        postings = enriched.select("*", prefix.alias("place", "shingle"))
        shingle_stats = postings.groupBy("shingle").agg(
            count("*").alias("n_holders"),
            F.min(size).alias("smallest"),
            when(F.sum("load") > self.block_load, F.max("merit")).alias("hub"),
        )
        n_remaining = col("n_shared") - col("place")
        postings = self.scratch.table(
            postings.select(
                "doc_id", "shingle", size, max_match_size(n_remaining).alias("reach")
            )
            .join(self.scratch.table(shingle_stats.filter("n_holders > 1")), "shingle")
            .filter("reach >= smallest")
            .drop("n_holders", "smallest")
        )
        hubs = postings.groupBy("doc_id").agg(F.max("hub")["doc_id"].alias("hub"))
        sets = enriched.selectExpr(
            "doc_id", "n_shingles", "load", "home", "bigint(NULL) AS core"
        )
        return postings.drop("hub"), self.scratch.table(sets.join(hubs, "doc_id"))

    def _with_blocks(self, sets: DataFrame, blocking_key: Column) -> DataFrame:
        """Assign each set a ``block`` by blocking key, salting keys that exceed ``block_load``."""
        keyed = sets.withColumn("home", blocking_key)
        n_blocks = ceil(F.sum("load") / self.block_load).alias("n_blocks")
        hot_keys = self.scratch.table(
            keyed.groupBy("home").agg(n_blocks).filter("n_blocks > 1")
        )
        salt = pmod(xxhash64("doc_id"), coalesce("n_blocks", lit(1)))
        return keyed.join(hot_keys, "home", "left").withColumn(
            "block", xxhash64("home", salt)
        )

    def _hub_cells(self, sets: DataFrame) -> DataFrame:
        """Build one cell per block of sets assigned to a hub, with the hub as the second block."""
        hub = col("hub")
        followers = self._with_blocks(sets.filter(hub != col("doc_id")), hub)
        members = explode_rows(
            [{"doc_id": col("doc_id"), "block": 0}, {"doc_id": hub, "block": 1}]
        )
        return self._filled(
            followers.select(col("block").alias("cell"), members).distinct()
        )

    def _cells(self, postings: DataFrame, sets: DataFrame) -> DataFrame:
        """Build cells covering all pairs with a common posting, except pairs in the same core."""
        core_key = xxhash64("core", floor(log(CORE_SIZE_STEP, "n_shingles")))
        key = when(col("core").isNull(), col("home")).otherwise(core_key)
        assigned = self.scratch.table(
            self._with_blocks(sets, key).select("doc_id", "block", "core")
        )
        postings = self.scratch.table(postings.join(assigned, "doc_id"))

        # A shingle's largest core is on only one side of the block join, so it never self-joins.
        core_stats = postings.groupBy("shingle", "core").agg(
            count("*").alias("n"),
            F.min("block").alias("low"),
            F.max("block").alias("high"),
        )
        shingle_stats = core_stats.groupBy("shingle").agg(
            max_by("core", when(col("core").isNotNull(), col("n"))).alias(
                "largest_core"
            ),
            (F.min("low") < F.max("high")).alias("spans_blocks"),
        )
        block_bounds = self.scratch.table(
            postings.join(
                self.scratch.table(shingle_stats.filter("spans_blocks")), "shingle"
            )
            .groupBy(
                "shingle", "block", expr("(core = largest_core) IS TRUE").alias("waits")
            )
            .agg(F.min("n_shingles").alias("smallest"), F.max("reach").alias("reach"))
        )
        targets = block_bounds.drop("waits").toDF(
            "shingle", "host", "host_smallest", "host_reach"
        )
        symmetric = (
            "inline(array(struct(block, host), struct(host AS block, block AS host)))"
        )
        block_pairs = (
            block_bounds.filter("NOT waits")
            .join(targets, "shingle")
            .filter(
                "block != host AND reach >= host_smallest AND host_reach >= smallest"
            )
            .selectExpr("shingle", symmetric)
        )
        replicas = postings.join(block_pairs, ["shingle", "block"]).select(
            "doc_id", "block", "host"
        )
        intra_block = assigned.filter(col("core").isNull()).select(
            "doc_id", "block", "block"
        )
        cell = struct(least("block", "host"), greatest("block", "host")).alias("cell")
        return self._filled(
            replicas.union(intra_block).distinct().select(cell, "doc_id", "block")
        )

    def _filled(self, assignments: DataFrame) -> DataFrame:
        """Collect the sets of each cell from ``(cell, doc_id, block)`` assignments."""
        set_struct = struct("doc_id", "n_shingles", "n_copies", "block", "shared")
        cells = assignments.join(self.ranked, "doc_id").groupBy("cell")
        collected = cells.agg(collect_list(set_struct).alias("sets"))
        return collected.filter("array_size(sets) > 1").select("sets")

    def _summed_up(self, cells: DataFrame) -> DataFrame:
        return self._joined(
            cells, _aggregate_links, "class_id long, root long, n_links long"
        )

    def _joined(self, cells: DataFrame, emit: Callable, schema: str) -> DataFrame:
        threshold = self.share
        return cells.mapInArrow(
            lambda batches: emit(_join_cells(batches, threshold)), schema
        )


def _join_cells(batches: Iterable[pa.RecordBatch], threshold: Fraction) -> JoinedCells:
    for batch in batches:
        for cell in batch["sets"]:
            sets = cell.values
            shared = cell.values.field("shared")
            pairs = join_blocks(
                shared.flatten().to_numpy(),
                shared.value_lengths().to_numpy(),
                sets.field("n_shingles").to_numpy(),
                sets.field("block").to_numpy(),
                threshold,
            )
            if len(pairs.left):
                yield sets, pairs


def _emit_links(cells: JoinedCells) -> Iterator[pa.RecordBatch]:
    for sets, (left, right, overlap) in cells:
        ids = sets.field("doc_id").to_numpy()
        sizes = sets.field("n_shingles").to_numpy()
        yield pa.record_batch(
            {
                "left_id": np.minimum(ids[left], ids[right]),
                "right_id": np.maximum(ids[left], ids[right]),
                "overlap": overlap,
                "similarity": overlap / (sizes[left] + sizes[right] - overlap),
            }
        )


def _aggregate_links(cells: JoinedCells) -> Iterator[pa.RecordBatch]:
    """Yield a row per linked set in a cell: its local component root and linked document count."""
    for sets, (left, right, _) in cells:
        ids = sets.field("doc_id").to_numpy()
        n_copies = sets.field("n_copies").to_numpy()
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        n_links = np.zeros(len(ids), np.int64)
        np.add.at(n_links, src, n_copies[dst])
        roots = ids.copy()
        while (roots[left] != roots[right]).any():
            np.minimum.at(roots, src, roots[dst])
        is_linked = n_links > 0
        yield pa.record_batch(
            {
                "class_id": ids[is_linked],
                "root": roots[is_linked],
                "n_links": n_links[is_linked],
            }
        )


def _find_linked_followers(cells: JoinedCells) -> Iterator[pa.RecordBatch]:
    """Yield the ids of the sets in each hub cell's first block that link to the hub."""
    for sets, (left, _, _) in cells:
        yield pa.record_batch({"doc_id": sets.field("doc_id").take(left)})
