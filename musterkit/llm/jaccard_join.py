"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

Spark groups candidate documents into cells of bounded size, and `signature_tree` joins each cell.
No step introduces false negatives:

1. Group documents with identical shingle sets into one class, represented by its smallest id.
2. Prune sets that are known to have too many unique shingles to reach the threshold.
3. Reduce the remaining sets to their shared shingles, sorted rarest first.
4. Partition the sets into cells by their rarest shared shingles (see `jaccard_cells`).

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes. Counts are pre-aggregated,
and lookup tables are materialized before joining so that Spark can split skewed partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from musterkit.functions.columns import to_column
from musterkit.llm.components import connected_components
from musterkit.llm.jaccard_cells import CellJoin
from musterkit.llm.shares import (
    SHINGLE_WORDS,
    SIMILARITY_THRESHOLD,
    threshold_to_fraction,
    min_overlap,
)
from musterkit.llm.texts import (
    arrays_to_lists,
    lengths_to_offsets,
    sliced_udf,
    split_words,
    sanitize_text,
)
from musterkit.operators.joins import broadcast_if_small
from musterkit.storage import Scratch, materialize

# 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The pruning pass samples this multiple of the fraction of shingles that a similar set may lack.
PROBE_MARGIN = Fraction(3, 2)


@dataclass(frozen=True)
class JoinSettings:
    """Join parameters. ``block_load``, the target shingles per block, does not affect results."""

    shingle_words: int = SHINGLE_WORDS
    threshold: float = SIMILARITY_THRESHOLD
    block_load: int = 2**17

    @property
    def share(self) -> Fraction:
        return threshold_to_fraction(self.threshold)


def find_similarity_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: JoinSettings = JoinSettings(),
    count_links: bool = False,
) -> DataFrame:
    """Return one row per document, with its connected component in the similarity graph.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. Two documents are linked
    when the Jaccard similarity of their shingle sets is greater than or equal to the threshold.

    The output columns are ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    component), ``class_id`` (the smallest id with an identical set) and ``n_rows`` (the number of
    input rows with the id). ``count_links`` adds ``n_links``, the number of linked documents
    including exact duplicates. Counting requires comparing all distinct texts in a cluster of
    near-duplicates, which grouping alone avoids.

    A text shorter than the shingle width produces a single shingle. Null or blank texts have no
    shingles and no links. Texts are never truncated. Ids must be integers, and rows with a null id
    are dropped. Rows with the same id count as one document; if their texts differ, one is chosen
    deterministically. Other columns are ignored, and empty input returns an empty result.
    """
    with Scratch(docs.sparkSession) as scratch:
        members, join = _prepare_join(docs, id_col, text_col, settings, scratch)
        links = (
            scratch.table(join.counted_links())
            if count_links
            else join.spanning_links()
        )
        components = connected_components(links.select("class_id", "root"), scratch)
        classes = components.toDF("class_id", "root")
        columns = [
            coalesce("root", "class_id").alias("component_id"),
            "class_id",
            "n_rows",
        ]
        if count_links:
            degrees = links.groupBy("class_id").agg(F.sum("n_links").alias("n_others"))
            classes = scratch.table(degrees.join(classes, "class_id", "left"))
            columns.append(
                (zeroifnull("n_others") + col("n_copies") - 1).alias("n_links")
            )
        groups = members.join(classes, "class_id", "left")
        return materialize(groups.select("doc_id", "n_shingles", *columns))


def find_similar_pairs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: JoinSettings = JoinSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs among classes of identical sets, and each document's class.

    Pairs are ``(left_id, right_id, overlap, similarity)``, with the smaller class id on the left;
    classes are ``(doc_id, class_id)``. Edge cases are handled as in `find_similarity_groups`, which
    scales better to large clusters of near-duplicates because it never enumerates their pairs.
    """
    with Scratch(docs.sparkSession) as scratch:
        members, join = _prepare_join(docs, id_col, text_col, settings, scratch)
        return materialize(join.pairs()), materialize(
            members.select("doc_id", "class_id")
        )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: JoinSettings = JoinSettings(),
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group from `find_similarity_groups`.

    All columns are preserved. For duplicate ids, one row with the text that was compared is kept,
    chosen independently of row order. Rows with a null id or no words are all kept.
    """
    groups = find_similarity_groups(docs, id_col, text_col, settings)
    is_first = col("doc_id") == col("component_id")
    is_repeated = col("n_rows") > 1
    rows = docs.select(
        to_column(id_col).cast("long").alias("doc_id"), struct("*").alias("row")
    )

    def filter_rows(condition: Column, how: str) -> DataFrame:
        ids = broadcast_if_small(groups.filter(condition).select("doc_id"))
        return rows.join(ids, "doc_id", how)

    deduped = filter_rows(~is_first | is_repeated, "anti")
    if not groups.filter(is_first & is_repeated).isEmpty():
        duplicates = filter_rows(is_first & is_repeated, "semi").select("row.*")
        deduped = deduped.union(
            _select_compared_rows(duplicates, id_col, text_col, settings.shingle_words)
        )
    return deduped.select("row.*")


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(texts)
    word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad each text so that shingles never span two texts and short texts fill one shingle.
    starts = lengths_to_offsets(words.lengths + width)
    pad_offsets = np.repeat(np.arange(len(texts)) * width, words.lengths)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(pad_offsets)) + pad_offsets] = word_hashes[words.codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes = (hashes ^ hashes >> 29) * HASH_MULTIPLIER + padded[
            shift : shift + len(hashes)
        ]

    sets = []
    for start, n_words in zip(starts.tolist(), words.lengths.tolist()):
        n_shingles = max(n_words - width + 1, min(n_words, 1))
        ordered = np.sort(hashes[start : start + n_shingles].view(np.int64))
        sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return sets


def _shingle_set_column(text: Column, width: int, sample_fraction: Fraction) -> Column:
    """Return a struct of a text's set key, set size and shingles, sampled by hash range."""
    max_hash = int(min(sample_fraction, 1) * (2**64 - 1)) - 2**63

    def summarize_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sets = compute_shingle_sets(batch, width)
            yield pa.StructArray.from_arrays(
                [
                    pa.array(
                        [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()
                    ),
                    pa.array([len(s) for s in sets], pa.int64()),
                    arrays_to_lists([s[s <= max_hash] for s in sets]),
                ],
                ["set_key", "n_shingles", "shingles"],
            )

    set_udf = sliced_udf(
        summarize_sets, "set_key binary, n_shingles long, shingles array<long>"
    )
    # Nondeterministic, or Spark infers a filter from a later join and runs the UDF on every text.
    return set_udf.asNondeterministic()(text).alias("set")


def _build_shingle_sets(
    texts: DataFrame, width: int, sample_fraction: Fraction
) -> DataFrame:
    shingle_set = _shingle_set_column(col("text"), width, sample_fraction)
    return texts.select("doc_id", shingle_set).select("doc_id", "set.*")


def _select_compared_rows(
    docs: DataFrame, id_col: str, text_col: str, width: int
) -> DataFrame:
    """Return one ``(doc_id, row)`` per id, by smallest set key as in `_group_identical_sets`."""
    rows = docs.select(
        to_column(id_col).cast("long").alias("doc_id"),
        struct("*").alias("row"),
        _shingle_set_column(sanitize_text(text_col), width, Fraction(0)),
    )
    sort_key = struct("set.set_key", xxhash64(col("row").cast("string")))
    return rows.groupBy("doc_id").agg(min_by("row", sort_key).alias("row"))


def _prepare_join(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    settings: JoinSettings,
    scratch: Scratch,
) -> tuple[DataFrame, CellJoin]:
    """Return each document's class and a `CellJoin` over the candidate classes."""
    threshold = settings.share
    width = settings.shingle_words
    texts = docs.select(
        to_column(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    ).filter(col("doc_id").isNotNull())

    with Scratch(docs.sparkSession) as staging:
        samples = _build_shingle_sets(texts, width, PROBE_MARGIN * (1 - threshold))
        samples = staging.table(
            samples.withColumn("row_id", monotonically_increasing_id())
        )
        members = scratch.table(_group_identical_sets(samples, staging))
        candidate_classes = scratch.table(
            _drop_isolated_classes(members, samples, threshold)
        )

    candidate_ids = broadcast_if_small(candidate_classes.select("doc_id"))
    with Scratch(docs.sparkSession) as staging:
        sets = staging.table(
            _build_shingle_sets(
                texts.join(candidate_ids, "doc_id", "semi"), width, Fraction(1)
            )
            .dropDuplicates(["doc_id", "set_key"])
            .join(candidate_classes, ["doc_id", "set_key"])
        )
        ranked = scratch.table(_rank_shared_shingles(sets, threshold, staging))
    return members, CellJoin(ranked, threshold, settings.block_load, scratch)


def _group_identical_sets(samples: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per document, with the smallest id and count of documents with its set."""
    representative = F.min(struct("set_key", "n_shingles", "row_id")).alias("chosen")
    documents = samples.groupBy("doc_id").agg(
        representative, F.count("*").alias("n_rows")
    )
    documents = scratch.table(documents.select("doc_id", "chosen.*", "n_rows"))
    duplicate_sets = scratch.table(
        documents.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    return documents.join(duplicate_sets, "set_key", "left").withColumns(
        {
            "class_id": coalesce("class_id", "doc_id"),
            "n_copies": coalesce("n_copies", lit(1)),
        }
    )


def _drop_isolated_classes(
    members: DataFrame, samples: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop classes whose sample has too many unique shingles for them to reach the threshold."""
    classes = members.filter("doc_id = class_id AND n_shingles > 0")
    redundant_rows = samples.select("row_id").join(classes, "row_id", "anti")
    unique_counts = (
        samples.join(broadcast_if_small(redundant_rows), "row_id", "anti")
        .select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_sets"))
        .filter("n_sets = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_own"))
    )
    size = col("n_shingles")
    is_candidate = size - coalesce("n_own", lit(0)) >= min_overlap(size, threshold)
    candidates = classes.join(unique_counts, "doc_id", "left").filter(is_candidate)
    return candidates.select("doc_id", "set_key", "n_copies")


def _rank_shared_shingles(
    sets: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Sort each set's shared shingles rarest first, dropping sets below the minimum overlap."""
    postings = sets.select("doc_id", explode("shingles").alias("shingle"))
    counts = scratch.table(postings.groupBy("shingle").count().filter("count > 1"))
    by_frequency = sort_array(collect_list(struct("count", "shingle")))
    # Among near-duplicates, the median count is the cluster size, so count / median estimates the
    # probability that another member contains the shingle.
    median = get("entries", (array_size("entries") / 2).cast("int"))["count"]
    probs = transform(
        "entries.count", lambda count: least(count / col("median"), lit(1))
    )
    return (
        postings.join(counts, "shingle")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(by_frequency.alias("entries"))
        .withColumn("median", median)
        .withColumn("usual_overlap", aggregate(probs, lit(0.0), lambda acc, x: acc + x))
        .select("doc_id", "usual_overlap", col("entries.shingle").alias("shared"))
        .join(sets.select("doc_id", "n_shingles", "n_copies"), "doc_id")
        .withColumn("n_needed", min_overlap(col("n_shingles"), threshold).cast("int"))
        .filter(array_size("shared") >= col("n_needed"))
    )
