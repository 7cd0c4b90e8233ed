"""Benchmark contamination detection using only DataFrame operations.

A short item inside a long document has a Jaccard similarity near zero, so fixed-length MinHash
signatures cannot detect it. Instead, as in LSH Ensemble (Zhu et al., 2016), shingle sets are
partitioned by size, here in powers of two, and each partition's bounds determine its signature:

- An item's signature is its k smallest shingle hashes. k is derived from the partition's maximum
  set size, and exceeds the number of shingles that a matching document may be missing.
- A document's signature is all its hashes up to its partition's cutoff: the maximum hash in the
  signature of any item small enough to be contained in documents of that size.

A document that contains an item therefore matches a known minimum number of its signature hashes,
so there are no false negatives. Candidate pairs that reach this minimum are verified by comparing
the text of all their shingles.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    least,
    length,
    lit,
    lower,
    md5,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from musterkit.functions.columns import to_column
from musterkit.llm.shares import (
    SHINGLE_WORDS,
    SIMILARITY_THRESHOLD,
    threshold_to_fraction,
    min_overlap,
)
from musterkit.llm.texts import sanitize_text
from musterkit.operators.joins import broadcast_if_small
from musterkit.storage import Scratch, materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Set sizes fit in a 32-bit int, which bounds the number of size partitions.
N_SIZE_PARTITIONS = 32

# Signatures are sized so that a document containing the item matches at least this many hashes.
MIN_SIGNATURE_MATCHES = 3

# Shingles in more items than this count as question templates and are picked last for signatures.
TEMPLATE_ITEM_THRESHOLD = 8


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return the (document, benchmark item) pairs with a containment of at least ``threshold``.

    ``items`` has columns ``item_id`` and ``text``. The result is ``(doc_id, item_id, n_shingles,
    n_found, containment)``, computed over the item's distinct shingles. The threshold is inclusive.
    Words are lowercased alphanumeric runs, so matching ignores case and punctuation.

    An item shorter than one shingle must appear in full. Null texts and texts without words never
    match. Long texts are not truncated. Null ids are reported as null, and rows with the same id
    and text are reported once. Extra columns are ignored, and empty input gives an empty result.
    """
    matches = _find_matches(
        docs, items, id_col, text_col, shingle_words, threshold_to_fraction(threshold)
    )
    containment = (col("n_found") / col("n_shingles")).alias("containment")
    return matches.select("doc.doc_id", "item_id", "n_shingles", "n_found", containment)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all input columns."""
    matches = _find_matches(
        docs, items, id_col, text_col, shingle_words, threshold_to_fraction(threshold)
    )
    keyed_docs = docs.select(_document_key(id_col, text_col), struct("*").alias("row"))
    contaminated = broadcast_if_small(matches.select("doc").distinct())
    return keyed_docs.join(contaminated, "doc", "anti").select("row.*")


def _document_key(id_col: str, text_col: str) -> Column:
    """Build an (id, text hash) join key to distinguish documents with null or duplicate ids."""
    text_hash = xxhash64(to_column(text_col)).alias("text_hash")
    return struct(to_column(id_col).alias("doc_id"), text_hash).alias("doc")


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def _size_partition(size: Column) -> Column:
    """Return the smallest p such that ``size <= 2**p``."""
    return when(size > 1, length(F.bin(size - 1))).otherwise(0)


def _explode_shingles(df: DataFrame, width: Column) -> DataFrame:
    """Explode ``words`` into one ``shingle`` row per n-gram of ``width`` words."""
    n_shingles = array_size("words") - col("width") + 1
    return (
        df.withColumn("width", width)
        .withColumn(
            "start", explode(when(n_shingles > 0, sequence(lit(1), n_shingles)))
        )
        .withColumn("shingle", F.slice("words", col("start"), col("width")))
        .drop("words", "start")
    )


def _find_matches(
    docs: DataFrame,
    items: DataFrame,
    id_col: str,
    text_col: str,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    texts = docs.select(
        _document_key(id_col, text_col), sanitize_text(text_col).alias("text")
    )
    with Scratch(docs.sparkSession) as scratch:
        # Key items by a digest of their words so that duplicates are searched for only once.
        keyed_items = scratch.table(
            items.select("item_id", _tokenize(sanitize_text("text")).alias("words"))
            .filter(array_size("words") > 0)
            .withColumn("item", unhex(md5(array_join("words", " "))))
        )
        item_width = least(array_size("words"), lit(width))
        item_shingles = scratch.table(
            _explode_shingles(keyed_items.drop("item_id"), item_width).distinct()
        )
        signatures = scratch.table(
            _build_item_signatures(item_shingles, threshold, scratch)
        )
        max_hashes = (
            signatures.groupBy("width", "fits_from").agg(F.max("hash")).collect()
        )
        widths = explode(lit(sorted({row.width for row in max_hashes}) or [width]))

        candidates = scratch.table(
            _find_candidate_pairs(texts, signatures, widths, max_hashes)
        )
        verified = _verify_candidates(
            candidates, texts, item_shingles, widths, threshold
        )
        return materialize(
            verified.join(keyed_items.select("item", "item_id").distinct(), "item")
        )


def _build_item_signatures(
    item_shingles: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return one row per item and signature hash, with the item's required number of matches."""
    hashed = item_shingles.select("item", "width", xxhash64("shingle").alias("hash"))
    counts = hashed.groupBy("hash").agg(count("*").alias("n_items"))
    templates = scratch.table(counts.filter(col("n_items") > TEMPLATE_ITEM_THRESHOLD))
    hashes = sort_array(collect_list(struct("n_items", "hash")))["hash"]
    shingle_sets = (
        hashed.join(templates, "hash", "left")
        .groupBy("item", "width")
        .agg(hashes.alias("hashes"), count("*").alias("n_shingles"))
    )

    size = col("n_shingles")
    max_size = F.pow(lit(2), _size_partition(size)).cast("long")
    signature_length = least(
        max_size - min_overlap(max_size, threshold) + MIN_SIGNATURE_MATCHES, size
    )
    return shingle_sets.select(
        "item",
        "width",
        "n_shingles",
        _size_partition(min_overlap(size, threshold)).alias("fits_from"),
        (signature_length - size + min_overlap(size, threshold)).alias("n_needed"),
        posexplode(F.slice("hashes", 1, signature_length.cast("int"))).alias(
            "place", "hash"
        ),
    )


def _find_candidate_pairs(
    texts: DataFrame, signatures: DataFrame, widths: Column, max_hashes: Sequence[tuple]
) -> DataFrame:
    """Return the (document, item) pairs that have the required number of signature matches."""
    partition_cutoffs = [
        max(
            (
                max_hash
                for _, fits_from, max_hash in max_hashes
                if fits_from <= partition
            ),
            default=None,
        )
        for partition in range(N_SIZE_PARTITIONS)
    ]
    cutoff = array(*(lit(max_hash).cast("long") for max_hash in partition_cutoffs))[
        col("partition")
    ]
    tokenized = texts.select("doc", _tokenize(col("text")).alias("words"))
    partitioned = tokenized.withColumn(
        "partition", _size_partition(array_size("words"))
    )
    return (
        _explode_shingles(partitioned, widths)
        .select("doc", "partition", xxhash64("shingle").alias("hash"))
        .filter(col("hash") <= cutoff)
        .join(broadcast_if_small(signatures), "hash")
        .filter(col("partition") >= col("fits_from"))
        .groupBy("doc", "item", "n_shingles", "n_needed")
        .agg(count_distinct("place").alias("n_matches"))
        .filter(col("n_matches") >= col("n_needed"))
        .select("doc", "item", "n_shingles")
    )


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    item_shingles: DataFrame,
    widths: Column,
    threshold: Fraction,
) -> DataFrame:
    """Return the candidate pairs that meet the containment threshold on exact shingle text."""
    candidate_docs = texts.join(
        broadcast_if_small(candidates.select("doc").distinct()), "doc", "semi"
    )
    shingle_text = array_join("shingle", " ").alias("shingle")
    doc_shingles = _explode_shingles(
        candidate_docs.select("doc", _tokenize(col("text")).alias("words")), widths
    )
    return (
        candidates.join(item_shingles.select("item", shingle_text), "item")
        .join(
            doc_shingles.select("doc", shingle_text).hint("merge"),
            ["doc", "shingle"],
            "semi",
        )
        .groupBy("doc", "item", "n_shingles")
        .agg(count("*").alias("n_found"))
        .filter(col("n_found") >= min_overlap(col("n_shingles"), threshold))
    )
