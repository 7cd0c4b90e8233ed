"""Queries that run each corpus operator with default settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from musterkit.llm import sharding, warc
from musterkit.llm.decontamination import find_contamination
from musterkit.llm.hamming_search import find_nearest_neighbors, sign_code
from musterkit.llm.html_extraction import extract_main_text
from musterkit.llm.jaccard_join import find_similarity_groups
from musterkit.llm.language_id import fit_languages, identify_languages
from musterkit.llm.lm_scoring import fit_language_model, score_texts
from musterkit.llm.pieces import encode_pieces, read_model
from musterkit.llm.secret_candidates import KINDS, RULES
from musterkit.llm.secret_scan import (
    find_secrets,
    fit_secret_classifier,
    label_by_rules,
)
from musterkit.llm.tables import load_table, read_table
from musterkit.storage import latest_version, materialize, new_staging_path

N_FOLDS = 5
QUERY_INTERVAL = 100


def in_fold(fold: int) -> Column:
    """Return whether a document hashes to the given fold. A null ``doc_id`` matches no fold."""
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(fold)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contaminated (document, benchmark item) pair with its containment score."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_table(spark, data_dir, "documents"), benchmark_df)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's fluency with a language model trained on four of the five folds."""
    docs_df = load_table(spark, data_dir, "documents")
    is_held_out = in_fold(1)
    model = fit_language_model(docs_df.filter(~is_held_out))
    return score_texts(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the labels in four of the five folds."""
    docs_df = load_table(spark, data_dir, "documents")
    is_held_out = in_fold(0)
    profiles = fit_languages(docs_df.filter(~is_held_out), id_col="doc_id")
    unseen_df = identify_languages(
        docs_df.filter(is_held_out | col("lang").isNull()), profiles
    )
    predictions_df = unseen_df.select("doc_id", "language").unionByName(
        profiles.identified
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        "language.rejected",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the location of the secrets in each document without exposing their values.

    ``spans`` lists every finding as ``kind:start:end``, sorted by start and kind. A rule-based span
    covers the whole match, so an assignment includes the variable name. Rule-based findings are
    also counted by kind and hashed, so two scans can be compared regardless of their trained models.
    """
    docs_df = load_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = when(kind.isin(*RULES), secret["match_start"]).otherwise(
            secret["start"]
        )
        rank = array_position(lit(list(KINDS)), kind)
        end = secret["end"]
        return struct(start, rank, concat_ws(":", kind, start, end).alias("text"))

    def format_spans(secrets: Column) -> Column:
        return array_join(sort_array(transform(secrets, to_sortable_span))["text"], ",")

    return find_secrets(docs_df, fit_secret_classifier(label_by_rules(docs_df))).select(
        "doc_id",
        *(
            array_size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULES
        ),
        sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = extract_main_text(load_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, normalise and index them, and read the records back.

    Whole-file archives are written to ``streamed`` and indexed archives to ``indexed``.
    """
    pages_df = load_table(spark, data_dir, "pages")
    base_dir = output_dir or new_staging_path(spark, "warc")
    indexed_dir = f"{base_dir}/indexed"
    id_type = pages_df.schema["page_id"].dataType
    reports_df = warc.normalise_archives(
        warc.write_archives(pages_df, f"{base_dir}/streamed"), indexed_dir
    )
    if failure := reports_df.filter(col("error").isNotNull()).first():
        raise OSError(f"{failure.source} is damaged: {failure.error}")
    return warc.read_archives(warc.read_index(spark, indexed_dir), indexed_dir).select(
        col("page_id").cast(id_type),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to").cast(id_type),
    )


def document_shards(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = 40,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign each document a shard and a position (``slot``) in it, balancing shards by bytes.

    The virtual slot map is saved to ``output_dir``. An existing map is rebalanced and saved as a
    new version, so most documents keep their shard.
    """
    key_cols = ("doc_id", "text_hash", "size")
    metadata_df = load_table(spark, data_dir, "documents").select(
        *sharding.RecordKeys.of_texts(), zeroifnull(crc32("text"))
    )
    docs_df = materialize(metadata_df.toDF(*key_cols, "text_crc32"))
    keys = sharding.RecordKeys(*map(col, key_cols))
    slot_map_dir = output_dir or new_staging_path(spark, "slot_map")
    if latest_version(spark, slot_map_dir):
        slot_map = sharding.rebalance(
            sharding.SlotMap.load(spark, slot_map_dir), docs_df, n_shards, keys
        )
    else:
        slot_map = sharding.plan_shards(docs_df, n_shards, keys=keys)
    slot_map.save(spark, slot_map_dir)

    sharded_df = sharding.assign_shards(docs_df, slot_map, keys)
    return sharding.add_shard_positions(sharded_df, col("record.doc_id")).select(
        "record.doc_id",
        "record.size",
        "record.text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the ``k`` nearest neighbours of every 100th embedding by sign-bit Hamming distance."""
    embeddings_df = load_table(spark, data_dir, "embeddings")
    codes_df = embeddings_df.select("vec_id", sign_code("embedding").alias("code"))
    return find_nearest_neighbors(
        codes_df, codes_df.filter(col("vec_id") % QUERY_INTERVAL == 0), k
    )


def document_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, hashing both results so tokenisers can be compared."""
    docs_df = load_table(spark, data_dir, "documents")
    model_proto = read_model(model_path)
    encoded_df = encode_pieces(docs_df, model_proto, fields=["ids", "decoded"]).select(
        "doc_id", "pieces.*"
    )
    return encoded_df.select(
        "doc_id",
        array_size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, count_links: bool = False
) -> DataFrame:
    """Group exact and near-duplicate documents, optionally counting each document's links."""
    groups_df = find_similarity_groups(
        load_table(spark, data_dir, "documents"), count_links=count_links
    )
    return groups_df.drop("class_id", "n_rows")
