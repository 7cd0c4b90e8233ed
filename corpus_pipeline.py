"""Five-stage pipeline that turns raw documents into training tokens.

Each stage reads the previous stage's output. All but the last return the ``documents`` schema.
See each stage's underlying operator for how it handles null or duplicate ids, null or empty text,
extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, when

from musterkit.llm.decontamination import drop_contaminated
from musterkit.llm.jaccard_join import drop_near_duplicates
from musterkit.llm.language_id import drop_rejected, fit_languages
from musterkit.llm.pieces import encode_pieces, read_model
from musterkit.llm.secret_scan import (
    REDACTED,
    fit_secret_classifier,
    label_by_rules,
    redact_secrets,
)
from musterkit.llm.tables import load_table, read_table
from musterkit.llm.texts import use_small_batches
from musterkit.storage import Scratch, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in ``lang``.

    A document's own label, even if null or wrong, does not determine whether it is kept.
    """
    use_small_batches(spark)
    return drop_rejected(docs, fit_languages(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id in each cluster."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and update ``n_chars``. No rows are dropped."""
    use_small_batches(spark)
    redacted = redact_secrets(docs, fit_secret_classifier(label_by_rules(docs)))
    new_length = when(col("text").contains(REDACTED), length("text"))
    return redacted.withColumn("n_chars", new_length.otherwise(col("n_chars")))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents, adding or replacing ``ids`` and ``n_tokens``. Null text has no tokens."""
    use_small_batches(spark)
    encoded = encode_pieces(docs, read_model(), output="ids", fields=["ids"])
    ids = col("ids.ids")
    return encoded.withColumns({"ids": ids, "n_tokens": array_size(ids).cast("long")})


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", remove_secrets),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results to Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
