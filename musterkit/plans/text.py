"""Parsing and tokenization jobs for passenger names and tickets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from musterkit.functions.text import (
    family_name,
    given_names,
    count_split_parts,
    split_literal,
    title,
)
from musterkit.sources.tables import KEY, load_passengers

NAME_SEPARATOR = ","
TICKET_SEPARATOR = "/"


def token_count_exprs() -> dict[str, Column]:
    """Return expressions for the ``ticket_pieces`` and ``name_pieces`` token counts."""
    return {
        "ticket_pieces": count_split_parts("ticket", TICKET_SEPARATOR),
        "name_pieces": count_split_parts("full_name", NAME_SEPARATOR),
    }


def text_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each passenger's ticket and name.

    Tickets are split on slashes and names on commas, which shows how consistent each format is.
    Empty tokens are counted, and null input returns null.
    """
    return (
        load_passengers(spark, data_dir)
        .withColumns(token_count_exprs())
        .select(KEY, *token_count_exprs())
    )


def malformed_name_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that do not have exactly one comma separating the family and given names.

    Returns ``passenger_id, full_name, n_pieces`` so that the names can be corrected. Null names
    are excluded.
    """
    token_count = count_split_parts("full_name", NAME_SEPARATOR).alias("n_pieces")
    return (
        load_passengers(spark, data_dir)
        .select(KEY, "full_name", token_count)
        .filter("n_pieces <> 2")
    )


def split_ticket_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each ticket into one row per token, with its 1-based position.

    Returns ``passenger_id, piece_no, piece``. Concatenating a passenger's tokens with slashes
    restores the ticket. A null ticket produces no rows.
    """
    tokens = posexplode(split_literal("ticket", TICKET_SEPARATOR)).alias("at", "piece")
    exploded_df = load_passengers(spark, data_dir).select(KEY, tokens)
    return exploded_df.select(KEY, (col("at") + 1).alias("piece_no"), "piece")


def parse_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the family name, title and given names from each full name.

    The title is more informative about age and family than the rest of the name. All three columns
    are null for a name without a comma.
    """
    return load_passengers(spark, data_dir).select(
        KEY,
        family_name("full_name").alias("family_name"),
        title("full_name").alias("title"),
        given_names("full_name").alias("given_names"),
    )
