"""Document scoring with a log-bilinear language model trained on the full corpus.

The network has one symbol for each of the most frequent tokens and a shared symbol for all rare
tokens. The rare symbol's probability is distributed over those tokens by corpus count, with one
extra share for unseen tokens, so probabilities sum to one regardless of vocabulary size.

Texts are tokenised by splitting on ASCII whitespace, lower-casing A-Z and appending an end token.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    zeroifnull,
)

from musterkit.functions.columns import to_column
from musterkit.llm import log_bilinear
from musterkit.llm.log_bilinear import LogBilinear
from musterkit.llm.texts import (
    Words,
    split_into_lists,
    slice_batches,
    arrays_to_lists,
    lengths_to_offsets,
    sliced_udf,
    split_words,
    sanitize_text,
)
from musterkit.storage import Scratch, materialize

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END = ""
RARE_SYMBOL = 0

# Absolute discounting. Tokens seen 0, 1 or 2 times recur about equally often, so get equal weight.
DISCOUNT = 0.75
MIN_WEIGHT = 2 - DISCOUNT

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.5

# Longer tokens are excluded from the frequent-token table sent to tasks, to bound its size.
MAX_FREQUENT_BYTES = 48


@dataclass(frozen=True)
class ModelSettings:
    """Network architecture and training hyperparameters.

    Counts of tokens with a relative frequency above ``1 / max_frequent`` are sent to every task;
    there are fewer than ``max_frequent`` such tokens. The top ``n_symbols`` of them get their own
    embeddings. All other counts are looked up with a join, which the same frequency threshold
    keeps free of hot keys.
    """

    context: int = 2
    dimensions: int = 16
    n_symbols: int = 4096
    n_classes: int = 48
    n_noise: int = 5
    learning_rate: float = 0.05
    epochs: int = 1
    max_frequent: int = 2**20
    seed: int = 42


@dataclass(frozen=True)
class FrequentTokens:
    """Frequent tokens by descending count. The first ``n_symbols`` map to symbol IDs from 1."""

    tokens: pa.Array
    counts: np.ndarray
    n_symbols: int

    def ranks(self, tokens: Words) -> np.ndarray:
        """Return each token's frequency rank; tokens missing from the table rank last."""
        vocab_ranks = pc.index_in(tokens.vocabulary, self.tokens).fill_null(
            len(self.tokens)
        )
        return vocab_ranks.to_numpy()[tokens.codes]

    def symbols(self, ranks: np.ndarray) -> np.ndarray:
        return np.where(ranks < self.n_symbols, ranks + 1, RARE_SYMBOL)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the ``(token, count)`` table for its full training corpus."""

    network: LogBilinear
    frequent: FrequentTokens
    counts: DataFrame
    n_tokens: int
    n_distinct: int
    rare_weight: float


def fit_language_model(
    docs: DataFrame, text_col: str = "text", settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count tokens and train the network on the full corpus with noise-contrastive estimation.

    In each epoch, every task trains on its own partition and the parameters are averaged, weighted
    by token count (McDonald, Hall and Mann, 2010), so results depend slightly on the partitioning.

    Null texts are treated as empty and yield a single end token. Rows are not deduplicated. For
    empty input, the model contains only the unseen token, with probability one.
    """
    texts_df = docs.select(sanitize_text(text_col).alias("text"))
    counts_df = materialize(
        texts_df.mapInArrow(_count_tokens, "token string, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )
    totals = counts_df.agg(
        F.sum("count"), F.count("*"), F.sum(_discounted_count(col("count")))
    ).first()
    n_tokens, n_distinct, total_weight = (total or 0 for total in totals)

    table = (
        counts_df.filter(col("count") > n_tokens // settings.max_frequent)
        .filter(octet_length("token") <= MAX_FREQUENT_BYTES)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    frequent = FrequentTokens(
        table["token"].combine_chunks().cast(pa.string()),
        table["count"].to_numpy(),
        min(settings.n_symbols, len(table)),
    )
    weights = np.maximum(frequent.counts[: frequent.n_symbols] - DISCOUNT, MIN_WEIGHT)
    rare_weight = float(total_weight - weights.sum() + MIN_WEIGHT)
    network = LogBilinear.unigram(
        np.concatenate([[rare_weight], weights]),
        settings.n_classes,
        settings.context,
        settings.dimensions,
        settings.seed,
    )
    for epoch in range(settings.epochs if n_tokens else 0):
        network = _train_epoch(texts_df, network, frequent, settings, epoch)
    return LanguageModel(
        network, frequent, counts_df, n_tokens, n_distinct, rare_weight
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score, perplexity)`` for every row.

    ``score`` is the model's log10 probability of the full, untruncated text, and ``base_score`` is
    the same under a unigram model with add-0.5 smoothing. ``n_known`` counts the tokens seen in
    training. A null or blank text is scored as a single end token. Rows with null or duplicate IDs
    are scored independently. Other columns are ignored, and empty input gives an empty result.
    """
    partial_scorer = _make_partial_scorer(
        model.network, model.frequent, model.rare_weight
    )
    with Scratch(docs.sparkSession) as scratch:
        partial_scores_df = scratch.table(
            docs.select(
                to_column(id_col).alias("doc_id"),
                partial_scorer(sanitize_text(text_col)).alias("sums"),
            ).select(monotonically_increasing_id().alias("row_id"), "doc_id", "sums.*")
        )
        count = coalesce("count", lit(0))
        infrequent_scores_df = (
            partial_scores_df.select("row_id", explode("others").alias("token"))
            .join(model.counts, "token", "left")
            .groupBy("row_id")
            .agg(
                F.count("count").alias("more_known"),
                F.sum(log10(count + BASE_SMOOTHING)).alias("more_base"),
                F.sum(log10(_discounted_count(count) / model.rare_weight)).alias(
                    "more_score"
                ),
            )
        )
        base_total = model.n_tokens + BASE_SMOOTHING * (model.n_distinct + 1)
        base = col("base") + zeroifnull("more_base")
        score = col("score") + zeroifnull("more_score")
        return materialize(
            partial_scores_df.join(infrequent_scores_df, "row_id", "left").select(
                "doc_id",
                "n_tokens",
                (col("n_known") + zeroifnull("more_known")).alias("n_known"),
                (base - col("n_tokens") * log10(lit(base_total))).alias("base_score"),
                score.alias("score"),
                F.pow(lit(10), -score / col("n_tokens")).alias("perplexity"),
            )
        )


def _discounted_count(count: Column) -> Column:
    return greatest(count - DISCOUNT, lit(MIN_WEIGHT))


def _tokenize(texts: pa.Array) -> Words:
    words = split_words(texts)
    return Words(
        pa.concat_arrays([words.vocabulary, pa.array([END])]),
        np.insert(words.codes, np.cumsum(words.lengths), len(words.vocabulary)),
        words.lengths + 1,
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in slice_batches(batches):
        tokens = _tokenize(chunk["text"])
        yield pa.record_batch(
            {"token": tokens.vocabulary, "count": np.bincount(tokens.codes)}
        )


def _train_epoch(
    texts_df: DataFrame,
    initial_network: LogBilinear,
    frequent: FrequentTokens,
    settings: ModelSettings,
    epoch: int,
) -> LogBilinear:
    def iter_examples(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in slice_batches(batches):
            tokens = _tokenize(chunk["text"])
            symbols = frequent.symbols(frequent.ranks(tokens))
            yield initial_network.contexts(symbols, tokens.lengths), symbols

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(
            [settings.seed, epoch, TaskContext.get().partitionId()]
        )
        trained, n_tokens = log_bilinear.train(
            initial_network,
            iter_examples(batches),
            settings.n_noise,
            settings.learning_rate,
            rng,
        )
        if n_tokens:
            yield pa.record_batch(
                {"n_tokens": [n_tokens], "values": arrays_to_lists([trained.flat()])}
            )

    averaged_df = (
        texts_df.mapInArrow(train_partition, "n_tokens long, values array<float>")
        .select("n_tokens", posexplode("values").alias("place", "value"))
        .groupBy("place")
        .agg((F.sum(col("value") * col("n_tokens")) / F.sum("n_tokens")).alias("value"))
    )
    return initial_network.with_flat(
        averaged_df.toArrow().sort_by("place")["value"].to_numpy()
    )


def _make_partial_scorer(
    network: LogBilinear, frequent: FrequentTokens, rare_weight: float
):
    """Build a UDF that computes partial scores and lists the tokens whose counts need a join."""

    def compute_partial_scores(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        base_terms = np.append(np.log10(frequent.counts + BASE_SMOOTHING), 0)
        weights = np.maximum(frequent.counts - DISCOUNT, MIN_WEIGHT)
        rare_terms = np.append(np.log10(weights / rare_weight), 0)
        rare_terms[: frequent.n_symbols] = 0
        for chunk in slices:
            tokens = _tokenize(chunk)
            ranks = frequent.ranks(tokens)
            offsets = lengths_to_offsets(tokens.lengths)[:-1]
            symbols = frequent.symbols(ranks)
            log_probs = network.log_probabilities(
                network.contexts(symbols, tokens.lengths), symbols
            )
            is_infrequent = ranks == len(frequent.tokens)
            n_infrequent = np.add.reduceat(is_infrequent, offsets, dtype=np.int64)
            partial_scores = {
                "n_tokens": tokens.lengths,
                "n_known": tokens.lengths - n_infrequent,
                "base": np.add.reduceat(base_terms[ranks], offsets),
                "score": np.add.reduceat(
                    log_probs / np.log(10) + rare_terms[ranks], offsets
                ),
                "others": split_into_lists(
                    tokens.vocabulary.take(tokens.codes[is_infrequent]), n_infrequent
                ),
            }
            yield pa.record_batch(partial_scores).to_struct_array()

    return sliced_udf(
        compute_partial_scores,
        "n_tokens long, n_known long, base double, score double, others array<string>",
    )
