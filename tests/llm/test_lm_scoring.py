import math
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from musterkit.llm.lm_scoring import ModelSettings, fit_language_model, score_texts
from musterkit.llm.log_bilinear import LogBilinear, nce_gradients
from tests.helpers import assert_rows
from tests.llm.corpus import ascii_words, make_docs_df, generate_prose

# Small enough to cover all three token paths: model symbol, frequent token and join lookup.
SMALL_MODEL_SETTINGS = ModelSettings(
    n_symbols=35, n_classes=5, max_frequent=8_000, epochs=3
)


def generate_sentence(rng):
    """Return a predictable sequence of numbered words followed by two random words."""
    start = rng.randrange(20)
    return " ".join(
        [*(f"w{(start + i) % 20}" for i in range(12)), generate_prose(rng, 2)]
    )


@pytest.fixture(scope="module")
def training():
    rng = Random(4)
    return [" ".join(generate_sentence(rng) for _ in range(30)) for _ in range(300)] + [
        None,
        "",
        "Ab ÉA",
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(
        make_docs_df(spark, training), settings=SMALL_MODEL_SETTINGS
    )


def collect_scores(spark, model, texts):
    return [
        row.score
        for row in score_texts(make_docs_df(spark, texts), model)
        .sort("doc_id")
        .collect()
    ]


def test_token_counts_and_baseline_score_match_brute_force(spark, training, model):
    counts = Counter(token for text in training for token in [*ascii_words(text), None])
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    rows = [(1, training[0]), (1, training[0]), (None, "aB éa"), (2, None), (3, " \n")]
    rows.append((4, generate_prose(Random(5), 300_000)))
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*ascii_words(text), None]]
        base_score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    docs_df = make_docs_df(spark, rows).withColumns(
        {"score": lit("x"), "row_id": lit(0)}
    )
    assert model.n_tokens == counts.total()
    assert_rows(score_texts(docs_df, model).drop("score", "perplexity"), expected)


def test_probabilities_sum_to_one_over_vocabulary_and_unknown_token(
    spark, training, model
):
    words = sorted({word for text in training for word in ascii_words(text)}) + [
        "unseen"
    ]
    empty_score, *scores = collect_scores(spark, model, ["", *words])
    # The probability of a one-word text is P(word) * P(end of text | word).
    symbol_tokens = model.frequent.tokens.to_pylist()[: SMALL_MODEL_SETTINGS.n_symbols]
    symbols = np.array(
        [
            symbol_tokens.index(word) + 1 if word in symbol_tokens else 0
            for word in words
        ]
    )
    contexts = np.column_stack([symbols, np.full(len(words), len(symbol_tokens) + 1)])
    end_log_probs = model.network.log_probabilities(
        contexts, np.full(len(words), symbol_tokens.index("") + 1)
    )
    assert SMALL_MODEL_SETTINGS.n_symbols < len(model.frequent.tokens) < len(words)
    assert 10**empty_score + (
        10 ** np.array(scores) / np.exp(end_log_probs)
    ).sum() == pytest.approx(1, abs=1e-5)


def test_held_out_text_scores_above_baseline_and_shuffled_text(spark, model):
    rng = Random(6)
    fluent_text = " ".join(generate_sentence(rng) for _ in range(50))
    shuffled_text = " ".join(rng.sample(fluent_text.split(), 700))
    oov_text = " ".join(f"#{i}" for i in range(700))
    rows = (
        score_texts(make_docs_df(spark, [fluent_text, shuffled_text, oov_text]), model)
        .sort("doc_id")
        .collect()
    )
    assert rows[0].score > rows[0].base_score + 0.4 * rows[0].n_tokens
    assert 3 * rows[0].perplexity < rows[1].perplexity < rows[2].perplexity


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert collect_scores(spark, model, []) == []
    assert collect_scores(
        spark, fit_language_model(make_docs_df(spark, [])), ["a b"]
    ) == [0]


def test_nce_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = LogBilinear.unigram(
        np.ones(6), n_classes=2, context=2, dimensions=3, seed=0
    )
    inputs, positions, outputs = (
        rng.normal(size=param.shape) for param in initial_network.parameters
    )
    network = replace(
        initial_network, inputs=inputs, positions=positions, outputs=outputs
    )
    contexts = rng.integers(7, size=(4, 2))
    symbols = np.array([0, 2, 4, 4])
    shared_rows = np.array([[0, 1, 0, 2, 3], [1, 0, 0, 5, 7]])
    example_mask = np.array([1, 1, 1, 0.0])

    def objective():
        predicted = np.column_stack(
            [inputs[contexts].reshape(4, -1) @ positions, np.ones(4)]
        )
        output_rows = np.column_stack([2 + symbols, shared_rows.repeat(2, axis=0)])
        logits = np.einsum("ij,ikj->ik", predicted, outputs[output_rows]) - np.log(2)
        return -example_mask @ np.logaddexp(0, logits * [-1, -1, 1, 1, 1, 1]).sum(
            axis=1
        )

    gradients = nce_gradients(network, contexts, symbols, example_mask, shared_rows)
    initial_objective = objective()
    for param, gradient in zip(network.parameters, gradients, strict=True):
        for index in np.ndindex(param.shape):
            param[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (objective() - initial_objective) / 1e-6, abs=1e-3
            )
            param[index] -= 1e-6
