"""A log-bilinear network over integer symbol IDs, trained with noise-contrastive estimation (NCE).

Context embeddings are multiplied by position-specific matrices and summed into a predicted vector.
A symbol's score is the dot product of that vector and its output embedding (Mnih and Teh, 2012).
The softmax is factored into a class and a symbol within that class, so exact normalisation takes
two small matrix products per batch instead of one over the whole vocabulary.

Scores are offsets from the unigram log-probabilities. An untrained network is therefore the unigram
model, and with a unigram noise distribution, NCE only needs to compute the offset.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from musterkit.llm.texts import lengths_to_offsets

BATCH_TOKENS = 4096

# Number of same-class tokens that share noise samples, so they can be scored in one matrix product.
GROUP_TOKENS = 16

# Initial sum of squared gradients, which keeps updates small for symbols seen only once.
ADAGRAD_INITIAL_ACCUMULATOR = 1.0


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear network. Symbol IDs start at 0, and each class is a contiguous range of IDs.

    ``log_prior`` and ``outputs`` have one row per class followed by one row per symbol. The last
    column of ``outputs`` is the bias. The last row of ``inputs`` is the start-of-text embedding.
    """

    class_of: np.ndarray
    log_prior: np.ndarray
    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray

    @classmethod
    def unigram(
        cls,
        weights: np.ndarray,
        n_classes: int,
        context: int,
        dimensions: int,
        seed: int,
    ) -> "LogBilinear":
        """Create an untrained network with symbol probabilities proportional to ``weights``.

        Classes are balanced by their sum of square-root weights, so frequent symbols fall into
        small classes.
        """
        sqrt_weights = np.sqrt(weights)
        bins = (
            (np.cumsum(sqrt_weights) - sqrt_weights) / sqrt_weights.sum() * n_classes
        ).astype(int)
        class_of = np.unique(bins, return_inverse=True)[1].astype(np.uint16)
        class_weights = np.bincount(class_of, weights)
        prior = np.concatenate(
            [class_weights / weights.sum(), weights / class_weights[class_of]]
        )
        inputs = np.random.default_rng(seed).normal(size=(len(weights) + 1, dimensions))
        positions = np.vstack(
            [np.eye(dimensions) / (lag + 1) for lag in range(context)]
        )
        return cls(
            class_of,
            np.log(prior),
            (inputs / np.sqrt(4 * dimensions)).astype(np.float32),
            positions.astype(np.float32),
            np.zeros((len(prior), dimensions + 1), np.float32),
        )

    @property
    def n_classes(self) -> int:
        return int(self.class_of[-1]) + 1

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.positions, self.outputs]

    def flat(self) -> np.ndarray:
        """Flatten all trainable parameters into one vector."""
        return np.concatenate([param.ravel() for param in self.parameters])

    def with_flat(self, values: np.ndarray) -> "LogBilinear":
        """Return a network with parameters copied from ``values``, in the layout of `flat`."""
        parts = np.split(
            values, np.cumsum([param.size for param in self.parameters])[:-1]
        )
        inputs, positions, outputs = (
            part.reshape(param.shape).astype(np.float32)
            for part, param in zip(parts, self.parameters, strict=True)
        )
        return replace(self, inputs=inputs, positions=positions, outputs=outputs)

    def contexts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each symbol's preceding context, most recent first, for concatenated texts."""
        index_in_text = np.arange(len(symbols)) - np.repeat(
            lengths_to_offsets(lengths)[:-1], lengths
        )
        lags = range(1, len(self.positions) // self.inputs.shape[1] + 1)
        start_symbol = len(self.inputs) - 1
        return np.stack(
            [
                np.where(index_in_text >= lag, np.roll(symbols, lag), start_symbol)
                for lag in lags
            ],
            1,
        )

    def predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated context embeddings, and predicted vectors with a trailing bias 1."""
        embedded = self.inputs.take(contexts.ravel(), axis=0).reshape(len(contexts), -1)
        predicted = np.ones((len(contexts), self.outputs.shape[1]), np.float32)
        predicted[:, :-1] = embedded @ self.positions
        return embedded, predicted

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the normalised natural log-probability of each symbol given its context."""
        weights = self.outputs.copy()
        weights[:, -1] += self.log_prior
        classes = self.class_of[symbols]
        order = np.argsort(classes, kind="stable")
        token_ranges = pairwise(
            lengths_to_offsets(np.bincount(classes, minlength=self.n_classes))
        )
        symbol_ranges = pairwise(lengths_to_offsets(np.bincount(self.class_of)))

        log_probs = np.empty(len(symbols))
        for (start, end), (symbol_start, symbol_end) in zip(
            token_ranges, symbol_ranges, strict=True
        ):
            symbol_weights = weights[
                self.n_classes + symbol_start : self.n_classes + symbol_end
            ]
            for batch_start in range(start, end, BATCH_TOKENS):
                batch = order[batch_start : min(batch_start + BATCH_TOKENS, end)]
                predicted = self.predict(contexts[batch])[1].T
                class_log_probs = _log_softmax(
                    weights[: self.n_classes] @ predicted, classes[batch]
                )
                log_probs[batch] = class_log_probs + _log_softmax(
                    symbol_weights @ predicted, symbols[batch] - symbol_start
                )
        return log_probs


def _log_softmax(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log-probability of the target row in each column."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def train(
    initial_network: LogBilinear,
    examples: Iterable[tuple[np.ndarray, np.ndarray]],
    n_noise: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> tuple[LogBilinear, int]:
    """Run one Adagrad pass over ``(contexts, symbols)``; return the network and token count."""
    network = initial_network.with_flat(initial_network.flat())
    n_tokens = 0
    accumulators = [
        np.full((len(param), 1), ADAGRAD_INITIAL_ACCUMULATOR, np.float32)
        for param in initial_network.parameters
    ]
    # Stacked CDFs for noise sampling: classes span [0, 1), symbols of class c span [c + 1, c + 2).
    noise_cdf = np.cumsum(np.exp(initial_network.log_prior))[:-1]
    for contexts, symbols in examples:
        n_tokens += len(symbols)
        shuffled = rng.permutation(len(symbols))
        for batch in np.array_split(shuffled, len(symbols) // BATCH_TOKENS + 1):
            batch, token_mask, classes = _group_by_class(
                batch, network.class_of[symbols[batch]]
            )
            draws = rng.random((len(classes), 2 * n_noise))
            draws[:, n_noise:] += classes[:, None] + 1
            shared_rows = np.column_stack([classes, np.searchsorted(noise_cdf, draws)])
            gradients = nce_gradients(
                network, contexts[batch], symbols[batch], token_mask, shared_rows
            )
            for param, gradient, accumulator in zip(
                network.parameters, gradients, accumulators, strict=True
            ):
                accumulator += (
                    np.einsum("ij,ij->i", gradient, gradient)[:, None] / param.shape[1]
                )
                param += gradient * (learning_rate / np.sqrt(accumulator))
    return network, n_tokens


def _group_by_class(
    batch: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort and pad a batch into fixed-size, single-class groups.

    Return the padded token indices, a mask that is 0 for padding, and the class of each group.
    """
    counts = np.bincount(classes)
    n_groups = -(-counts // GROUP_TOKENS)
    padding_before = lengths_to_offsets(n_groups * GROUP_TOKENS - counts)[:-1]
    indices = np.arange(len(batch)) + np.repeat(padding_before, counts)
    padded = np.zeros(n_groups.sum() * GROUP_TOKENS, np.int64)
    token_mask = np.zeros(len(padded), np.float32)
    padded[indices], token_mask[indices] = batch[np.argsort(classes, kind="stable")], 1
    return padded, token_mask, np.repeat(np.arange(len(counts)), n_groups)


def nce_gradients(
    network: LogBilinear,
    contexts: np.ndarray,
    symbols: np.ndarray,
    token_mask: np.ndarray,
    shared_rows: np.ndarray,
) -> list[np.ndarray]:
    """Compute the NCE log-likelihood gradients for true classes and symbols versus noise.

    Tokens are arranged in equal-sized groups. ``shared_rows`` has one row per group, with indices
    into ``network.outputs``: the true class, k noise classes and k noise symbols of the true class.
    """
    n_groups = len(shared_rows)
    log_k = np.float32(np.log(shared_rows.shape[1] // 2))
    embedded, predicted = network.predict(contexts)
    grouped = predicted.reshape(n_groups, -1, predicted.shape[1])
    target_rows = network.n_classes + symbols
    shared_weights = network.outputs.take(shared_rows, axis=0)
    target_weights = network.outputs.take(target_rows, axis=0)

    shared_errors = -_sigmoid(grouped @ shared_weights.transpose(0, 2, 1) - log_k)
    shared_errors[:, :, 0] += 1
    shared_errors *= token_mask.reshape(n_groups, -1, 1)
    target_errors = (
        token_mask
        * (1 - _sigmoid(np.einsum("ij,ij->i", predicted, target_weights) - log_k))
    )[:, None]

    grad_predicted = (
        (shared_errors @ shared_weights).reshape(predicted.shape)
        + target_errors * target_weights
    )[:, :-1]
    return [
        _scatter_add_rows(
            contexts, grad_predicted @ network.positions.T, network.inputs
        ),
        embedded.T @ grad_predicted,
        _scatter_add_rows(
            shared_rows, shared_errors.transpose(0, 2, 1) @ grouped, network.outputs
        )
        + _scatter_add_rows(target_rows, target_errors * predicted, network.outputs),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _scatter_add_rows(
    row_indices: np.ndarray, values: np.ndarray, like: np.ndarray
) -> np.ndarray:
    """Scatter-add the rows of ``values`` at ``row_indices`` into zeros shaped like ``like``."""
    flat_indices = row_indices.reshape(-1, 1) * like.shape[1] + np.arange(like.shape[1])
    total = np.zeros(like.size, like.dtype)
    np.add.at(total, flat_indices.ravel(), values.ravel())
    return total.reshape(like.shape)
