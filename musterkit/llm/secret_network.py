"""Character-level CNN that classifies candidates as secrets or benign strings.

Each input frame has three segments: left context, a window of the candidate, and right context.
Characters are embedded and convolved, then max- and mean-pooled per segment and fed to a single
logistic unit. A long candidate is split across several frames and takes their maximum score.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from musterkit.llm.secret_candidates import CONTEXT_CHARS, KINDS, Candidate

VALUE_CHARS = 40
FRAME_CHARS = VALUE_CHARS + 2 * CONTEXT_CHARS
FRAME_SLICES = (
    slice(0, CONTEXT_CHARS),
    slice(CONTEXT_CHARS, -CONTEXT_CHARS),
    slice(-CONTEXT_CHARS, None),
)

# ASCII vocabulary. Zero is padding, and non-ASCII characters are replaced with "?".
N_CHARACTERS = 128
EMBEDDING_DIM = 8
FILTER_WIDTH = 5
N_FILTERS = 24

TRAIN_BATCH_SIZE = 64
SCORING_BATCH_SIZE = 1024
LEARNING_RATE = 0.01

# Every nth finding is held out from training and used for calibration.
CALIBRATION_INTERVAL = 4

# Minimum number of secrets in the calibration set for a kind to get its own threshold.
MIN_SECRETS_PER_KIND = 100

TOO_FEW_FINDINGS_MESSAGE = (
    "training needs several secrets and several harmless findings"
)


class Weights(NamedTuple):
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def flat(self) -> np.ndarray:
        """Flatten all weights into a single vector."""
        return np.concatenate([param.ravel() for param in self])

    def with_flat(self, values: np.ndarray) -> "Weights":
        """Unflatten a vector in `flat` order into new weights with the same shapes."""
        chunks = np.split(
            values.astype(np.float32), np.cumsum([param.size for param in self])[:-1]
        )
        return Weights(
            *(
                chunk.reshape(param.shape)
                for chunk, param in zip(chunks, self, strict=True)
            )
        )


class LogitHistogram(NamedTuple):
    """Counts of findings by kind, label and logit."""

    kinds: np.ndarray
    is_secret: np.ndarray
    logits: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class SecretClassifier:
    """Network weights, Platt scaling parameters and per-kind probability thresholds."""

    weights: Weights
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, candidates: Sequence[Candidate]) -> np.ndarray:
        """Return the calibrated probability that each candidate is a secret."""
        return _sigmoid(
            self.slope * candidate_logits(self.weights, candidates) + self.intercept
        )


def fit_classifier(
    findings: Sequence[tuple[Candidate, bool]], recall: float, epochs: int, seed: int
) -> SecretClassifier:
    """Train on a list of findings (e.g. synthetic ones) and `calibrate` on a held-out split."""
    rng = np.random.default_rng(seed)
    stratified = sorted(
        (findings[i] for i in rng.permutation(len(findings))), key=lambda f: f[1]
    )
    calibration_set = stratified[::CALIBRATION_INTERVAL]
    train_set = [
        finding for i, finding in enumerate(stratified) if i % CALIBRATION_INTERVAL
    ]
    if any(
        len({label for _, label in split}) < 2 for split in (calibration_set, train_set)
    ):
        raise ValueError(TOO_FEW_FINDINGS_MESSAGE)
    frames, candidate_indices = to_frames([candidate for candidate, _ in train_set])
    labels = np.array([label for _, label in train_set])[candidate_indices]
    initial_weights = init_weights(rng)
    order = np.concatenate([rng.permutation(len(frames)) for _ in range(epochs)])
    weights = train(initial_weights, frames[order], labels[order])

    candidates, is_secret = zip(*calibration_set, strict=True)
    kinds = np.array([candidate.kind for candidate in candidates])
    logits = candidate_logits(weights, candidates)
    counts = np.ones(len(candidates), np.int64)
    return calibrate(
        weights, LogitHistogram(kinds, np.array(is_secret), logits, counts), recall
    )


def calibrate(
    weights: Weights,
    histogram: LogitHistogram,
    recall: float,
    rounding_error: float = 0.0,
) -> SecretClassifier:
    """Fit Platt scaling and per-kind thresholds on the logits of held-out findings.

    Each threshold is 0.5, or lower if needed to reach the target ``recall`` on the held-out secrets,
    allowing for up to ``rounding_error`` in their logits.
    """
    slope, intercept = fit_platt_scaling(
        histogram.logits, histogram.is_secret, histogram.counts
    )
    probs = _sigmoid(slope * histogram.logits + intercept - abs(slope) * rounding_error)
    order = np.argsort(probs)
    secret_indices = order[histogram.is_secret[order]]
    thresholds = {}
    for kind in KINDS:
        kind_indices = secret_indices[histogram.kinds[secret_indices] == kind]
        indices = (
            kind_indices
            if histogram.counts[kind_indices].sum() >= MIN_SECRETS_PER_KIND
            else secret_indices
        )
        cum_counts = np.cumsum(histogram.counts[indices])
        cutoff_index = indices[
            np.searchsorted(
                cum_counts, (cum_counts[-1] - 1) * (1 - recall), side="right"
            )
        ]
        thresholds[kind] = min(0.5, float(probs[cutoff_index]))
    return SecretClassifier(weights, slope, intercept, thresholds)


def fit_platt_scaling(
    logits: np.ndarray, is_secret: np.ndarray, counts: np.ndarray | int = 1
) -> tuple[float, float]:
    """Fit the slope and intercept that map logits to calibrated probabilities (Platt, 1999)."""
    n_secrets = (counts * is_secret).sum()
    n_benign = (counts * ~is_secret).sum()
    targets = np.where(is_secret, (n_secrets + 1) / (n_secrets + 2), 1 / (n_benign + 2))
    inputs = np.column_stack([logits, np.ones(len(logits))])
    coefs = np.zeros(2)
    weighted_inputs = inputs.T * counts
    for _ in range(50):
        probs = _sigmoid(inputs @ coefs)
        hessian = (weighted_inputs * (probs * (1 - probs))) @ inputs + 1e-3 * np.eye(2)
        coefs += np.linalg.solve(hessian, weighted_inputs @ (targets - probs))
    return float(coefs[0]), float(coefs[1])


def to_frames(candidates: Sequence[Candidate]) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width frames that cover each candidate, and the candidate index of each frame."""
    segments, candidate_indices = [], []
    for index, (_, _, _, before, value, after, _) in enumerate(candidates):
        last_start = max(0, len(value) - VALUE_CHARS)
        for start in (*range(0, last_start, VALUE_CHARS), last_start):
            segments += [
                before[-CONTEXT_CHARS:].rjust(CONTEXT_CHARS, "\0"),
                value[start : start + VALUE_CHARS].ljust(VALUE_CHARS, "\0"),
                after[:CONTEXT_CHARS].ljust(CONTEXT_CHARS, "\0"),
            ]
            candidate_indices.append(index)
    codes = np.frombuffer("".join(segments).encode("ascii", "replace"), np.uint8)
    return codes.reshape(-1, FRAME_CHARS), np.array(candidate_indices, np.int64)


def candidate_logits(weights: Weights, candidates: Sequence[Candidate]) -> np.ndarray:
    """Return the maximum logit over each candidate's frames."""
    frames, candidate_indices = to_frames(candidates)
    logits = np.full(len(candidates), -np.inf)
    for start in range(0, len(frames), SCORING_BATCH_SIZE):
        batch = slice(start, start + SCORING_BATCH_SIZE)
        np.maximum.at(
            logits, candidate_indices[batch], forward(weights, frames[batch])[-1]
        )
    return logits


def forward(weights: Weights, frames: np.ndarray) -> tuple[np.ndarray, ...]:
    """Run the forward pass and return the windows, activations, pooled features and logits."""
    padding = FILTER_WIDTH // 2
    padded = np.pad(frames, ((0, 0), (padding, padding)))
    embedded = weights.embeddings.take(padded, axis=0).reshape(len(frames), -1)
    windows = sliding_window_view(embedded, len(weights.filters), axis=1)[
        :, ::EMBEDDING_DIM
    ]
    windows = windows.reshape(frames.size, -1)
    activations = np.maximum(windows @ weights.filters + weights.filter_bias, 0)
    activations = activations.reshape(*frames.shape, -1)
    pool_fns = (np.max, np.mean)
    pooled = np.hstack(
        [
            pool(activations[:, segment], axis=1)
            for segment in FRAME_SLICES
            for pool in pool_fns
        ]
    )
    return windows, activations, pooled, pooled @ weights.output + weights.output_bias


def compute_gradients(
    weights: Weights, frames: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss with respect to the weights."""
    windows, activations, pooled, logits = forward(weights, frames)
    grad_logits = (_sigmoid(logits) - labels) / len(frames)
    grad_pooled = np.outer(grad_logits, weights.output).reshape(
        len(frames), len(FRAME_SLICES), 2, 1, -1
    )
    grad_activations = np.empty_like(activations)
    for index, segment in enumerate(FRAME_SLICES):
        is_max = activations[:, segment] == activations[:, segment].max(
            axis=1, keepdims=True
        )
        grad_per_max = grad_pooled[:, index, 0] / is_max.sum(
            axis=1, keepdims=True, dtype=activations.dtype
        )
        grad_activations[:, segment] = (
            is_max * grad_per_max + grad_pooled[:, index, 1] / is_max.shape[1]
        )
    grad_conv = (grad_activations * (activations > 0)).reshape(frames.size, -1)

    padding = FILTER_WIDTH // 2
    padded = np.pad(frames, ((0, 0), (padding, padding)))
    grad_windows = (grad_conv @ weights.filters.T).reshape(
        *frames.shape, FILTER_WIDTH, EMBEDDING_DIM
    )
    grad_embedded = np.zeros((*padded.shape, EMBEDDING_DIM), activations.dtype)
    for shift in range(FILTER_WIDTH):
        grad_embedded[:, shift : shift + FRAME_CHARS] += grad_windows[:, :, shift]
    grad_by_dim = grad_embedded.reshape(-1, EMBEDDING_DIM).T
    return Weights(
        np.column_stack(
            [np.bincount(padded.ravel(), row, N_CHARACTERS) for row in grad_by_dim]
        ),
        windows.T @ grad_conv,
        grad_conv.sum(axis=0),
        grad_logits @ pooled,
        grad_logits.sum(keepdims=True),
    )


def init_weights(rng: np.random.Generator) -> Weights:
    fan_in = FILTER_WIDTH * EMBEDDING_DIM
    return Weights(
        rng.normal(0, 0.3, (N_CHARACTERS, EMBEDDING_DIM)),
        rng.normal(0, fan_in**-0.5, (fan_in, N_FILTERS)),
        np.zeros(N_FILTERS),
        rng.normal(0, 0.05, 2 * len(FRAME_SLICES) * N_FILTERS),
        np.zeros(1),
    )


def train(
    initial_weights: Weights,
    frames: np.ndarray,
    labels: np.ndarray,
    stage: int = 0,
    n_stages: int = 1,
) -> Weights:
    """Run one pass of Adam, decaying the learning rate linearly to zero across all stages."""
    weights = Weights(*(param.astype(np.float32) for param in initial_weights))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    batches = np.array_split(
        np.arange(len(frames)), len(frames) // TRAIN_BATCH_SIZE + 1
    )
    for step, batch in enumerate(batches, 1):
        lr = LEARNING_RATE * (1 - (stage + (step - 1) / len(batches)) / n_stages)
        lr *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        grads = compute_gradients(weights, frames[batch], labels[batch])
        for param, grad, m, v in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-8)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
