"""Distributed training of the secret classifier on a findings table of any size.

Findings are split into fixed-width frames, which are materialized once. Each epoch shuffles the
frames into bounded-size partitions, trains a copy of the network on each partition, and averages
the weights in Spark. The held-out findings' logits are then binned in a histogram for calibration.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, posexplode, xxhash64

from musterkit.llm import secret_network
from musterkit.llm.secret_candidates import Candidate
from musterkit.llm.secret_examples import generate_synthetic_findings
from musterkit.llm.secret_network import (
    CALIBRATION_INTERVAL,
    FRAME_CHARS,
    SCORING_BATCH_SIZE,
    VALUE_CHARS,
    LogitHistogram,
    SecretClassifier,
    Weights,
)
from musterkit.llm.texts import arrays_to_lists
from musterkit.storage import Scratch

FRAMES_PER_TASK = 2**15

# Bin width of the logit histogram.
LOGIT_BIN_WIDTH = 1 / 64

FRAMES_SCHEMA = "finding long, place long, kind string, is_secret boolean, held_back boolean, frame binary"


@dataclass(frozen=True)
class ScanSettings:
    """Training settings for the secret classifier.

    All input findings are used; each task processes them in chunks of ``max_findings``. Another
    ``n_drawn`` synthetic findings are generated from well-known formats. Unless it is zero, that
    count is raised to at least one per input frame, so those formats are not underrepresented in a
    large corpus. Thresholds are chosen to achieve at least ``recall`` on the held-out secrets.
    """

    max_findings: int = 2_000
    n_drawn: int = 10_000
    recall: float = 0.99
    epochs: int = 4
    seed: int = 42


def fit_on_table(findings: DataFrame, settings: ScanSettings) -> SecretClassifier:
    """Fit a classifier on ``(kind, before, value, after, is_secret)`` rows.

    Every row is used for either training or calibration.
    """
    with Scratch(findings.sparkSession) as scratch:
        staged_findings = scratch.table(findings)
        (n_frames,) = staged_findings.select(
            F.sum(F.ceil(length("value") / VALUE_CHARS))
        ).first()
        if not n_frames:
            return _fit_on_synthetic(settings)

        frames = scratch.table(
            _build_training_frames(staged_findings, n_frames, settings)
        )
        split_counts = frames.groupBy("held_back", "is_secret").count().collect()
        if len(split_counts) < 4:
            raise ValueError(secret_network.TOO_FEW_FINDINGS_MESSAGE)
        n_partitions = ceil(
            sum(row["count"] for row in split_counts if not row.held_back)
            / FRAMES_PER_TASK
        )
        train_frames = frames.filter(~col("held_back"))
        weights = secret_network.init_weights(np.random.default_rng(settings.seed))
        for epoch in range(settings.epochs):
            weights = _train_epoch(train_frames, n_partitions, weights, settings, epoch)
        histogram = _count_logits(frames.filter("held_back"), weights)
    return secret_network.calibrate(
        weights, histogram, settings.recall, LOGIT_BIN_WIDTH / 2
    )


def _fit_on_synthetic(settings: ScanSettings) -> SecretClassifier:
    synthetic = generate_synthetic_findings(settings.n_drawn, [], settings.seed)
    return secret_network.fit_classifier(
        synthetic, settings.recall, settings.epochs, settings.seed
    )


def _build_training_frames(
    findings: DataFrame, n_frames: int, settings: ScanSettings
) -> DataFrame:
    """Build frames from the input findings and from synthetic findings that reuse their context."""
    n_synthetic = max(settings.n_drawn, n_frames) if settings.n_drawn else 0
    n_partitions = ceil((n_frames + n_synthetic) / FRAMES_PER_TASK)

    def augment_with_synthetic(
        batches: Iterable[pa.RecordBatch], partition_id: int
    ) -> Iterator[tuple]:
        rng = np.random.default_rng([settings.seed, partition_id])
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for chunk in batched(rows, settings.max_findings):
            examples = [
                (Candidate(kind, 0, 0, *texts), label) for kind, *texts, label in chunk
            ]
            yield from examples
            contexts = [candidate.after.lstrip("\"' ") for candidate, _ in examples]
            n_chunk_frames = sum(
                ceil(len(candidate.value) / VALUE_CHARS) for candidate, _ in examples
            )
            for remaining in range(
                ceil(n_chunk_frames * n_synthetic / n_frames), 0, -settings.max_findings
            ):
                seed = int(rng.integers(2**63))
                yield from generate_synthetic_findings(
                    min(remaining, settings.max_findings), contexts, seed
                )

    def encode_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        label_counts = Counter()
        for chunk in batched(
            augment_with_synthetic(batches, partition_id), settings.max_findings
        ):
            chunk_offset = label_counts.total()
            is_held_out = []
            candidates, labels = zip(*chunk, strict=True)
            for label in labels:
                is_held_out.append(label_counts[label] % CALIBRATION_INTERVAL == 0)
                label_counts[label] += 1
            frames, finding_idx = secret_network.to_frames(candidates)
            yield pa.record_batch(
                {
                    "finding": (chunk_offset + finding_idx) * n_partitions
                    + partition_id,
                    "place": np.arange(len(finding_idx))
                    - np.searchsorted(finding_idx, finding_idx),
                    "kind": pa.array([c.kind for c in candidates], pa.string()).take(
                        finding_idx
                    ),
                    "is_secret": np.array(labels)[finding_idx],
                    "held_back": np.array(is_held_out)[finding_idx],
                    "frame": pa.array(
                        [frame.tobytes() for frame in frames], pa.binary()
                    ),
                }
            )

    return _shuffle_deterministically(findings, n_partitions, settings.seed).mapInArrow(
        encode_frames, FRAMES_SCHEMA
    )


def _shuffle_deterministically(
    df: DataFrame, n_partitions: int, *seeds: int
) -> DataFrame:
    """Repartition and sort distinct rows by a hash of only their values and the seeds."""
    shuffle_key = xxhash64(*map(lit, seeds), *df.columns)
    return df.repartition(n_partitions, shuffle_key).sortWithinPartitions(shuffle_key)


def _train_epoch(
    frames: DataFrame,
    n_partitions: int,
    initial_weights: Weights,
    settings: ScanSettings,
    epoch: int,
) -> Weights:
    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if chunks := [
            (_codes(batch), np.array(batch["is_secret"])) for batch in batches
        ]:
            codes, labels = map(np.concatenate, zip(*chunks, strict=True))
            trained = secret_network.train(
                initial_weights, codes, labels, epoch, settings.epochs
            )
            yield pa.record_batch(
                {"n_frames": [len(codes)], "values": arrays_to_lists([trained.flat()])}
            )

    examples = frames.select("finding", "place", "is_secret", "frame")
    averaged_weights = (
        _shuffle_deterministically(examples, n_partitions, settings.seed, epoch)
        .mapInArrow(train_partition, "n_frames long, values array<float>")
        .select("n_frames", posexplode("values").alias("place", "value"))
        .groupBy("place")
        .agg((F.sum(col("value") * col("n_frames")) / F.sum("n_frames")).alias("value"))
    )
    return initial_weights.with_flat(
        averaged_weights.toArrow().sort_by("place")["value"].to_numpy()
    )


def _count_logits(frames: DataFrame, weights: Weights) -> LogitHistogram:
    """Count findings by kind, label and maximum frame logit, rounded to the nearest bin."""

    def score_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SCORING_BATCH_SIZE):
                chunk = batch.slice(start, SCORING_BATCH_SIZE)
                logits = pa.array(
                    secret_network.forward(weights, _codes(chunk))[-1], pa.float64()
                )
                yield chunk.select(["finding", "kind", "is_secret"]).append_column(
                    "logit", logits
                )

    binned_logit = (F.round(F.max("logit") / LOGIT_BIN_WIDTH) * LOGIT_BIN_WIDTH).alias(
        "logit"
    )
    bins = (
        frames.select("finding", "kind", "is_secret", "frame")
        .mapInArrow(
            score_frames, "finding long, kind string, is_secret boolean, logit double"
        )
        .groupBy("finding", "kind", "is_secret")
        .agg(binned_logit)
        .groupBy("kind", "is_secret", "logit")
        .count()
        .toArrow()
    )
    sorted_bins = bins.sort_by([(name, "ascending") for name in bins.column_names])
    return LogitHistogram(*(column.to_numpy() for column in sorted_bins.columns))


def _codes(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["frame"].to_pylist()), np.uint8).reshape(
        -1, FRAME_CHARS
    )
