"""Secret detection and redaction: rules for known formats, a convolutional network for the rest."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, inline, left, length, lit, right

from musterkit.functions.columns import to_column
from musterkit.llm.secret_candidates import (
    CONTEXT_CHARS,
    RULES,
    PREFILTER_PATTERN,
    Candidate,
    find_candidates,
)
from musterkit.llm.secret_network import SecretClassifier
from musterkit.llm.secret_training import ScanSettings, fit_on_table
from musterkit.llm.texts import sliced_udf, sanitize_text

REDACTED = "[SECRET]"

# Matches numbers, dates, IP addresses, UUIDs, hostnames and file names.
BENIGN_VALUE_PATTERN = (
    r"^([0-9./-]+|\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|.*\.[a-z]{2,4})$"
)


def label_by_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Label the candidates that rules can classify, for use when no reviewed labels exist.

    Returns ``(kind, before, value, after, is_secret)``. Email address parts are labeled benign.
    """
    schema = (
        "array<struct<kind:string,start:int,end:int,"
        "before:string,value:string,after:string,match_start:int>>"
    )
    candidates = docs.select(
        inline(sliced_udf(_list_candidates, schema)(sanitize_text(text_col)))
    )
    is_email_part = col("before").endswith("@") | col("after").startswith("@")
    is_benign = (col("kind") == "token") & (
        col("value").rlike(BENIGN_VALUE_PATTERN) | is_email_part
    )
    is_secret = col("kind").isin(*RULES)
    return candidates.filter(is_secret | is_benign).select(
        "kind", "before", "value", "after", is_secret.alias("is_secret")
    )


def fit_secret_classifier(
    findings: DataFrame, settings: ScanSettings = ScanSettings()
) -> SecretClassifier:
    """Fit a classifier on all findings in the `label_by_rules` schema, without truncating values.

    Three quarters of the findings train the network; the rest are held out for calibration and
    threshold selection. Findings are deduplicated, and those missing a label or value are dropped.
    If the table is empty, the classifier is trained on synthetic findings only.
    """
    valid_findings = findings.filter(
        col("is_secret").isNotNull() & (length("value") > 0)
    ).select(
        "kind",
        right(sanitize_text("before"), lit(CONTEXT_CHARS)).alias("before"),
        sanitize_text("value").alias("value"),
        left(sanitize_text("after"), lit(CONTEXT_CHARS)).alias("after"),
        col("is_secret").cast("boolean"),
    )
    return fit_on_table(valid_findings.distinct(), settings)


def find_secrets(
    docs: DataFrame,
    classifier: SecretClassifier,
    text_col: str = "text",
    output_col: str = "secrets",
) -> DataFrame:
    """Add or replace ``output_col`` with the secrets in each full text, sorted by start and kind.

    Each secret is ``(kind, start, end, probability, match_start)``, with offsets in code points and
    an exclusive end. ``start`` is the offset of the secret value, and ``match_start`` is the offset
    of the full match, including a prefix such as ``password =``. The network scores every
    candidate. Rule matches are always kept; other candidates are kept if they score at or above the
    threshold for their kind. Null or empty texts yield an empty array. Rows are scanned
    independently, and none are dropped.
    """

    def list_secrets(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span_fields = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        arrow_type = pa.list_(
            pa.struct(
                span_fields | {"probability": pa.float64(), "match_start": pa.int32()}
            )
        )
        for texts in slices:
            yield pa.array(_detect_secrets(texts, classifier), arrow_type)

    schema = "array<struct<kind:string,start:int,end:int,probability:double,match_start:int>>"
    return docs.withColumn(
        output_col, sliced_udf(list_secrets, schema)(sanitize_text(text_col))
    )


def redact_secrets(
    docs: DataFrame,
    classifier: SecretClassifier,
    text_col: str = "text",
    placeholder: str = REDACTED,
) -> DataFrame:
    """Replace each secret detected by `find_secrets` with ``placeholder``, merging overlaps.

    Null texts, texts without secrets and all other columns are left unchanged.
    """

    def redact(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices:
            redacted_texts = [
                _redact_text(text.as_py(), secrets, placeholder) if secrets else None
                for text, secrets in zip(
                    texts, _detect_secrets(texts, classifier), strict=True
                )
            ]
            yield pa.array(redacted_texts, pa.string())

    redacted = sliced_udf(redact, "string")(sanitize_text(text_col))
    return docs.withColumn(text_col, coalesce(redacted, to_column(text_col)))


def _extract_candidates(texts: pa.Array) -> list[list[Candidate]]:
    candidates_by_row = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN)):
        candidates_by_row[row] = find_candidates(texts[row].as_py())
    return candidates_by_row


def _list_candidates(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
    field_types = [
        pa.string(),
        pa.int32(),
        pa.int32(),
        pa.string(),
        pa.string(),
        pa.string(),
        pa.int32(),
    ]
    arrow_type = pa.list_(pa.struct(zip(Candidate._fields, field_types, strict=True)))
    for texts in slices:
        yield pa.array(_extract_candidates(texts), arrow_type)


def _detect_secrets(texts: pa.Array, classifier: SecretClassifier) -> list[list[tuple]]:
    candidates_by_row = _extract_candidates(texts)
    probabilities = iter(
        classifier.probabilities([c for row in candidates_by_row for c in row]).tolist()
    )
    return [
        [
            (
                candidate.kind,
                candidate.start,
                candidate.end,
                probability,
                candidate.match_start,
            )
            for candidate, probability in zip(candidates, probabilities)
            if candidate.kind in RULES
            or probability >= classifier.thresholds[candidate.kind]
        ]
        for candidates in candidates_by_row
    ]


def _redact_text(text: str, secrets: list[tuple], placeholder: str) -> str:
    segments, cursor = [], 0
    for _, start, end, *_ in secrets:
        if start >= cursor:
            segments += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
