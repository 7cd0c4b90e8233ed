"""Tests for secret detection and redaction. All credentials here are fake."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit, right

from musterkit.llm import secret_network
from musterkit.llm.secret_candidates import RULES, Candidate, find_candidates
from musterkit.llm.secret_examples import generate_synthetic_findings, fill_template
from musterkit.llm.secret_scan import (
    ScanSettings,
    find_secrets,
    fit_secret_classifier,
    label_by_rules,
    redact_secrets,
)
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import make_docs_df

HEX = "0123456789abcdef01234567"
FINDINGS_SCHEMA = (
    "kind string, before string, value string, after string, is_secret boolean"
)


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_secret_classifier(label_by_rules(make_docs_df(spark, [])))


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        (f'😀 Token = "{HEX}"', [("assign", 11, 35), ("hex", 11, 35)]),
        ("'API_KEY':'abcdef' apikey=abcde", [("assign", 11, 17)]),
        ("token: token: abcdefgh", []),
        ("ſecret=abcdefgh token\t=abcdefgh", []),
        (f"xAKIA{'A' * 16} AKIA{'A' * 15}", [("access", 1, 21)]),
        (f"{HEX[1:]} g{HEX}{HEX}", [("hex", 25, 73)]),
    ],
)
def test_rules_match_expected_spans(text, wanted):
    assert [
        candidate[:3] for candidate in find_candidates(text) if candidate.kind in RULES
    ] == wanted


def test_classifier_is_accurate_and_calibrated_on_held_out_findings(classifier):
    candidates, labels = zip(*generate_synthetic_findings(3_000, [], seed=1))
    probabilities = classifier.probabilities(candidates)
    is_secret = np.array(labels)
    flagged = probabilities >= [
        classifier.thresholds[candidate.kind] for candidate in candidates
    ]
    assert flagged[is_secret].mean() >= 0.98 and flagged[~is_secret].mean() <= 0.02
    assert probabilities.mean() == pytest.approx(is_secret.mean(), abs=0.01)
    assert ((probabilities - is_secret) ** 2).mean() < 0.01


def test_redacts_classifier_detected_secrets_and_ignores_lookalikes(spark, classifier):
    rng = Random(2)
    secrets = [
        fill_template(template, rng)
        for template in ("npm_{mixed:36}", "{base64:400}", "{any:14}")
    ]
    text = (
        "Use {} or {} to log in. pwd = '{}' on 192.168.100.200, ticket "
        "123e4567-e89b-42d3-a456-426614174000, see getUserAccountName in /data/report2024/index.py"
    )
    (row,) = redact_secrets(
        make_docs_df(spark, [text.format(*secrets)]), classifier
    ).collect()
    assert row.text == text.format(*["[SECRET]"] * 3)


def test_handles_edge_case_rows_and_secret_at_end_of_long_text(spark, classifier):
    long_text = "é " * 1_000_000 + f"secret={HEX}"
    rows = [(None, None), (1, ""), (1, ""), (2, long_text)]
    docs_df = make_docs_df(spark, rows).withColumn("secrets", lit(0))
    secrets_df = find_secrets(docs_df, classifier).select(
        "doc_id", "secrets.kind", "secrets.start"
    )
    expected_long_row = 2, ["assign", "hex"], [2_000_007] * 2
    assert_rows(
        secrets_df, [(None, [], []), (1, [], []), (1, [], []), expected_long_row]
    )
    redacted_df = redact_secrets(docs_df, classifier).select(
        right("text", lit(15)), "secrets"
    )
    assert_rows(redacted_df, [(None, 0), ("", 0), ("", 0), ("secret=[SECRET]", 0)])
    assert find_secrets(docs_df.limit(0), classifier).collect() == []


def test_label_by_rules_skips_ambiguous_candidates(spark):
    docs_df = make_docs_df(
        spark, [f"{HEX} from 100.100.100.100 with Zx81kQ0pLm3Vb7", None]
    )
    labels_df = label_by_rules(docs_df).select("value", "is_secret")
    assert_rows(labels_df, [(HEX, True), ("100.100.100.100", False)])


def test_classifier_learns_context_from_labelled_findings(spark):
    rng = Random(3)
    rows = [
        (
            "token",
            left_context,
            fill_template("{mixed:20}", rng),
            None,
            left_context == "live ",
        )
        for left_context in ["live ", "demo "] * 1_000
    ]
    invalid_rows = [(None, None, None, None, True), (*rows[0][:4], None)]
    findings_df = make_df(spark, FINDINGS_SCHEMA, rows + invalid_rows)
    model = fit_secret_classifier(
        findings_df, ScanSettings(max_findings=1_000, n_drawn=0)
    )
    live, demo = (
        find_candidates(f"{word} Zx81kQ0pLm3Vb7Tt5Ra2")[0] for word in ("live", "demo")
    )
    assert model.probabilities([live, demo]).round().tolist() == [1, 0]


def test_threshold_is_lowered_to_meet_target_recall():
    """When the labels are pure noise, only a low threshold recalls the rare positives."""
    noisy_examples = [
        (candidate, i % 5 == 0)
        for i, (candidate, _) in enumerate(
            generate_synthetic_findings(2_000, [], seed=4)
        )
    ]
    model = secret_network.fit_classifier(
        noisy_examples[:1_000], recall=0.95, epochs=1, seed=0
    )
    secrets = [candidate for candidate, label in noisy_examples[1_000:] if label]
    flagged = model.probabilities(secrets) >= [
        model.thresholds[candidate.kind] for candidate in secrets
    ]
    assert max(model.thresholds.values()) < 0.3 and flagged.mean() >= 0.85


def test_cross_entropy_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = secret_network.init_weights(rng)
    labels = np.array([1, 0, 1])
    frames = rng.integers(128, size=(3, secret_network.FRAME_CHARS))

    def loss():
        logits = secret_network.forward(weights, frames)[-1]
        return np.logaddexp(0, (1 - 2 * labels) * logits).mean()

    initial_loss = loss()
    for param, gradient in zip(
        weights, secret_network.compute_gradients(weights, frames, labels)
    ):
        step = 1e-7 * rng.normal(size=param.shape)
        param += step
        assert loss() - initial_loss == pytest.approx((gradient * step).sum(), rel=1e-3)
        param -= step


def make_labelled_findings(rng, count, kind, left_context, is_secret):
    return [
        (kind, left_context, fill_template("{mixed:20}", rng), "", is_secret)
        for _ in range(count)
    ]


def test_rare_kind_gets_separate_threshold_in_imbalanced_data(spark):
    """The rare secrets resemble more numerous negatives, so recall needs a per-kind threshold."""
    rng = Random(5)
    rare_rows = make_labelled_findings(rng, 500, "login", "demo ", True)
    rows = rare_rows + make_labelled_findings(rng, 5_000, "token", "demo ", False)
    rows += make_labelled_findings(rng, 80_000, "token", "live ", True)
    model = fit_secret_classifier(
        make_df(spark, FINDINGS_SCHEMA, rows), ScanSettings(n_drawn=0)
    )
    probabilities = model.probabilities(
        [Candidate(row[0], 0, 0, *row[1:4]) for row in rare_rows]
    )
    assert model.thresholds["login"] < model.thresholds["token"] == 0.5
    assert (probabilities >= model.thresholds["login"]).mean() >= 0.95


def test_classifier_learns_from_prefix_of_long_values(spark):
    rng = Random(6)
    rows = [
        ("token", "", prefix + fill_template("{mixed:60}", rng), "", prefix == "live_")
        for prefix in ["live_", "demo_"] * 2_100
    ]
    model = fit_secret_classifier(
        make_df(spark, FINDINGS_SCHEMA, rows[200:]), ScanSettings(n_drawn=0)
    )
    probabilities = model.probabilities(
        [Candidate(row[0], 0, 0, *row[1:4]) for row in rows[:200]]
    )
    assert ((probabilities > 0.5) == [row[4] for row in rows[:200]]).mean() >= 0.95


def test_skewed_findings_do_not_degrade_accuracy_on_synthetic_formats(spark):
    rng = Random(7)
    template = '{name} token = "{hex:40}" and {digits:16} {name}'
    docs_df = make_docs_df(spark, [fill_template(template, rng) for _ in range(10_000)])
    model = fit_secret_classifier(label_by_rules(docs_df))
    candidates, labels = zip(*generate_synthetic_findings(3_000, [], seed=1))
    flagged = model.probabilities(candidates) >= [
        model.thresholds[c.kind] for c in candidates
    ]
    assert (
        flagged[np.array(labels)].mean() >= 0.98
        and flagged[~np.array(labels)].mean() <= 0.02
    )
