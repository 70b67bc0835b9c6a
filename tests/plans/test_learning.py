import random
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
)

from swipewatch.models import payment_scores, window_risk
from swipewatch.models.segments import Segments, card_features
from swipewatch.plans import history, learning
from swipewatch.sources.outputs import SnapshotTable
from tests.support import made_up, model
from tests.support.data import Tables, assert_same_rows, collect_rows


def saved_model_path(spark, output):
    return SnapshotTable(spark, f"{output}/model").current_path()


def newton_fit(features, labels):
    weights = np.zeros(5)
    penalty = np.diag([0, 0.01, 0.01, 0.01, 0.01])
    for _ in range(50):
        risk = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (risk - labels) / len(labels) + penalty @ weights
        weights -= np.linalg.solve(
            features.T * risk * (1 - risk) @ features / len(labels) + penalty, gradient
        )
    return weights


def auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


@pytest.fixture(params=["sample", "skewed"])
def filled(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "plan",
    [
        learning.window_risk_model,
        learning.payment_fraud_scores,
        learning.card_segments,
        learning.card_behaviour_anomalies,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, plan):
    assert collect_rows(plan(spark, empty.path)) == []


def test_window_risk_model_matches_newton_fit_and_can_be_reloaded(
    spark, filled, tmp_path
):
    windows = model.windows(
        model.label_payments(filled.card_payments, filled.payment_verdicts)
    )
    labels = [
        max((p.label for p in rows if p.label is not None), default=None)
        for rows in windows.values()
    ]
    features = np.log(
        [[np.e, *model.metrics(rows).values()] for rows in windows.values()]
        + np.eye(5)[2]
    )
    is_labelled = np.array([label is not None for label in labels])
    weights = newton_fit(
        features[is_labelled], np.array(labels)[is_labelled].astype(float)
    )
    expected = dict(zip(windows, 1 / (1 + np.exp(-features @ weights)), strict=True))

    rows = collect_rows(learning.window_risk_model(spark, filled.path, str(tmp_path)))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, label) for key, label in zip(windows, labels, strict=True)],
    )
    assert {row[:2]: row[3] for row in rows} == pytest.approx(expected, abs=1e-6)
    stats_df = history.read_window_stats(spark, filled.path)
    rescored_df = window_risk.score(
        stats_df, LogisticRegressionModel.load(saved_model_path(spark, tmp_path))
    )
    assert_same_rows(
        rescored_df.select("card_key", "window_start", "risk"),
        [(*row[:2], row[3]) for row in rows],
    )


def test_single_class_labels_yield_null_risk_and_neutral_scores(spark, tmp_path):
    verdicts = [
        {
            "verdict_id": n,
            "event_id": f"e{n}",
            "decided_at": made_up.START,
            "is_fraud": True,
        }
        for n in range(3)
    ]
    tables = Tables.write(
        tmp_path,
        card_payments=map(made_up.payment, range(4)),
        payment_verdicts=verdicts,
    )
    assert [
        row[2:] for row in collect_rows(learning.window_risk_model(spark, tables.path))
    ] == [(True, None)]
    splits = "train", "train", "test", "unlabelled"
    expected = [
        (f"e{i}", split, payment_scores.NEUTRAL_SCORE) for i, split in enumerate(splits)
    ]
    assert_same_rows(learning.payment_fraud_scores(spark, tables.path), expected)


def test_train_test_split_is_chronological(spark, skewed):
    payments = model.label_payments(skewed.card_payments, skewed.payment_verdicts)
    labelled_ids = [
        payment.event_id for payment in payments if payment.label is not None
    ]
    splits = dict.fromkeys(labelled_ids, "test") | dict.fromkeys(
        labelled_ids[: len(labelled_ids) * 7 // 10], "train"
    )
    rows = collect_rows(learning.payment_fraud_scores(spark, skewed.path))
    assert_same_rows(
        [row[:2] for row in rows],
        [(p.event_id, splits.get(p.event_id, "unlabelled")) for p in payments],
    )
    assert all(0 <= score <= 1 for _, _, score in rows)


def test_payment_scores_outperform_channel_status_baseline_on_holdout(
    spark, sample, tmp_path
):
    labelled = [
        p
        for p in model.label_payments(sample.card_payments, sample.payment_verdicts)
        if p.label is not None
    ]
    train = labelled[: len(labelled) * 7 // 10]
    test = labelled[len(labelled) * 7 // 10 :]
    train_groups = model.group_by(
        train, lambda payment: (payment.channel, payment.status)
    )
    baseline = [
        fmean(other.label for other in train_groups.get((p.channel, p.status), train))
        for p in test
    ]
    scores = {
        row[0]: row[2]
        for row in collect_rows(
            learning.payment_fraud_scores(spark, sample.path, str(tmp_path))
        )
    }
    labels = [payment.label for payment in test]
    assert (
        auc([scores[payment.event_id] for payment in test], labels)
        > auc(baseline, labels) + 0.1
    )
    forest = RandomForestClassificationModel.load(saved_model_path(spark, tmp_path))
    assert forest.numFeatures == len(payment_scores.FEATURES)


def test_payment_features_do_not_leak_future_data(spark, skewed):
    payments_df = history.read_history(spark, skewed.path)
    is_early = payments_df.arrival_time < model.arrival_midpoint(skewed.card_payments)
    expected_df = payment_scores.with_features(payments_df).where(is_early)
    assert_same_rows(
        payment_scores.with_features(payments_df.where(is_early)),
        collect_rows(expected_df),
    )


def test_segments_converge_and_outperform_quantile_bins(spark, filled, tmp_path):
    cards = sorted(
        model.group_by(
            model.dedup(filled.card_payments, None), lambda payment: payment.card_key
        ).items()
    )
    features = [
        [[np.log1p(p.amount), p.channel == "WEB", p.channel == "ATM"] for p in group]
        for _, group in cards
    ]
    points = np.array([[np.log(len(group)), *np.mean(group, 0)] for group in features])
    points = (points - points.mean(0)) / points.std(0)
    rows = sorted(
        collect_rows(learning.card_segments(spark, filled.path, str(tmp_path)))
    )
    assert [row[:2] for row in rows] == [
        (card, len(payments)) for card, payments in cards
    ]

    def compute_inertia(clusters):
        return sum(
            ((points[cluster] - points[cluster].mean(0)) ** 2).sum()
            for cluster in clusters
        )

    segments = np.array([row[2] for row in rows])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array([points[segments == segment].mean(0) for segment in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == segments
    ).mean() >= 0.98
    baseline = min(
        compute_inertia(np.array_split(np.argsort(feature, kind="stable"), 4))
        for feature in points.T
    )
    assert compute_inertia(segments == segment for segment in range(4)) <= baseline
    reloaded = Segments.load(spark, saved_model_path(spark, tmp_path))
    assert_same_rows(
        reloaded.assign(card_features(history.read_history(spark, filled.path))), rows
    )


@pytest.mark.parametrize("amounts", [[7] * 5, [7, 7, 900], [7] * 200 + [8, 9, 10**9]])
def test_each_distinct_behaviour_gets_a_segment(spark, tmp_path, amounts):
    payments = [
        made_up.payment(i, card_key=f"c{i}", amount=amount)
        for i, amount in enumerate(amounts)
    ]
    rows = collect_rows(
        learning.card_segments(
            spark, Tables.write(tmp_path, card_payments=payments).path
        )
    )
    assert {segment for _, _, segment in rows} == set(range(len(set(amounts))))


def test_detects_injected_anomalies(spark, tmp_path, tiny_segments):
    # Synthetic baseline: each card pays close to its typical amount at the same hour every day.
    rng, payments = random.Random(3), []

    def add_payment(card, day, hour=0, **overrides):
        timestamp = made_up.at(day * 86_400 + hour * 3600)
        defaults = {
            "card_key": f"c{card}",
            "amount": int(rng.lognormvariate(7 + card / 3, 0.3)),
        }
        payments.append(
            made_up.payment(len(payments), timestamp, timestamp, **defaults | overrides)
        )

    for card in range(20):
        for day in range(40):
            add_payment(card, day)
    add_payment(0, 50, amount=400_000)
    add_payment(1, 50, hour=12, country="US", channel="WEB")
    for _ in range(5):
        add_payment(2, 50, amount=400)
    add_payment(3, 50, amount=6_000_000)
    add_payment(19, 50, amount=400_000)
    add_payment(20, 50, amount=4_000_000)

    anomalies_df = learning.card_behaviour_anomalies(
        spark, Tables.write(tmp_path, card_payments=payments).path
    )
    injected = [("c0", 0, "amount"), ("c1", 12, "time_of_day"), ("c2", 0, "pace")]
    expected = [
        (card, made_up.at(50 * 86_400 + hour * 3600), reason)
        for card, hour, reason in injected
    ]
    assert_same_rows(
        anomalies_df.select("card_key", "window_start", "main_reason"), expected
    )


def test_anomalies_are_rare_and_trigger_no_rules(spark, sample):
    windows = model.windows(model.dedup(sample.card_payments, None))
    rows = collect_rows(learning.card_behaviour_anomalies(spark, sample.path))
    assert 0 < len(rows) < 0.05 * len(windows)
    for card, start, *metrics in rows:
        assert not model.rules_met(windows[card, start])
        assert tuple(metrics[:3]) == model.stats(windows[card, start])[:3]


def test_raises_when_centroids_do_not_converge(spark, sample, monkeypatch):
    monkeypatch.setattr("swipewatch.models.segments.MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="still move"):
        learning.card_segments(spark, sample.path)
