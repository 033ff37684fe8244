"""The logistic check: split counts and the fitted coefficients, re-solved
with Newton's method in numpy from the same standardised training rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from drivewise.plans import classification


def test_split_counts_follow_the_rule(spark, sf01):
    split = classification.stratified_split(spark, sf01).collect()
    n = len(split)
    n_l = {lab: sum(1 for r in split if r.label == lab) for lab in (0, 1)}
    n_test = math.ceil(0.3 * n)
    exact = {lab: n_test * n_l[lab] / n for lab in (0, 1)}
    want = {lab: math.floor(exact[lab]) for lab in (0, 1)}
    if sum(want.values()) < n_test:
        frac = {lab: exact[lab] - want[lab] for lab in (0, 1)}
        want[0 if frac[0] >= frac[1] else 1] += 1
    got = {lab: sum(1 for r in split if r.label == lab and r.is_test) for lab in (0, 1)}
    assert got == want
    assert len({r.serial_number for r in split}) == n
    again = {(r.serial_number, r.is_test) for r in classification.stratified_split(spark, sf01).collect()}
    assert again == {(r.serial_number, r.is_test) for r in split}


def test_coefficients_solve_the_weighted_objective(spark, sf01):
    split = {r.serial_number: r.label for r in classification.stratified_split(spark, sf01).collect()}
    weights = {r.label: r.weight for r in classification.class_weights(spark, sf01).collect()}
    long = [r for r in classification.scaled_features(spark, sf01).collect() if not r.is_test]
    features = sorted({r.feature for r in long})
    serials = sorted({r.serial_number for r in long})
    pos = {s: i for i, s in enumerate(serials)}
    x = np.zeros((len(serials), len(features)))
    for r in long:
        x[pos[r.serial_number], features.index(r.feature)] = r.scaled
    y = np.array([split[s] for s in serials], dtype=float)
    c = np.array([weights[int(v)] for v in y])
    xb = np.hstack([x, np.ones((len(y), 1))])
    beta = np.zeros(xb.shape[1])
    penalty = np.eye(xb.shape[1])
    penalty[-1, -1] = 0.0
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-(xb @ beta)))
        grad = penalty @ beta + xb.T @ (c * (p - y))
        hess = penalty + (xb * (c * p * (1 - p))[:, None]).T @ xb
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    got = {r.feature: r.coefficient for r in classification.logistic_coefficients(spark, sf01).collect()}
    for i, f in enumerate(features):
        assert got[f] == pytest.approx(beta[i], rel=1e-3, abs=1e-6)
    assert got["(intercept)"] == pytest.approx(beta[-1], rel=1e-3, abs=1e-6)


def test_scores_auc_and_report_follow_from_the_scores(spark, sf01):
    scores = classification.logistic_scores(spark, sf01).collect()
    assert scores and all(0.0 < r.probability < 1.0 for r in scores)
    assert all(r.prediction == (1 if r.probability > 0.5 else 0) for r in scores)
    pos = np.array([r.probability for r in scores if r.label == 1])
    neg = np.array([r.probability for r in scores if r.label == 0])
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    auc = classification.logistic_roc_auc(spark, sf01).first()
    assert auc.roc_auc == pytest.approx(wins / (len(pos) * len(neg)), rel=1e-12)
    assert auc.n_test == len(scores)

    y = np.array([r.label for r in scores])
    p = np.array([r.prediction for r in scores])
    report = {r.row_name: r for r in classification.classification_report(spark, sf01).collect()}
    per = {}
    for c in (0, 1):
        tp = int(((p == c) & (y == c)).sum())
        prec = tp / (p == c).sum() if (p == c).sum() else 0.0
        rec = tp / (y == c).sum() if (y == c).sum() else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        per[c] = (prec, rec, f1, int((y == c).sum()))
        r = report[str(c)]
        assert (r.precision, r.recall, r.f1) == pytest.approx(per[c][:3])
        assert r.support == per[c][3]
    assert report["accuracy"].f1 == pytest.approx(float((p == y).mean()))
    assert report["accuracy"].precision is None and report["accuracy"].support == len(y)
    macro = report["macro avg"]
    assert macro.f1 == pytest.approx((per[0][2] + per[1][2]) / 2)
    weighted = report["weighted avg"]
    assert weighted.recall == pytest.approx((per[0][1] * per[0][3] + per[1][1] * per[1][3]) / len(y))
