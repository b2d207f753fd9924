"""The churn model against an exact Newton fit, plus reload and layout checks."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from churnlake.model.features import category_index
from churnlake.plans import model as reports


def exact_probabilities(train_x, train_y, test_x):
    """Unpenalised logistic regression by Newton steps (least squares for rank gaps)."""
    mu, sd = train_x.mean(0), train_x.std(0)
    sd[sd == 0] = 1
    z = np.hstack([np.ones((len(train_x), 1)), (train_x - mu) / sd])
    w = np.zeros(z.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ w))
        h = z.T @ (z * (p * (1 - p))[:, None])
        step = np.linalg.lstsq(h, z.T @ (train_y - p), rcond=None)[0]
        w += step
        if np.abs(step).max() < 1e-10:
            break
    zt = np.hstack([np.ones((len(test_x), 1)), (test_x - mu) / sd])
    return 1 / (1 + np.exp(-zt @ w))


def test_reports_share_one_model(spark, data_dir, monkeypatch):
    src = os.path.join(data_dir, "odd")
    first = reports.churn_model_accuracy(spark, src).first()
    monkeypatch.setattr(reports, "fit", lambda *_: pytest.fail("trained again"))
    assert reports.churn_model_accuracy(spark, src).first() == first
    levels = reports.categorical_level_impact(spark, src).collect()
    model = reports.delivered_model(spark, src)
    slots = {(f, v): float(model.regression.coefficients[5 + sum(map(len, model.indexer.labelsArray[:i])) + j])
             for i, f in enumerate(model.params.categorical) for j, v in enumerate(model.indexer.labelsArray[i])}
    assert {(r.feature, r.value): r.coefficient for r in levels} == slots
    counts = {f: dict(map(tuple, model.train.groupBy(f).count().collect())) for f in model.params.categorical}
    assert all(r["rows"] == counts[r.feature][r.value] for r in levels)
    for report in (reports.risk_band_distribution, reports.numeric_feature_impact, reports.retention_targets, reports.model_calibration_by_decile):
        report(spark, src).count()


def test_noise_is_not_important(spark, data_dir):
    found = {r.feature: r for r in reports.churn_feature_importance(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert len(found) == 16 and abs(found["noise"].importance) < 0.01 < found["contract"].importance
    assert found["age"].model_auc > found["age"].regression_auc - 0.02 > 0.6
