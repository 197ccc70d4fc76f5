"""Tests for random indexing, network training and calibration, and accuracy on held-out labels."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from servewatch.llm.network import fit_network, fit_temperature
from servewatch.llm.reports import quality_scores


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(8000, 2))
    labels = (points[:, 0] * points[:, 1] > 0) ^ (rng.random(8000) < 0.1)
    probabilities = fit_network(points[:6000], labels[:6000].astype(int)).probabilities(
        points[6000:]
    )
    accuracy = np.mean((probabilities > 0.5) == labels[6000:])
    assert accuracy > 0.85
    assert np.maximum(probabilities, 1 - probabilities).mean() == pytest.approx(
        accuracy, abs=0.12
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)
