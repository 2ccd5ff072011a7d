"""Tests that fitted models match a naive reference implementation of gradient boosting."""

import numpy as np
import pandas as pd
import pytest

from fieldops.ml.models import fit_scaling
from fieldops.ml.preparation import OneHotEncoding, build_preparation
from fieldops.ml.training import fit_regressor, full_waves, score

FEATURES = ["noise", "signal", "hint"]


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(1)
    pdf = (
        pd.DataFrame(rng.integers(0, 12, (600, 3)), columns=FEATURES)
        .rename_axis("id")
        .reset_index()
    )
    return pdf.assign(
        fold=pdf.id % 3, y=3 * np.sin(pdf.signal) + pdf.hint / 6 + rng.normal(size=600)
    )


def fit_model(train_df, params):
    return fit_regressor(train_df, fit_scaling(train_df, FEATURES), "y", params)


def reference_tree_predictions(features, residuals, depth, min_leaf_rows):
    """Fit a regression tree by exhaustive split search and return each row's leaf mean."""
    splits = [
        column <= threshold for column in features.T for threshold in np.unique(column)
    ]
    splits = [
        left
        for left in splits
        if depth and min(left.sum(), (~left).sum()) >= min_leaf_rows
    ]
    predictions = np.full(len(features), residuals.mean())
    if splits:
        left = min(
            splits,
            key=lambda left: sum(
                residuals[mask].var() * mask.sum() for mask in (left, ~left)
            ),
        )
        for mask in (left, ~left):
            predictions[mask] = reference_tree_predictions(
                features[mask], residuals[mask], depth - 1, min_leaf_rows
            )
    return predictions


def reference_boosting_predictions(features, labels, params):
    """Return gradient boosting predictions, weighting the first tree by 1 and the rest by the learning rate."""
    predictions = np.zeros(len(labels))
    for weight in [1, *[params.learning_rate] * (params.trees - 1)]:
        predictions += weight * reference_tree_predictions(
            features, labels - predictions, params.max_depth, 20
        )
    return predictions


def test_dropping_slot_preserves_pairs_and_signs_of_remaining_levels(spark):
    df = spark.createDataFrame([(level,) for level in "abcdefgh"], "kind string")
    preprocessor = build_preparation(
        {}, OneHotEncoding.fit_pairs(df, {"kind": ["c", "h"]})
    )
    vectors = {
        row.kind: row.features.toArray().tolist()
        for row in preprocessor.transform(df).collect()
    }
    assert vectors == dict.fromkeys("adefg", [0, 0]) | {
        "b": [-1, 0],
        "c": [1, 0],
        "h": [0, -1],
    }


@pytest.mark.parametrize("width", [9, 16, 400])
@pytest.mark.parametrize("points", [2_000_000, 9_000_000, 70_000_000])
def test_large_fit_task_count_is_multiple_of_core_count(points, width):
    num_tasks = full_waves(points, width)
    assert [num_tasks % cores for cores in (4, 6, 8, 12)] == [0, 0, 0, 0]
    assert points * width / num_tasks <= 30_000_000
