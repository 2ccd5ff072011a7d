"""Tests for model datasets, splits and holdout accuracy. A few trees are enough to beat a constant baseline."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from fieldops.channels import COMMERCIAL
from fieldops.ml import clustering, models
from fieldops.ml.preparation import OneHotEncoding, build_preparation, standardize
from fieldops.ml.training import score
from fieldops.plans.etl import resolved_visits, unified_visits
from fieldops.plans.features import DEFAULT_AS_OF, build_feature_table
from tests.samples import make_visit, write_inputs
from tests.support import run_reference_sql, collect_sorted_rows

KEY_COLUMNS = ["channel", "row_id"]


def to_indexed_pandas(df):
    return (
        df.toArrow()
        .to_pandas()
        .set_index(KEY_COLUMNS, verify_integrity=True)
        .sort_index()
    )


def get_reference_result(data_dir, job_name):
    return (
        run_reference_sql(data_dir, job_name)
        .to_pandas()
        .set_index(KEY_COLUMNS)
        .sort_index()
    )


def mse(actual, predicted):
    return float(np.mean((actual - predicted) ** 2))


def assert_beats_mean_baseline(
    result, label_col, prediction_col, train_mask, test_mask
):
    assert np.isfinite(result[prediction_col]).all()
    assert test_mask.sum() == math.ceil((train_mask.sum() + test_mask.sum()) / 5)
    test_mse = mse(result[label_col][test_mask], result[prediction_col][test_mask])
    assert test_mse < mse(
        result[label_col][test_mask], result[label_col][train_mask].mean()
    )
    if "test_rmse" in result:
        assert np.allclose(result.test_rmse, math.sqrt(test_mse))
        assert np.allclose(
            result.test_r2, 1 - test_mse / result[label_col][test_mask].var(ddof=0)
        )
    return test_mse


@pytest.fixture(scope="module")
def features(medium_dir):
    return get_reference_result(medium_dir, "build_features")


@pytest.fixture(scope="module")
def small_features(spark, small_dir):
    return build_feature_table(unified_visits(spark, small_dir), DEFAULT_AS_OF)


def test_one_hot_drops_first_level_and_ignores_unseen_values(spark):
    train_df = spark.createDataFrame(
        [("", "x"), ("b", "x"), ("c", None)], "city string, crew string"
    )
    preprocessor = build_preparation(
        {}, OneHotEncoding.fit(train_df, ["crew", "city"]), coded=["city"]
    )
    test_df = spark.createDataFrame(
        [(city, "y") for city in ("", "c", "z", None)], "city string, crew string"
    )
    vectors = {
        row.city: list(row.features)
        for row in preprocessor.transform(test_df).collect()
    }
    assert preprocessor.slots == ["city_code", "city", "city"]
    assert vectors == {"": [0, 0, 0], "c": [2, 0, 1], "z": [-1, 0, 0], None: [-1, 0, 0]}


def test_scaling_handles_nulls_constants_and_all_null_columns(spark):
    rows = [(-1, 0.1, None), (-3, 0.1, None), *[(None, 0.1, None)] * 6]
    train_df = spark.createDataFrame(rows, "a int, b double, c int")
    test_df = spark.createDataFrame([(None, 0.1, 1), (0, 2.1, None)], train_df.schema)
    assert collect_sorted_rows(standardize(test_df, train_df, "abc").drop(*"abc")) == [
        (0.0, 0.0, None),
        (4.0, 2.0, None),
    ]


def check_clusters(result, raw_features):
    """Validate scaling and distances, and return each row's distance to its assigned and nearest centroids."""
    points = result.filter(like="z_")
    assert np.allclose(
        points,
        ((raw_features - raw_features.mean()) / raw_features.std(ddof=0)).fillna(0),
    )
    centroids = points.groupby(result.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), result.cluster_id]
    assert np.allclose(result.centre_distance, assigned_distances)
    return assigned_distances, distances.min(axis=1)


def test_city_pattern_mix_computes_cluster_share_and_lift(spark, awkward_dir):
    visits = clustering.cluster_visits(spark, awkward_dir).toPandas()
    mix = (
        clustering.city_pattern_mix(spark, awkward_dir)
        .toPandas()
        .set_index(["city", "cluster_id"])
        .sort_index()
    )
    shares = visits.groupby("city").cluster_id.value_counts(normalize=True).sort_index()
    assert mix.visits.equals(visits.groupby(["city", "cluster_id"]).size())
    assert np.allclose(mix.city_share, shares)
    assert np.allclose(
        mix.lift,
        shares.div(visits.cluster_id.value_counts(normalize=True), level="cluster_id"),
    )


@pytest.mark.parametrize("distinct_points", [0, 1, 3])
def test_cluster_count_is_capped_by_distinct_points(spark, tmp_path, distinct_points):
    end_times = [pd.Timestamp(2024, 3, 1, 10 + i) for i in range(distinct_points)] * 4
    data_dir = write_inputs(
        tmp_path,
        [
            make_visit(COMMERCIAL, key, work_end=end)
            for key, end in enumerate(end_times)
        ],
    )
    result = clustering.cluster_visits(spark, data_dir).toPandas()
    assert sorted(result.cluster_id) == sorted(list(range(distinct_points)) * 4)
    assert np.allclose(result.centre_distance, 0)
