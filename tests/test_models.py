"""Model invariants on the smallest data set: learners beat a naive baseline
and saved chains reload to identical predictions."""

import pytest
from pyspark.sql import functions as F

from helpers import sf_dir
from ridecast.ml import presets, stages
from ridecast.plans import model_jobs


@pytest.fixture(scope="module")
def data():
    return sf_dir("sf0.001")


def _train_mean_mae(spark, data):
    table, _, _ = model_jobs.prepared_features(spark, data, "study")
    mean = table.filter(F.col("split") == "train").agg(F.avg("cnt")).first()[0]
    return table.filter(F.col("split") == "validation").agg(
        F.avg(F.abs(F.col("cnt") - F.lit(mean)))).first()[0]


def test_study_features_shape(spark, data):
    df = model_jobs.study_features(spark, data)
    feats = [c for c in df.columns if c not in model_jobs.KEY_COLUMNS]
    assert len(feats) == 21
    assert df.count() == model_jobs.split_table(spark, data).count()


def test_serving_features_shape(spark, data):
    df = model_jobs.serving_features(spark, data)
    feats = [c for c in df.columns if c not in model_jobs.KEY_COLUMNS]
    assert len(feats) == 19
    assert {"daylight_period_morning", "daylight_period_evening",
            "daylight_period_night"} <= set(feats)


def test_leaf_limited_boosting_beats_train_mean(spark, data):
    rows = {r.split: r for r in model_jobs.leaf_limited_boosting(spark, data).collect()}
    assert set(rows) == {"train", "validation", "test"}
    assert all(r.mae >= 0 for r in rows.values())
    assert rows["validation"].mae < _train_mean_mae(spark, data)


def test_saved_chain_reloads_to_same_predictions(spark, data):
    out = model_jobs.model_save_reload(spark, data).collect()
    test_rows = model_jobs.split_table(spark, data).filter(F.col("split") == "test").count()
    assert len(out) == test_rows
    assert all(r.predicted == r.predicted_reloaded for r in out)


def test_one_row_scores_like_a_batch(spark, data):
    _, names, feature_model = model_jobs.prepared_features(spark, data, "study")
    chain = model_jobs.fitted_chain(spark, data, "study", model_jobs.LEAF_LIMITED_SPEC, True)
    test = model_jobs.split_table(spark, data).filter(F.col("split") == "test")
    batch = chain.transform(feature_model.transform(test)).select("instant", "prediction")
    one_id = batch.first()["instant"]
    alone = chain.transform(feature_model.transform(test.filter(F.col("instant") == one_id)))
    assert alone.first()["prediction"] == batch.filter(F.col("instant") == one_id).first()["prediction"]


def test_time_ordered_search_returns_its_best(spark, data):
    space = dict(model_jobs.SEARCH_SPACE, max_iter=("int", 2, 4))
    res = model_jobs._search(spark, data, 2, 3, 7, space)
    row = res["frame"].first()
    assert row.settings_tried == 2 and row.cv_log_mae >= 0


def test_unseen_category_fails_scoring(spark):
    train = spark.createDataFrame([("morning",), ("night",)], "daylight_period string")
    model = stages.OneHotDropFirst(inputCol="daylight_period").fit(train)
    with pytest.raises(Exception):
        model.transform(spark.createDataFrame([("dusk",)], "daylight_period string")).collect()
    assert presets.TRAIN_ROWS == "split = 'train'"
