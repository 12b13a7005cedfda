"""Every training job on the smallest data set, against predicting each hour of day's train mean."""

import pytest
from pyspark.sql import functions as F

from helpers import sf_dir
from ridecast.plans import model_jobs


@pytest.fixture(scope="module")
def data():
    return sf_dir("sf0.001")


def _usual(spark, data):
    """MAE by split of the mean rentals at that hour of day among the train rows."""
    table = model_jobs.study_features(spark, data).select("split", "hr", "cnt")
    means = table.filter("split = 'train'").groupBy("hr").agg(F.avg("cnt").alias("mean"))
    return {r.split: r.mae for r in table.join(means, "hr").groupBy("split")
            .agg(F.avg(F.abs(F.col("cnt") - F.col("mean"))).alias("mae")).collect()}


@pytest.fixture(scope="module")
def usual(spark, data):
    return _usual(spark, data)


def test_random_forest_and_its_selection(spark, data, usual):
    scores = {r.split: r for r in model_jobs.random_forest_training(spark, data).collect()}
    assert set(scores) == {"train", "validation", "test"} and scores["train"].mae < usual["train"] / 2
    rows = model_jobs.importance_selection(spark, data).orderBy(F.desc("importance"), "feature").collect()
    assert len(rows) == 21 and rows[-1].cumulative == pytest.approx(1.0)
    assert [r.selected for r in rows] == [r.cumulative <= model_jobs.FOREST_THRESHOLD for r in rows]
    union = model_jobs.union_train_validation(spark, data)
    assert set(union.columns[6:]) == {r.feature for r in rows if r.selected}
    sizes = {r.split: r["count"] for r in union.groupBy("split").count().collect()}
    own = {r.split: r["count"] for r in model_jobs.split_table(spark, data).groupBy("split").count().collect()}
    assert sizes == {"fit": own["train"] + own["validation"], "test": own["test"]}


def test_boosting_on_both_scales(spark, data, usual):
    for job in (model_jobs.boosted_trees_training, model_jobs.log_target_training):
        scores = {r.split: r for r in job(spark, data).collect()}
        assert set(scores) == {"train", "validation", "test"}
        assert scores["train"].mae < usual["train"] / 2 and scores["validation"].mae < 1.3 * usual["validation"]


def test_past_demand_scores_every_station_hour(spark, data, usual):
    rows = model_jobs.past_demand_training(spark, data).collect()
    own = {r.split: r["count"] for r in model_jobs.split_table(spark, data).groupBy("split").count().collect()}
    assert len(rows) == 6 and all(r.rows == own[r.split] for r in rows)
    assert all(r.mae < usual["train"] / 2 for r in rows if r.split == "train")


def test_later_rows_never_change_an_earlier_quarter(spark, data):
    """Rentals of the quarter and later are replaced; only what is scored may change, not the predictions' inputs."""
    import datetime as dt
    start, spec = dt.date(2012, 4, 1), ("boosted_trees", (("max_iter", 3), ("max_depth", 3)))
    hours = model_jobs.load_current_hours(spark, data)
    later = F.col("dteday") >= F.add_months(F.lit(start), 3)
    changed = hours.withColumn("cnt", F.when(later, F.col("cnt") * 50).otherwise(F.col("cnt"))).withColumn(
        "weathersit", F.when(later, 4).otherwise(F.col("weathersit")))
    before, after = (model_jobs.quarter_backtest(h, start, spec).first() for h in (hours, changed))
    assert before == after and before.train_rows == hours.filter(F.col("dteday") < F.lit(start)).count()


def test_kernels_are_ranked_and_beat_the_usual_demand(spark):
    data = sf_dir("sf0.01")  # two thousand rows are too few for the years after them
    usual = _usual(spark, data)
    rows = model_jobs.kernel_comparison(spark, data).collect()
    assert len(rows) == 8 and all(r.mae >= 0 and r.mape >= 0 for r in rows)
    by_rank = sorted((r.mae, r.kernel, r["rank"]) for r in rows if r.split == "validation")
    assert [r[2] for r in by_rank] == [1, 2, 3, 4]
    assert all(r.mae < usual["train"] for r in rows if r.split == "train" and r.kernel != "sigmoid")
    (own,) = model_jobs.kernel_regression(spark, data).filter("split = 'validation'").collect()
    assert own.mae < usual["validation"]


def test_serving_models_and_scenarios(spark, data, usual):
    rows = model_jobs.model_comparison(spark, data).collect()
    assert {r.model_name for r in rows} == {"random_forest", "boosted_trees", "leaf_limited_boosting"}
    forest = {r.split: r.mae for r in model_jobs.parameterized_training(spark, data).collect()}
    assert forest["validation"] == pytest.approx(next(r.val_mae for r in rows if r.model_name == "random_forest"))
    assert forest["train"] < usual["train"]
    top = model_jobs.split_table(spark, data).filter("split = 'train'").agg(F.max("cnt")).first()[0]
    scored = model_jobs.scenario_scoring(spark, data).collect()
    valid = model_jobs.scenario_intake(spark, data).filter("valid").count()
    assert len(scored) == valid and all(0 <= r.predicted <= top and r.predicted_rounded == round(r.predicted) for r in scored)


def test_preview_is_the_first_hours(spark, data):
    rows = model_jobs.preview(spark, data).collect()
    first = model_jobs.study_features(spark, data).select("dteday", "hr", "station_id").collect()
    assert [(r.dteday, r.hr, r.station_id) for r in rows] == sorted(tuple(r) for r in first)[:5]
