"""Laws of the jobs on past demand, on rows that the tests make up."""

import datetime as dt

import pytest

from ridecast.operators import evaluation
from ridecast.plans import history_jobs

DAY = dt.date(2012, 3, 1)
HOURS = "station_id bigint, dteday date, hr int, cnt bigint"


def test_forecasts_issued_later_change_nothing(spark):
    schema = "forecast_id bigint, run_id bigint, station_id bigint, dteday date, hr int, predicted double, issued_at timestamp"
    begins = dt.datetime(2012, 3, 1, 8)
    rows = [(1, 5, 1, DAY, 8, 2.0, begins - dt.timedelta(hours=9)), (2, 6, 1, DAY, 8, -3.0, begins),
            (3, 5, 1, DAY, 8, None, begins), (4, 5, 1, DAY, 8, float("nan"), begins)]
    current = spark.createDataFrame([(1, DAY, 8, 11)], HOURS)
    late = (9, 7, 1, DAY, 8, 50.0, begins + dt.timedelta(microseconds=1))
    for extra in ([], [late]):
        got = evaluation.forecasts_in_force(spark.createDataFrame(rows + extra, schema), current).collect()
        assert [(r.forecast_id, r.run_id, r.predicted, r.actual) for r in got] == [(2, 6, -3.0, 11)]


def test_a_stopped_refresh_leaves_the_earlier_charts(spark):
    old = spark.createDataFrame([("daily", 1)], "chart string, value int")
    assert history_jobs.publish(old, "charts_of_a_test").collect() == old.collect()
    broken = old.selectExpr("chart", "CAST(raise_error('stopped on purpose') AS INT) AS value")
    with pytest.raises(Exception, match="stopped on purpose"):
        history_jobs.publish(broken, "charts_of_a_test")
    assert spark.table("charts_of_a_test").collect() == old.collect()
    new = spark.createDataFrame([("daily", 2), ("season", 3)], "chart string, value int")
    history_jobs.publish(new, "charts_of_a_test")
    assert sorted(spark.table("charts_of_a_test").collect()) == sorted(new.collect())
    spark.sql("DROP VIEW charts_of_a_test")
