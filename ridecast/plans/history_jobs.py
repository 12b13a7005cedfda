"""Jobs on past demand: history features, restated figures and the dashboard's charts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ridecast.operators import history, profiles
from ridecast.plans import profile_jobs
from ridecast.plans.ingest_jobs import VALIDATED_FEED_SQL, load_clean_hours, load_current_hours
from ridecast.session import new_output_dir

DASHBOARD = "demand_dashboard"


def past_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station-hour with its station's demand as known a day ahead."""
    return history.past_demand(load_current_hours(spark, data_dir))


def demand_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system and month: first delivered and current rentals, and when the last correction came."""
    return history.restatement(load_clean_hours(spark, data_dir))


def publish(charts: DataFrame, view: str) -> DataFrame:
    """Write all charts to a new folder, then let the view ``view`` show that one.

    Readers of the view see the earlier charts until all new ones are written, also if a run
    stops on the way. Earlier folders are left to the shared folder's retention rules.
    """
    spark = charts.sparkSession
    path = os.path.join(new_output_dir(spark, view), "charts")
    charts.write.parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`")
    return spark.table(view)


def dashboard_refresh(spark: SparkSession, data_dir: str, view: str = DASHBOARD) -> DataFrame:
    """Recompute every demand chart in one pass and publish them together."""
    return publish(profiles.dashboard_charts(load_current_hours(spark, data_dir)), view)


PAST_DEMAND_FEATURES_SQL = "WITH " + VALIDATED_FEED_SQL + """,
timed AS (SELECT *, CAST(dteday - DATE '1970-01-01' AS BIGINT) * 24 + hr AS h FROM current_hours)
SELECT t.station_id, t.dteday, t.hr, t.cnt, max(p.cnt) FILTER (WHERE p.h = t.h - 24) AS cnt_day_ago,
       max(p.cnt) FILTER (WHERE p.h = t.h - 168) AS cnt_week_ago, avg(p.cnt) AS mean_past_week,
       count(p.cnt) AS hours_past_week
FROM timed t LEFT JOIN timed p ON p.station_id = t.station_id AND p.h BETWEEN t.h - 191 AND t.h - 24
GROUP BY t.station_id, t.dteday, t.hr, t.cnt"""

DEMAND_RESTATEMENT_SQL = "WITH " + VALIDATED_FEED_SQL + """,
first_version AS (
  SELECT station_id, dteday, hr, cnt AS first_cnt FROM clean
  QUALIFY row_number() OVER (PARTITION BY station_id, dteday, hr ORDER BY loaded_at, instant) = 1
)
SELECT system_id, CAST(date_trunc('month', dteday) AS DATE) AS month, count(*) AS station_hours,
       count(*) FILTER (WHERE versions > 1) AS corrected, CAST(sum(first_cnt) AS BIGINT) AS first_total,
       CAST(sum(cnt) AS BIGINT) AS current_total, CAST(sum(cnt - first_cnt) AS BIGINT) AS net_change,
       CAST(sum(abs(cnt - first_cnt)) AS BIGINT) AS gross_change,
       max(loaded_at) FILTER (WHERE versions > 1) AS last_correction_at
FROM current_hours JOIN first_version USING (station_id, dteday, hr) GROUP BY ALL"""


def _chart(name: str, query: str, x: str, *values: tuple[str, str]) -> str:
    """Points of one chart from the report that it shows."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS chart, system_id, CAST({x} AS VARCHAR) AS x, {series} AS series, CAST({value} AS DOUBLE) AS value "
        f"FROM ({query})" for series, value in values)


DASHBOARD_REFRESH_SQL = " UNION ALL ".join([
    _chart("daily", profile_jobs.DAILY_BY_USER_TYPE_SQL, "dteday", ("'casual'", "daily_casual"), ("'registered'", "daily_registered")),
    _chart("monthly", profile_jobs.MONTHLY_DEMAND_SQL, "month", ("'cnt'", "avg_cnt")),
    _chart("monthly_users", profile_jobs.MONTHLY_BY_USER_TYPE_SQL, "month", ("'casual'", "avg_casual"), ("'registered'", "avg_registered")),
    _chart("season", profile_jobs.DEMAND_BY_SEASON_SQL, "season", ("'cnt'", "avg_cnt")),
    _chart("weather", profile_jobs.DEMAND_BY_WEATHER_SQL, "weathersit", ("'cnt'", "avg_cnt")),
    _chart("holiday", profile_jobs.DEMAND_BY_HOLIDAY_SQL, "holiday", ("'casual'", "avg_casual"), ("'registered'", "avg_registered")),
    _chart("hourly", profile_jobs.HOURLY_BY_DAY_TYPE_SQL, "hr", ("day_type", "avg_cnt")),
    _chart("hourly_casual", profile_jobs.HOURLY_BY_USER_TYPE_SQL, "hr", ("day_type", "avg_casual")),
    _chart("hourly_registered", profile_jobs.HOURLY_BY_USER_TYPE_SQL, "hr", ("day_type", "avg_registered"))])
