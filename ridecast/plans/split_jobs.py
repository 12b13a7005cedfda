"""Holdout, split and row-wise feature jobs over the current station-hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridecast.functions import columns as C
from ridecast.operators import features, splits
from ridecast.plans.ingest_jobs import VALIDATED_FEED_SQL, load_current_hours
from ridecast.schema import WEEKEND_DAYS
from ridecast.sources.sinks import materialize

_ROW_ID = ["instant", "station_id", "dteday", "hr"]


def calendar_holdout(spark: SparkSession, data_dir: str, test_year: int = 1,
                     test_month_start: int = 11, cutoff_date=None) -> DataFrame:
    """Holdout station-hours: the test year from the start month on."""
    rule = splits.HoldoutRule(test_year, test_month_start, cutoff_date)
    return splits.calendar_holdout(load_current_hours(spark, data_dir), rule).select(
        *_ROW_ID, "system_id", "yr", "mnth", "cnt")


def exclude_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current station-hours outside the holdout."""
    return splits.exclude_holdout(load_current_hours(spark, data_dir)).select(
        *_ROW_ID, "system_id", "cnt")


def date_range_filter(spark: SparkSession, data_dir: str, start_date: str = "2012-11-01",
                      end_date: str = "2012-12-31") -> DataFrame:
    """Station-hours dated within [start_date, end_date]."""
    return splits.date_range(load_current_hours(spark, data_dir), start_date, end_date).select(
        *_ROW_ID, "system_id", "cnt")


def split_hours(spark: SparkSession, data_dir: str, val_ratio: float = 0.2,
                rule: splits.HoldoutRule = splits.HoldoutRule()) -> DataFrame:
    """Current hours (all columns) with their ``split``, written once and read back."""
    hours = load_current_hours(spark, data_dir)
    return materialize(splits.chronological_split(hours, rule, val_ratio), "split_hours")


def chronological_split(spark: SparkSession, data_dir: str, val_ratio: float = 0.2) -> DataFrame:
    """Train / validation / test label of every current station-hour (written table)."""
    return split_hours(spark, data_dir, val_ratio).select(*_ROW_ID, "system_id", "cnt", "split")


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of rows per split."""
    return splits.split_sizes(split_hours(spark, data_dir))


def hour_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score predicting each row by its system's train mean for the hour of day."""
    from ridecast.operators.evaluation import hour_mean_baseline_metrics
    return hour_mean_baseline_metrics(split_hours(spark, data_dir))


def day_type_flag(spark: SparkSession, data_dir: str, weekend_days=WEEKEND_DAYS) -> DataFrame:
    """'Weekday' or 'Weekend' for each current station-hour."""
    hours = features.add_day_type(load_current_hours(spark, data_dir), weekend_days)
    return hours.select(*_ROW_ID, "weekday", "day_type")


def daylight_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daylight period code from the hour, and its label from the cyclic hour."""
    hours = load_current_hours(spark, data_dir)
    sin24, cos24 = C.cyclic_pair("hr", 24)
    return hours.select(
        *_ROW_ID, C.daylight_period("hr").alias("daylight_period"),
        C.daylight_label(C.hour_from_cyclic(sin24, cos24)).alias("daylight_label"))


def rush_hour_flag(spark: SparkSession, data_dir: str,
                   hours_set=features.SERVING_RUSH_HOURS) -> DataFrame:
    """1 for station-hours in rush hours, else 0."""
    hours = features.add_rush_hour(load_current_hours(spark, data_dir), hours_set)
    return hours.select(*_ROW_ID, "rush_hour")


def cyclic_encode(spark: SparkSession, data_dir: str, periods=None) -> DataFrame:
    """Sine and cosine of hour, season and weekday over their cycles (study preset)."""
    periods = dict(periods or features.STUDY_PERIODS)
    hours = features.add_cyclic(load_current_hours(spark, data_dir), periods)
    out = [f"{c}_{f}" for c in periods for f in ("sin", "cos")]
    return hours.select(*_ROW_ID, *out)


def weather_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise sums of temperature, humidity and wind speed."""
    hours = features.add_weather_interactions(load_current_hours(spark, data_dir))
    return hours.select(*_ROW_ID, "temp_hum", "temp_windspeed", "hum_windspeed")


def log_transform(spark: SparkSession, data_dir: str, column: str = "windspeed") -> DataFrame:
    """Replace a column by its log1p transform."""
    hours = features.replace_with_log(load_current_hours(spark, data_dir), column)
    return hours.select(*_ROW_ID, f"{column}_log")


def drop_leakage_columns(spark: SparkSession, data_dir: str, preset: str = "study") -> DataFrame:
    """Feature columns of a preset plus the station-hour key and the target."""
    removed = features.STUDY_LEAKAGE if preset == "study" else features.SERVING_LEAKAGE
    hours = load_current_hours(spark, data_dir).drop("loaded_at", "versions")
    kept = features.drop_leakage(hours, removed, keep=["station_id", "dteday", "hr"])
    rest = [c for c in kept.columns if c not in ("station_id", "dteday", "hr", "cnt")]
    return kept.select("station_id", "dteday", "hr", *rest, "cnt")


# Reference SQL (DuckDB).
_CURRENT = "WITH " + VALIDATED_FEED_SQL

CALENDAR_HOLDOUT_SQL = _CURRENT + """
SELECT instant, station_id, dteday, hr, system_id, yr, mnth, cnt FROM current_hours
WHERE yr = 1 AND mnth >= 11"""

EXCLUDE_HOLDOUT_SQL = _CURRENT + """
SELECT instant, station_id, dteday, hr, system_id, cnt FROM current_hours
WHERE NOT coalesce(yr = 1 AND mnth >= 11, false)"""

DATE_RANGE_FILTER_SQL = _CURRENT + """
SELECT instant, station_id, dteday, hr, system_id, cnt FROM current_hours
WHERE dteday BETWEEN DATE '2012-11-01' AND DATE '2012-12-31'"""

_SPLIT = _CURRENT + """,
positioned AS (
  SELECT *, coalesce(yr = 1 AND mnth >= 11, false) AS is_test,
         row_number() OVER (PARTITION BY coalesce(yr = 1 AND mnth >= 11, false)
                            ORDER BY dteday, hr, station_id) AS pos,
         count(*) FILTER (WHERE NOT coalesce(yr = 1 AND mnth >= 11, false)) OVER () AS n
  FROM current_hours
),
split AS (
  SELECT *, CASE WHEN is_test THEN 'test'
                 WHEN pos <= CAST(floor(n * (1 - 0.2)) AS BIGINT) THEN 'train'
                 ELSE 'validation' END AS split
  FROM positioned
)"""

CHRONOLOGICAL_SPLIT_SQL = _SPLIT + """
SELECT instant, station_id, dteday, hr, system_id, cnt, split FROM split"""

SPLIT_SIZES_SQL = _SPLIT + """
SELECT split, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM split GROUP BY split"""

HOUR_MEAN_BASELINE_SQL = _SPLIT + """,
base AS (SELECT system_id, hr, avg(cnt) AS baseline FROM split WHERE split = 'train'
         GROUP BY system_id, hr),
scored AS (
  SELECT s.split, s.cnt, b.baseline FROM split s
  JOIN base b ON s.system_id = b.system_id AND s.hr = b.hr
  WHERE s.split IN ('validation', 'test')
)
SELECT split, count(*) AS rows, avg(abs(cnt - baseline)) AS mae,
       avg(abs(cnt - baseline) / greatest(abs(cnt), 2.220446049250313e-16)) AS mape
FROM scored GROUP BY split"""

DAY_TYPE_FLAG_SQL = _CURRENT + """
SELECT instant, station_id, dteday, hr, weekday,
       CASE WHEN weekday IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type
FROM current_hours"""

DAYLIGHT_PERIOD_SQL = _CURRENT + """,
h AS (SELECT *, round(((atan2(sin(2 * pi() * hr / 24), cos(2 * pi() * hr / 24)) * 24 / (2 * pi()))
                        % 24 + 24) % 24, 9) AS h24 FROM current_hours)
SELECT instant, station_id, dteday, hr,
       CASE WHEN hr >= 5 AND hr < 12 THEN 1 WHEN hr >= 12 AND hr < 17 THEN 2
            WHEN hr >= 17 AND hr < 21 THEN 3 ELSE 4 END AS daylight_period,
       CASE WHEN h24 >= 5 AND h24 < 12 THEN 'morning' WHEN h24 >= 12 AND h24 < 17 THEN 'afternoon'
            WHEN h24 >= 17 AND h24 < 21 THEN 'evening' ELSE 'night' END AS daylight_label
FROM h"""

RUSH_HOUR_FLAG_SQL = _CURRENT + """
SELECT instant, station_id, dteday, hr,
       CASE WHEN hr IN (7, 8, 9, 17, 18, 19) THEN 1 ELSE 0 END AS rush_hour
FROM current_hours"""

CYCLIC_ENCODE_SQL = _CURRENT + """
SELECT instant, station_id, dteday, hr,
       sin(2 * pi() * hr / 23) AS hr_sin, cos(2 * pi() * hr / 23) AS hr_cos,
       sin(2 * pi() * season / 4) AS season_sin, cos(2 * pi() * season / 4) AS season_cos,
       sin(2 * pi() * weekday / 6) AS weekday_sin, cos(2 * pi() * weekday / 6) AS weekday_cos
FROM current_hours"""

WEATHER_INTERACTIONS_SQL = _CURRENT + """
SELECT instant, station_id, dteday, hr, temp + hum AS temp_hum,
       temp + windspeed AS temp_windspeed, hum + windspeed AS hum_windspeed
FROM current_hours"""

LOG_TRANSFORM_SQL = _CURRENT + """
SELECT instant, station_id, dteday, hr,
       CASE WHEN windspeed > -1 THEN ln(1 + windspeed) END AS windspeed_log
FROM current_hours"""

DROP_LEAKAGE_COLUMNS_SQL = _CURRENT + """
SELECT station_id, dteday, hr, system_id, season, yr, holiday, weekday, workingday, weathersit,
       temp, hum, windspeed, cnt
FROM current_hours"""
