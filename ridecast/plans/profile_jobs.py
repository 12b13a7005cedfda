"""Demand-profile jobs over the current station-hours.

Each job takes ``(spark, data_dir)`` and returns a small DataFrame of group
means per rental system. The current hours are rebuilt from the raw feed
(one shuffle, see :mod:`ridecast.operators.ingest`); every profile then adds
one partially-aggregated exchange on its low-cardinality keys.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ridecast.operators import outliers, profiles
from ridecast.plans.ingest_jobs import VALIDATED_FEED_SQL, load_current_hours
from ridecast.schema import STUDY_WEEKEND_DAYS, WEEKEND_DAYS
from ridecast.session import new_output_dir
from ridecast.sources.tables import read_table


def daily_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly casual and registered rentals per system and date."""
    return profiles.daily_by_user_type(load_current_hours(spark, data_dir))


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly rentals per system and month, rounded, with a yr-mnth label."""
    return profiles.monthly_demand(load_current_hours(spark, data_dir))


def monthly_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly casual and registered rentals per system and month."""
    return profiles.monthly_by_user_type(load_current_hours(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rentals per system and hour of day."""
    return profiles.hourly_demand(load_current_hours(spark, data_dir))


def hourly_by_day_type(spark: SparkSession, data_dir: str,
                       weekend_days=WEEKEND_DAYS) -> DataFrame:
    """Mean rentals per system, weekday/weekend and hour of day."""
    return profiles.hourly_by_day_type(load_current_hours(spark, data_dir), weekend_days)


def hourly_by_user_type(spark: SparkSession, data_dir: str,
                        weekend_days=WEEKEND_DAYS) -> DataFrame:
    """Mean casual and registered rentals per system, day type and hour."""
    return profiles.hourly_by_user_type(load_current_hours(spark, data_dir), weekend_days)


def demand_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly rentals per system and weather code, labelled and rounded."""
    return profiles.demand_by_weather(load_current_hours(spark, data_dir))


def demand_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly rentals per system and season, labelled and rounded."""
    return profiles.demand_by_season(load_current_hours(spark, data_dir))


def demand_by_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean registered and casual rentals on holidays and other days."""
    return profiles.demand_by_holiday(load_current_hours(spark, data_dir))


def labelled_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather, season and holiday codes of the current hours with their labels."""
    return profiles.labelled_hours(load_current_hours(spark, data_dir))


def system_demand_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system: city, stations, station-hours, demand and busiest hour."""
    hours = load_current_hours(spark, data_dir)
    return profiles.system_overview(hours, read_table(spark, data_dir, "rental_systems"))


def remove_outliers(spark: SparkSession, data_dir: str,
                    columns=outliers.DEFAULT_COLUMNS,
                    threshold: float = outliers.DEFAULT_THRESHOLD) -> DataFrame:
    """Drop station-hours with a standard score above the threshold; write the result."""
    hours = load_current_hours(spark, data_dir)
    cleaned = outliers.remove_outliers(hours, columns, threshold).select(
        "instant", "system_id", "station_id", "dteday", "hr", "temp", "atemp", "hum",
        "windspeed", "casual", "registered", "cnt")
    path = os.path.join(new_output_dir(spark, "remove_outliers"), "cleaned_hours")
    cleaned.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def outlier_counts(spark: SparkSession, data_dir: str,
                   columns=outliers.DEFAULT_COLUMNS,
                   threshold: float = outliers.DEFAULT_THRESHOLD) -> DataFrame:
    """Outlier values per column and rows an any-column filter would remove."""
    return outliers.outlier_counts(load_current_hours(spark, data_dir), columns, threshold)


def cleaned_demand_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study order: outliers dropped first, then hourly demand by day type.

    Uses the study's weekend convention (weekday >= 5) and reports per group
    how many rows the outlier filter removed.
    """
    hours = load_current_hours(spark, data_dir)
    flag = outliers.any_outlier(hours, outliers.DEFAULT_COLUMNS, outliers.DEFAULT_THRESHOLD)
    return profiles.cleaned_hourly_by_day_type(hours, flag, STUDY_WEEKEND_DAYS)


# Reference SQL (DuckDB) for the profiles, over the current hours.
_CURRENT = "WITH " + VALIDATED_FEED_SQL

DAILY_BY_USER_TYPE_SQL = _CURRENT + """
SELECT system_id, dteday, avg(casual) AS daily_casual, avg(registered) AS daily_registered
FROM current_hours GROUP BY system_id, dteday"""

MONTHLY_DEMAND_SQL = _CURRENT + """
SELECT system_id, CAST(date_trunc('month', dteday) AS DATE) AS month,
       min(CAST(yr AS VARCHAR) || '-' || CAST(mnth AS VARCHAR)) AS month_label,
       avg(cnt) AS avg_cnt, round_even(avg(cnt), 0) AS avg_cnt_rounded
FROM current_hours GROUP BY 1, 2"""

MONTHLY_BY_USER_TYPE_SQL = _CURRENT + """
SELECT system_id, CAST(date_trunc('month', dteday) AS DATE) AS month,
       avg(casual) AS avg_casual, avg(registered) AS avg_registered
FROM current_hours GROUP BY 1, 2"""

HOURLY_DEMAND_SQL = _CURRENT + """
SELECT system_id, hr, avg(cnt) AS avg_cnt FROM current_hours GROUP BY 1, 2"""

HOURLY_BY_DAY_TYPE_SQL = _CURRENT + """
SELECT system_id, CASE WHEN weekday IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       hr, avg(cnt) AS avg_cnt
FROM current_hours GROUP BY 1, 2, 3"""

HOURLY_BY_USER_TYPE_SQL = _CURRENT + """
SELECT system_id, CASE WHEN weekday IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       hr, avg(casual) AS avg_casual, avg(registered) AS avg_registered
FROM current_hours GROUP BY 1, 2, 3"""

_WEATHER_CASE = """CASE weathersit WHEN 1 THEN 'Clear/Partly Cloudy' WHEN 2 THEN 'Mist/Cloudy'
       WHEN 3 THEN 'Light Snow/Rain' WHEN 4 THEN 'Heavy Rain/Snow' END"""
_SEASON_CASE = """CASE season WHEN 1 THEN 'Winter' WHEN 2 THEN 'Spring' WHEN 3 THEN 'Summer'
       WHEN 4 THEN 'Fall' END"""
_HOLIDAY_CASE = "CASE holiday WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' END"

DEMAND_BY_WEATHER_SQL = _CURRENT + f"""
SELECT system_id, weathersit, {_WEATHER_CASE} AS weather,
       avg(cnt) AS avg_cnt, round_even(avg(cnt), 0) AS avg_cnt_rounded
FROM current_hours WHERE weathersit IS NOT NULL GROUP BY 1, 2"""

DEMAND_BY_SEASON_SQL = _CURRENT + f"""
SELECT system_id, season, {_SEASON_CASE} AS season_label,
       avg(cnt) AS avg_cnt, round_even(avg(cnt), 0) AS avg_cnt_rounded
FROM current_hours WHERE season IS NOT NULL GROUP BY 1, 2"""

DEMAND_BY_HOLIDAY_SQL = _CURRENT + f"""
SELECT system_id, holiday, {_HOLIDAY_CASE} AS holiday_label,
       round_even(avg(registered), 0) AS avg_registered, round_even(avg(casual), 0) AS avg_casual
FROM current_hours WHERE holiday IS NOT NULL GROUP BY 1, 2"""

LABELLED_HOURS_SQL = _CURRENT + f"""
SELECT station_id, dteday, hr, system_id, weathersit, {_WEATHER_CASE} AS weather_label,
       season, {_SEASON_CASE} AS season_label, holiday, {_HOLIDAY_CASE} AS holiday_label, cnt
FROM current_hours"""

SYSTEM_DEMAND_OVERVIEW_SQL = _CURRENT + """,
agg AS (
  SELECT system_id, count(DISTINCT station_id) AS stations, count(*) AS station_hours,
         sum(cnt) AS total_cnt, avg(cnt) AS avg_cnt
  FROM current_hours GROUP BY system_id
),
peak AS (
  SELECT system_id, arg_max(hr, struct_pack(m := m, neg := -hr)) AS peak_hr FROM (
    SELECT system_id, hr, avg(cnt) AS m FROM current_hours WHERE hr IS NOT NULL GROUP BY 1, 2)
  GROUP BY system_id
)
SELECT s.system_id, s.system_code, s.city, coalesce(agg.stations, 0) AS stations,
       coalesce(agg.station_hours, 0) AS station_hours, CAST(agg.total_cnt AS BIGINT) AS total_cnt,
       agg.avg_cnt, CAST(peak.peak_hr AS INTEGER) AS peak_hr
FROM rental_systems s LEFT JOIN agg USING (system_id) LEFT JOIN peak USING (system_id)"""

# Standard-score statistics and the any-column outlier flag (default columns, 3.0).
_OUTLIER_FLAGS = _CURRENT + """,
stats AS (
  SELECT avg(temp) mt, stddev_pop(temp) st, avg(atemp) ma, stddev_pop(atemp) sa,
         avg(hum) mh, stddev_pop(hum) sh, avg(windspeed) mw, stddev_pop(windspeed) sw,
         avg(casual) mc, stddev_pop(casual) sc, avg(registered) mr, stddev_pop(registered) sr,
         avg(cnt) mn, stddev_pop(cnt) sn
  FROM current_hours
),
flagged AS (
  SELECT h.*,
    coalesce(st > 0 AND abs((temp - mt) / st) > 3.0, false) AS o_temp,
    coalesce(sa > 0 AND abs((atemp - ma) / sa) > 3.0, false) AS o_atemp,
    coalesce(sh > 0 AND abs((hum - mh) / sh) > 3.0, false) AS o_hum,
    coalesce(sw > 0 AND abs((windspeed - mw) / sw) > 3.0, false) AS o_windspeed,
    coalesce(sc > 0 AND abs((casual - mc) / sc) > 3.0, false) AS o_casual,
    coalesce(sr > 0 AND abs((registered - mr) / sr) > 3.0, false) AS o_registered,
    coalesce(sn > 0 AND abs((cnt - mn) / sn) > 3.0, false) AS o_cnt
  FROM current_hours h, stats
),
marked AS (
  SELECT *, (o_temp OR o_atemp OR o_hum OR o_windspeed OR o_casual OR o_registered OR o_cnt) AS o_any
  FROM flagged
)"""

REMOVE_OUTLIERS_SQL = _OUTLIER_FLAGS + """
SELECT instant, system_id, station_id, dteday, hr, temp, atemp, hum, windspeed,
       casual, registered, cnt
FROM marked WHERE NOT o_any"""

OUTLIER_COUNTS_SQL = _OUTLIER_FLAGS + """,
c AS (
  SELECT count(*) FILTER (WHERE o_temp) AS temp, count(*) FILTER (WHERE o_atemp) AS atemp,
         count(*) FILTER (WHERE o_hum) AS hum, count(*) FILTER (WHERE o_windspeed) AS windspeed,
         count(*) FILTER (WHERE o_casual) AS casual,
         count(*) FILTER (WHERE o_registered) AS registered,
         count(*) FILTER (WHERE o_cnt) AS cnt, count(*) FILTER (WHERE o_any) AS rows_removed
  FROM marked
)
SELECT column_name AS "column", outliers, rows_removed FROM (
  SELECT 'temp' AS column_name, temp AS outliers, rows_removed FROM c UNION ALL
  SELECT 'atemp', atemp, rows_removed FROM c UNION ALL
  SELECT 'hum', hum, rows_removed FROM c UNION ALL
  SELECT 'windspeed', windspeed, rows_removed FROM c UNION ALL
  SELECT 'casual', casual, rows_removed FROM c UNION ALL
  SELECT 'registered', registered, rows_removed FROM c UNION ALL
  SELECT 'cnt', cnt, rows_removed FROM c)"""

CLEANED_DEMAND_PROFILES_SQL = _OUTLIER_FLAGS + """
SELECT system_id, CASE WHEN weekday IN (5, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type, hr,
       avg(cnt) FILTER (WHERE NOT o_any) AS avg_cnt, count(*) FILTER (WHERE o_any) AS removed
FROM marked GROUP BY 1, 2, 3"""
