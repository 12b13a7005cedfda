"""Data-quality, statistics and correlation jobs.

Each job takes ``(spark, data_dir)``. Apart from ``missing_fraction`` (raw
feed as delivered) and the matrix/rank correlations (validated records
before merging), they describe the current station-hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.operators import correlation, features, quality
from ridecast.plans.ingest_jobs import VALIDATED_FEED_SQL, load_clean_hours, load_current_hours
from ridecast.schema import (CODED_COLUMNS, MEASURED_COLUMNS, PROFILE_NUMERIC_COLUMNS,
                             STATION_HOUR_KEY, TARGET)
from ridecast.sources.tables import read_feed

# Probabilities reported by the approximate quantile job.
QUANTILE_PROBABILITIES = (0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9)


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, declared type and non-null count per column of the current hours."""
    return quality.table_info(load_current_hours(spark, data_dir))


def missing_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraction of missing values per column of the raw feed as delivered."""
    return quality.missing_fraction(read_feed(spark, data_dir))


def numeric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each numeric column of the current hours, to two decimals."""
    return quality.numeric_means(load_current_hours(spark, data_dir), PROFILE_NUMERIC_COLUMNS)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max per numeric column."""
    return quality.describe(load_current_hours(spark, data_dir), PROFILE_NUMERIC_COLUMNS)


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and points outside them per measured column."""
    return quality.box_summary(load_current_hours(spark, data_dir), MEASURED_COLUMNS)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each value of the coded calendar and weather columns."""
    return quality.category_counts(load_current_hours(spark, data_dir), CODED_COLUMNS)


def histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of each measured column (20 bins by default)."""
    return quality.histogram(load_current_hours(spark, data_dir), MEASURED_COLUMNS, bins)


def skewness_screen(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Numeric columns whose sample skewness exceeds the threshold."""
    return quality.skewness_screen(load_current_hours(spark, data_dir),
                                   PROFILE_NUMERIC_COLUMNS, threshold)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and deciles of hourly rentals per rental system."""
    return quality.approx_quantiles(load_current_hours(spark, data_dir), "system_id", "cnt",
                                    QUANTILE_PROBABILITIES)


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of expected station-hours present per rental system and month."""
    return quality.station_coverage(load_current_hours(spark, data_dir))


def select_numeric(spark: SparkSession, data_dir: str, exclude=("instant",)) -> DataFrame:
    """The station-hour key plus every numeric column not excluded."""
    hours = load_current_hours(spark, data_dir)
    keep = [c for c in quality.numeric_columns(hours, exclude) if c not in STATION_HOUR_KEY]
    return hours.select(*STATION_HOUR_KEY, *keep)


def correlation_matrix(spark: SparkSession, data_dir: str, columns=None,
                       absolute: bool = True) -> DataFrame:
    """Pearson correlation of every pair of numeric columns of the validated records."""
    cols = list(columns or PROFILE_NUMERIC_COLUMNS)
    return correlation.correlation_matrix(load_clean_hours(spark, data_dir), cols, absolute)


def target_correlation_rank(spark: SparkSession, data_dir: str, target: str = TARGET,
                            exclude=()) -> DataFrame:
    """Numeric columns ranked by absolute correlation with the target (itself included)."""
    clean = load_clean_hours(spark, data_dir)
    cols = [c for c in quality.numeric_columns(clean, exclude)]
    corrs = correlation.target_correlations(clean, cols, target)
    return correlation.rank_by_abs_corr(corrs)


def column_correlations(spark: SparkSession, data_dir: str,
                        columns=("temp", "atemp", "hum", "windspeed"),
                        target: str = TARGET) -> DataFrame:
    """Signed correlation of chosen columns with the target; unknown names skipped."""
    hours = load_current_hours(spark, data_dir)
    present = [c for c in columns if c in hours.columns]
    return correlation.target_correlations(hours, present, target)


ENGINEERED_FEATURES = ("rush_hour", "hr_sin", "hr_cos", "temp_hum", "temp_windspeed")


def engineered_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engineered hour and weather features ranked by |corr| with rentals."""
    hours = load_current_hours(spark, data_dir)
    feats = features.add_rush_hour(hours, features.SERVING_RUSH_HOURS)
    feats = features.add_cyclic(feats, {"hr": 24})
    feats = features.add_weather_interactions(feats)
    corrs = correlation.target_correlations(
        feats.select(*ENGINEERED_FEATURES, TARGET), list(ENGINEERED_FEATURES) + [], TARGET)
    return correlation.rank_by_abs_corr(corrs).withColumnRenamed("column", "feature")


def transform_comparison(spark: SparkSession, data_dir: str, column: str = "windspeed",
                         target: str = TARGET) -> DataFrame:
    """Correlation with the target of a column raw, square-rooted and log1p'd."""
    return correlation.transform_comparison(load_current_hours(spark, data_dir), column, target)


# Reference SQL (DuckDB).
_CURRENT = "WITH " + VALIDATED_FEED_SQL
_NUMERIC = list(PROFILE_NUMERIC_COLUMNS)


def _union(rows: list[str]) -> str:
    return "\nUNION ALL ".join(rows)


TABLE_INFO_SQL = _CURRENT + "\n" + _union(
    [f"SELECT '{c}' AS \"column\", '{t}' AS data_type, count({c}) AS non_null, count(*) AS rows "
     f"FROM current_hours" for c, t in [
         ("instant", "bigint"), ("system_id", "bigint"), ("station_id", "bigint"),
         ("dteday", "date"), ("season", "int"), ("yr", "int"), ("mnth", "int"), ("hr", "int"),
         ("holiday", "int"), ("weekday", "int"), ("workingday", "int"), ("weathersit", "int"),
         ("temp", "double"), ("atemp", "double"), ("hum", "double"), ("windspeed", "double"),
         ("casual", "bigint"), ("registered", "bigint"), ("cnt", "bigint"),
         ("loaded_at", "timestamp"), ("versions", "bigint")]])

_RAW_COLUMNS = [("instant", False), ("system_id", False), ("station_id", False),
                ("dteday", False), ("season", False), ("yr", False), ("mnth", False),
                ("hr", False), ("holiday", False), ("weekday", False), ("workingday", False),
                ("weathersit", False), ("temp", True), ("atemp", True), ("hum", True),
                ("windspeed", True), ("casual", False), ("registered", False), ("cnt", False),
                ("loaded_at", False), ("feed_note", False)]

MISSING_FRACTION_SQL = _union(
    [f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL"
     + (f" OR isnan({c})" if is_float else "") + ") AS missing, "
     f"(count(*) FILTER (WHERE {c} IS NULL" + (f" OR isnan({c})" if is_float else "")
     + "))::DOUBLE / count(*) AS missing_fraction FROM rental_hours"
     for c, is_float in _RAW_COLUMNS])

NUMERIC_MEANS_SQL = _CURRENT + "\n" + _union(
    [f"SELECT '{c}' AS \"column\", round_even(avg({c}), 2) AS mean FROM current_hours"
     for c in _NUMERIC])

DESCRIBE_COLUMNS_SQL = _CURRENT + "\n" + _union(
    [f"SELECT '{c}' AS \"column\", count({c}) AS count, round_even(avg({c}), 2) AS mean, "
     f"round_even(stddev_samp({c}), 2) AS std, round_even(min({c})::DOUBLE, 2) AS min, "
     f"round_even(quantile_cont({c}, 0.25), 2) AS q25, "
     f"round_even(quantile_cont({c}, 0.5), 2) AS q50, "
     f"round_even(quantile_cont({c}, 0.75), 2) AS q75, "
     f"round_even(max({c})::DOUBLE, 2) AS max FROM current_hours" for c in _NUMERIC])

BOX_SUMMARY_SQL = _CURRENT + ",\n" + ",\n".join(
    [f"q_{c} AS (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS med, "
     f"quantile_cont({c}, 0.75) AS q3 FROM current_hours)" for c in MEASURED_COLUMNS]) + "\n" + _union(
    [f"SELECT '{c}' AS \"column\", q1, med AS median, q3, "
     f"min({c}::DOUBLE) FILTER (WHERE {c} >= q1 - 1.5 * (q3 - q1)) AS lower_whisker, "
     f"max({c}::DOUBLE) FILTER (WHERE {c} <= q3 + 1.5 * (q3 - q1)) AS upper_whisker, "
     f"count(*) FILTER (WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS outside "
     f"FROM current_hours, q_{c} GROUP BY q1, med, q3" for c in MEASURED_COLUMNS])

CATEGORY_COUNTS_SQL = _CURRENT + "\n" + _union(
    [f"SELECT '{c}' AS \"column\", CAST({c} AS INTEGER) AS value, count(*) AS rows "
     f"FROM current_hours WHERE {c} IS NOT NULL GROUP BY {c}" for c in CODED_COLUMNS])

HISTOGRAM_SQL = _CURRENT + ",\nbins AS (SELECT range AS b FROM range(1, 21))\n" + _union(
    [f"""SELECT '{c}' AS "column", CAST(b AS INTEGER) AS bin,
  CASE WHEN lo = hi THEN lo ELSE lo + (b - 1) * ((hi - lo) / 20) END AS bin_lo,
  CASE WHEN lo = hi THEN hi WHEN b = 20 THEN hi ELSE lo + b * ((hi - lo) / 20) END AS bin_hi,
  (SELECT count(*) FROM current_hours h WHERE h.{c} IS NOT NULL AND (lo = hi OR (
     h.{c} >= lo + (b - 1) * ((hi - lo) / 20)
     AND (CASE WHEN b = 20 THEN h.{c} <= hi ELSE h.{c} < lo + b * ((hi - lo) / 20) END)))) AS rows
FROM bins, (SELECT min({c})::DOUBLE AS lo, max({c})::DOUBLE AS hi FROM current_hours) m
WHERE lo IS NOT NULL AND (lo < hi OR b = 1)""" for c in MEASURED_COLUMNS])

SKEWNESS_SCREEN_SQL = _CURRENT + "\nSELECT * FROM (\n" + _union(
    [f"SELECT '{c}' AS \"column\", CASE WHEN count({c}) < 3 THEN NULL "
     f"WHEN var_pop({c}) = 0 THEN 0.0 ELSE skewness({c}) END AS skewness FROM current_hours"
     for c in _NUMERIC]) + "\n) WHERE skewness > 0.5"

SELECT_NUMERIC_SQL = _CURRENT + """
SELECT station_id, dteday, hr, system_id, season, yr, mnth, holiday, weekday, workingday,
       weathersit, temp, atemp, hum, windspeed, casual, registered, cnt, versions
FROM current_hours"""


def _corr_sql(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN var_pop({a}) > 0 THEN 1.0 END"
    pair = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"CASE WHEN var_pop({a}) FILTER (WHERE {pair}) > 0 AND "
            f"var_pop({b}) FILTER (WHERE {pair}) > 0 THEN "
            f"greatest(-1.0, least(1.0, corr({a}, {b}) FILTER (WHERE {pair}))) END")


CORRELATION_MATRIX_SQL = _CURRENT + "\n" + _union(
    [f"SELECT '{a}' AS col_a, '{b}' AS col_b, abs({_corr_sql(a, b)}) AS corr FROM clean"
     for a in _NUMERIC for b in _NUMERIC])

_RANK_COLUMNS = ["instant", "system_id", "station_id"] + _NUMERIC
TARGET_CORRELATION_RANK_SQL = _CURRENT + "\nSELECT \"column\", abs_corr, CAST(row_number() OVER (" \
    "ORDER BY abs_corr DESC NULLS LAST, \"column\") AS INTEGER) AS rank FROM (\n" + _union(
        [f"SELECT '{c}' AS \"column\", abs({_corr_sql(c, 'cnt')}) AS abs_corr FROM clean"
         for c in _RANK_COLUMNS]) + "\n)"

COLUMN_CORRELATIONS_SQL = _CURRENT + "\n" + _union(
    [f"SELECT '{c}' AS \"column\", {_corr_sql(c, 'cnt')} AS corr FROM current_hours"
     for c in ["temp", "atemp", "hum", "windspeed"]])

ENGINEERED_CORRELATIONS_SQL = _CURRENT + """,
f AS (
  SELECT CASE WHEN hr IN (7, 8, 9, 17, 18, 19) THEN 1 ELSE 0 END AS rush_hour,
         sin(2 * pi() * hr / 24) AS hr_sin, cos(2 * pi() * hr / 24) AS hr_cos,
         temp + hum AS temp_hum, temp + windspeed AS temp_windspeed, cnt
  FROM current_hours
)
SELECT feature, abs_corr, CAST(row_number() OVER (ORDER BY abs_corr DESC NULLS LAST, feature)
       AS INTEGER) AS rank FROM (
""" + _union([f"SELECT '{c}' AS feature, abs({_corr_sql(c, 'cnt')}) AS abs_corr FROM f"
              for c in ENGINEERED_FEATURES]) + "\n)"

TRANSFORM_COMPARISON_SQL = _CURRENT + """,
t AS (SELECT windspeed AS raw, CASE WHEN windspeed >= 0 THEN sqrt(windspeed) END AS sq,
             CASE WHEN windspeed > -1 THEN ln(1 + windspeed) END AS lg, cnt FROM current_hours)
""" + _union([f"SELECT '{form}' AS form, {_corr_sql(col, 'cnt')} AS corr FROM t"
              for form, col in [("raw", "raw"), ("sqrt", "sq"), ("log", "lg")]])

STATION_COVERAGE_SQL = _CURRENT + """,
per_month AS (
  SELECT system_id, CAST(date_trunc('month', dteday) AS DATE) AS month,
         count(DISTINCT station_id) AS stations, count(*) AS station_hours,
         count(*) FILTER (WHERE cnt = 0) AS zero_demand_hours
  FROM current_hours GROUP BY 1, 2
)
SELECT system_id, month, stations, station_hours,
       stations * day(last_day(month)) * 24 AS expected_station_hours,
       station_hours / (stations * day(last_day(month)) * 24) AS coverage,
       zero_demand_hours
FROM per_month"""
