"""Jobs over stored forecasts: matching, accuracy reports and exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.operators import evaluation, splits
from ridecast.plans.ingest_jobs import VALIDATED_FEED_SQL, load_clean_hours, load_current_hours
from ridecast.session import new_output_dir
from ridecast.sources.sinks import read_headed_csv, write_headed_csv
from ridecast.sources.tables import read_table

# Importance thresholds of the feature-selection step: forests keep features
# up to 0.991 of cumulative importance, boosted models up to 0.995.
FOREST_IMPORTANCE_THRESHOLD = 0.991
BOOSTING_IMPORTANCE_THRESHOLD = 0.995


def load_forecast_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.forecast_actuals(read_table(spark, data_dir, "forecasts"),
                                       load_clean_hours(spark, data_dir))


def forecast_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored forecast with the actual demand and calendar of its record."""
    return load_forecast_actuals(spark, data_dir)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and MAPE of stored forecasts per model run."""
    return evaluation.regression_metrics(load_forecast_actuals(spark, data_dir))


def daily_backtest(spark: SparkSession, data_dir: str, start_date: str = "2012-11-01",
                   end_date: str = "2012-12-31") -> DataFrame:
    """Daily mean actual and predicted rentals per run over a date range."""
    return evaluation.daily_backtest(load_forecast_actuals(spark, data_dir), start_date, end_date)


def unpivot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily backtest as long (run, date, type, value) rows."""
    return evaluation.unpivot_series(daily_backtest(spark, data_dir))


def attach_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of current-version holdout records, with date and station."""
    matched = load_forecast_actuals(spark, data_dir)
    holdout = splits.calendar_holdout(load_current_hours(spark, data_dir)).select("instant")
    return matched.join(holdout, "instant", "left_semi").select(
        "forecast_id", "run_id", "instant", "station_id", "dteday", "hr", "actual", "predicted")


def stored_model_comparison(spark: SparkSession, data_dir: str, runs=None) -> DataFrame:
    """Runs compared on the records they all forecast, ranked by MAE."""
    return evaluation.stored_model_comparison(load_forecast_actuals(spark, data_dir),
                                              read_table(spark, data_dir, "model_runs"), runs)


def forecast_error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and bias of each run by hour of day."""
    return evaluation.error_by_hour(load_forecast_actuals(spark, data_dir))


def system_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each run per rental system."""
    return evaluation.system_backtest(load_forecast_actuals(spark, data_dir))


def forecast_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly MAE of each run and its change against the run's first week."""
    return evaluation.weekly_drift(load_forecast_actuals(spark, data_dir))


def forecast_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the forecast feed delivered per run: repeats, orphans, gaps, negatives."""
    return evaluation.forecast_quality(read_table(spark, data_dir, "forecasts"),
                                       load_clean_hours(spark, data_dir))


def cumulative_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running importance per run and which features stay within the threshold."""
    imps = read_table(spark, data_dir, "run_importances")
    runs = read_table(spark, data_dir, "model_runs").select("run_id", "model_name")
    threshold = F.when(F.col("model_name") == "random_forest",
                       F.lit(FOREST_IMPORTANCE_THRESHOLD)).otherwise(
                           F.lit(BOOSTING_IMPORTANCE_THRESHOLD))
    return evaluation.cumulative_importance(imps.join(runs, "run_id", "left"), threshold)


EXPORT_SCHEMA = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("instant", T.LongType()),
    T.StructField("Actual", T.LongType()),
    T.StructField("Predicted", T.DoubleType()),
])


def predictions_export(spark: SparkSession, data_dir: str, run_id: int = 506,
                       path: str | None = None) -> DataFrame:
    """Write one run's predictions and actuals as headed CSV; return it read back."""
    issued = read_table(spark, data_dir, "forecasts").filter(F.col("run_id") == run_id)
    matched = evaluation.scored(evaluation.forecast_actuals(issued, load_clean_hours(spark, data_dir)))
    rows = matched.select(
        "forecast_id", "instant", F.col("actual").alias("Actual"),
        F.col("predicted").alias("Predicted"))
    path = path or os.path.join(new_output_dir(spark, "predictions_export"), "predictions")
    write_headed_csv(rows, path)
    return read_headed_csv(spark, path, EXPORT_SCHEMA)


# Reference SQL (DuckDB).
_MATCHED = "WITH " + VALIDATED_FEED_SQL + """,
uf AS (SELECT DISTINCT * FROM forecasts),
matched AS (
  SELECT f.forecast_id, f.run_id, f.instant, c.system_id, c.station_id, c.dteday, c.hr,
         c.cnt AS actual, f.predicted, f.issued_at
  FROM uf f JOIN clean c ON f.instant = c.instant
),
scored AS (SELECT * FROM matched WHERE predicted IS NOT NULL)"""

_ERR = "abs(actual - predicted)"
_PCT = "abs(actual - predicted) / greatest(abs(actual), 2.220446049250313e-16)"

FORECAST_ACTUALS_SQL = _MATCHED + "\nSELECT * FROM matched"

REGRESSION_METRICS_SQL = _MATCHED + f"""
SELECT run_id, count(*) AS rows, avg({_ERR}) AS mae, avg({_PCT}) AS mape
FROM scored GROUP BY run_id"""

DAILY_BACKTEST_SQL = _MATCHED + """
SELECT run_id, dteday AS date, count(*) AS rows, avg(actual) AS avg_actual,
       avg(predicted) AS avg_predicted
FROM scored WHERE dteday BETWEEN DATE '2012-11-01' AND DATE '2012-12-31'
GROUP BY run_id, dteday"""

UNPIVOT_SERIES_SQL = _MATCHED + """,
d AS (SELECT run_id, dteday AS date, avg(actual) AS avg_actual, avg(predicted) AS avg_predicted
      FROM scored WHERE dteday BETWEEN DATE '2012-11-01' AND DATE '2012-12-31'
      GROUP BY run_id, dteday)
SELECT run_id, date, 'Real' AS type, avg_actual AS value FROM d
UNION ALL SELECT run_id, date, 'Predicted', avg_predicted FROM d"""

ATTACH_BY_KEY_SQL = _MATCHED + """
SELECT forecast_id, run_id, instant, station_id, dteday, hr, actual, predicted FROM matched
WHERE instant IN (SELECT instant FROM current_hours WHERE yr = 1 AND mnth >= 11)"""

STORED_MODEL_COMPARISON_SQL = _MATCHED + f""",
listed AS (SELECT * FROM model_runs),
s AS (SELECT * FROM scored WHERE run_id IN (SELECT run_id FROM listed)),
common AS (SELECT instant FROM s GROUP BY instant
           HAVING count(DISTINCT run_id) = (SELECT count(*) FROM listed)),
m AS (SELECT run_id, count(*) AS rows, avg({_ERR}) AS mae, avg({_PCT}) AS mape
      FROM s WHERE instant IN (SELECT instant FROM common) GROUP BY run_id)
SELECT m.run_id, l.model_name, l.feature_set, l.target, m.rows, m.mae, m.mape,
       CAST(row_number() OVER (ORDER BY m.mae, m.run_id) AS INTEGER) AS rank
FROM m JOIN listed l USING (run_id)"""

FORECAST_ERROR_BY_HOUR_SQL = _MATCHED + f"""
SELECT run_id, hr, count(*) AS rows, avg({_ERR}) AS mae, avg(predicted - actual) AS bias
FROM scored GROUP BY run_id, hr"""

SYSTEM_BACKTEST_SQL = _MATCHED + f"""
SELECT run_id, system_id, count(*) AS rows, sum(actual) AS total_actual,
       sum(predicted) AS total_predicted, avg({_ERR}) AS mae, avg({_PCT}) AS mape
FROM scored GROUP BY run_id, system_id"""

FORECAST_QUALITY_SQL = "WITH " + VALIDATED_FEED_SQL + """,
uf AS (SELECT DISTINCT * FROM forecasts),
d AS (SELECT run_id, count(*) AS delivered FROM forecasts GROUP BY run_id),
u AS (SELECT run_id, count(*) AS distinct_rows,
             count(*) FILTER (WHERE instant NOT IN (SELECT instant FROM clean)) AS orphans,
             count(*) FILTER (WHERE predicted IS NULL) AS null_predicted,
             count(*) FILTER (WHERE predicted < 0) AS negative_predicted
      FROM uf GROUP BY run_id)
SELECT d.run_id, delivered, delivered - distinct_rows AS repeats, orphans, null_predicted,
       negative_predicted
FROM d JOIN u USING (run_id)"""

CUMULATIVE_IMPORTANCE_SQL = """
WITH r AS (
  SELECT i.run_id, i.feature, i.importance,
         CASE WHEN m.model_name = 'random_forest' THEN 0.991 ELSE 0.995 END AS threshold
  FROM run_importances i LEFT JOIN model_runs m USING (run_id)
),
c AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS position,
         sum(CAST(importance AS DECIMAL(18, 4))) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING
                                                        AND CURRENT ROW) AS cum
  FROM r WINDOW w AS (PARTITION BY run_id ORDER BY importance DESC, feature)
)
SELECT run_id, feature, importance, position, CAST(cum AS DOUBLE) AS cumulative,
       cum <= CAST(threshold AS DECIMAL(18, 6)) AS selected
FROM c"""

PREDICTIONS_EXPORT_SQL = _MATCHED + """
SELECT forecast_id, instant, actual AS "Actual", predicted AS "Predicted"
FROM scored WHERE run_id = 506"""

FORECAST_DRIFT_SQL = _MATCHED + f""",
weekly AS (
  SELECT run_id, CAST(date_trunc('week', dteday) AS DATE) AS week, count(*) AS rows,
         avg({_ERR}) AS mae, avg({_PCT}) AS mape
  FROM scored GROUP BY run_id, CAST(date_trunc('week', dteday) AS DATE)
)
SELECT run_id, week, rows, mae, mape,
       first_value(week) OVER (PARTITION BY run_id ORDER BY week) AS first_week,
       first_value(mae) OVER (PARTITION BY run_id ORDER BY week) AS first_week_mae,
       mae - first_value(mae) OVER (PARTITION BY run_id ORDER BY week) AS mae_change
FROM weekly"""


def forecast_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """What planners had to go by: each station-hour's newest forecast before it began."""
    return evaluation.forecasts_in_force(load_forecast_actuals(spark, data_dir), load_current_hours(spark, data_dir))


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the station-hours in each run's dates that it forecast, and what it skipped."""
    return evaluation.forecast_coverage(read_table(spark, data_dir, "model_runs"), load_forecast_actuals(spark, data_dir),
                                        load_current_hours(spark, data_dir))


_KNOWN_FORECASTS = "WITH " + VALIDATED_FEED_SQL + """,
known AS (
  SELECT DISTINCT forecast_id, run_id, issued_at, predicted, station_id, dteday, hr
  FROM forecasts JOIN clean USING (instant) WHERE predicted IS NOT NULL AND NOT isnan(predicted)
)"""

FORECAST_IN_FORCE_SQL = _KNOWN_FORECASTS + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, dteday, hr ORDER BY issued_at DESC, forecast_id DESC) AS rn
  FROM known WHERE issued_at <= dteday + to_hours(hr)
)
SELECT station_id, dteday, hr, forecast_id, run_id, issued_at, predicted, cnt AS actual
FROM ranked JOIN current_hours USING (station_id, dteday, hr) WHERE rn = 1"""

FORECAST_COVERAGE_SQL = _KNOWN_FORECASTS + """,
expected AS (
  SELECT r.run_id, c.station_id, c.dteday, c.hr, k.run_id IS NOT NULL AS made
  FROM model_runs r JOIN current_hours c ON c.dteday BETWEEN r.covers_from AND r.covers_to
  LEFT JOIN (SELECT DISTINCT run_id, station_id, dteday, hr FROM known) k
    ON k.run_id = r.run_id AND k.station_id = c.station_id AND k.dteday = c.dteday AND k.hr = c.hr
)
SELECT r.run_id, count(e.run_id) AS station_hours, count(*) FILTER (WHERE made) AS forecast_hours,
       count(*) FILTER (WHERE made) / nullif(count(e.run_id), 0) AS share,
       count(DISTINCT station_id) - count(DISTINCT station_id) FILTER (WHERE made) AS skipped_stations,
       count(DISTINCT dteday) - count(DISTINCT dteday) FILTER (WHERE made) AS skipped_days
FROM model_runs r LEFT JOIN expected e ON e.run_id = r.run_id GROUP BY r.run_id"""
