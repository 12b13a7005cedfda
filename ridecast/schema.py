"""Declared schemas, column roles and code labels of the rental data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw hourly feed as delivered: one row per station and hour, dates as text.
RAW_FEED_SCHEMA = T.StructType([
    T.StructField("instant", T.LongType()),
    T.StructField("system_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("dteday", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("yr", T.IntegerType()),
    T.StructField("mnth", T.IntegerType()),
    T.StructField("hr", T.IntegerType()),
    T.StructField("holiday", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("workingday", T.IntegerType()),
    T.StructField("weathersit", T.IntegerType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("atemp", T.DoubleType()),
    T.StructField("hum", T.DoubleType()),
    T.StructField("windspeed", T.DoubleType()),
    T.StructField("casual", T.LongType()),
    T.StructField("registered", T.LongType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("feed_note", T.StringType()),
])

RENTAL_SYSTEMS_SCHEMA = T.StructType([
    T.StructField("system_id", T.LongType()),
    T.StructField("system_code", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("launched", T.DateType()),
    T.StructField("dock_count", T.IntegerType()),
])

MODEL_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("feature_set", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("covers_from", T.DateType()),
    T.StructField("covers_to", T.DateType()),
    T.StructField("params", T.StringType()),
])

RUN_IMPORTANCES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("feature", T.StringType()),
    T.StructField("importance", T.DoubleType()),
])

FORECASTS_SCHEMA = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("instant", T.LongType()),
    T.StructField("predicted", T.DoubleType()),
    T.StructField("issued_at", T.TimestampType()),
])

SCENARIOS_SCHEMA = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("system_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("scenario_date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("season", T.StringType()),
    T.StructField("day_type", T.StringType()),
    T.StructField("weather", T.StringType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("hum", T.DoubleType()),
    T.StructField("windspeed", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "rental_hours": RAW_FEED_SCHEMA,
    "rental_systems": RENTAL_SYSTEMS_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "run_importances": RUN_IMPORTANCES_SCHEMA,
    "forecasts": FORECASTS_SCHEMA,
    "scenarios": SCENARIOS_SCHEMA,
}

# Natural key of a station-hour, and the key of a feed record.
STATION_HOUR_KEY = ["station_id", "dteday", "hr"]
RECORD_KEY = "instant"

# Columns of the validated hourly table, in output order.
HOURLY_COLUMNS = [
    "instant", "system_id", "station_id", "dteday", "season", "yr", "mnth",
    "hr", "holiday", "weekday", "workingday", "weathersit", "temp", "atemp",
    "hum", "windspeed", "casual", "registered", "cnt", "loaded_at",
]
CURRENT_HOURS_COLUMNS = HOURLY_COLUMNS + ["versions"]

# Column roles of the hourly fact table.
ORDINAL_COLUMNS = ["yr", "mnth", "season", "weekday", "hr"]
CATEGORICAL_COLUMNS = ["holiday", "workingday", "weathersit"]
WEATHER_MEASURES = ["temp", "atemp", "hum", "windspeed"]
COUNT_COLUMNS = ["casual", "registered", "cnt"]
MEASURED_COLUMNS = WEATHER_MEASURES + COUNT_COLUMNS
PROFILE_NUMERIC_COLUMNS = [
    "season", "yr", "mnth", "hr", "holiday", "weekday", "workingday",
    "weathersit", "temp", "atemp", "hum", "windspeed", "casual",
    "registered", "cnt",
]
CODED_COLUMNS = ["season", "yr", "mnth", "hr", "holiday", "weekday",
                 "workingday", "weathersit"]
TARGET = "cnt"

# Code labels of the rental data dictionary.
WEATHER_LABELS = {
    1: "Clear/Partly Cloudy",
    2: "Mist/Cloudy",
    3: "Light Snow/Rain",
    4: "Heavy Rain/Snow",
}
SEASON_LABELS = {1: "Winter", 2: "Spring", 3: "Summer", 4: "Fall"}
HOLIDAY_LABELS = {0: "No", 1: "Yes"}
DAY_TYPE_LABELS = ["Holiday", "Working Day", "Weekend"]

# Weekday 0 is Sunday. The default weekend is Saturday and Sunday; the study's
# first convention counted weekday >= 5 as weekend.
WEEKEND_DAYS = (0, 6)
STUDY_WEEKEND_DAYS = (5, 6)

# Smallest positive double step, used as the floor of MAPE denominators.
MAPE_EPSILON = 2.220446049250313e-16
