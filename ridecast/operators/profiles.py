"""Demand profiles: means of hourly rows grouped by calendar and weather keys.

All profiles are means of station-hour rows, never totals. One generic
grouped-mean operator backs them; the group keys are low-cardinality
(system, hour, weekday type, month ...), so Spark's partial aggregation
collapses each partition to a few hundred rows before the exchange and a
rental system holding a third of all rows costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.functions.columns import code_label, day_type
from ridecast.schema import HOLIDAY_LABELS, SEASON_LABELS, WEATHER_LABELS, WEEKEND_DAYS


def grouped_means(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str],
                  rounded: Iterable[str] = ()) -> DataFrame:
    """Mean of each measure per group; rows with a null key are left out.

    ``measures`` maps output name to source column. Names in ``rounded`` are
    rounded half to even to whole numbers (as doubles).
    """
    rounded = set(rounded)
    keyed = df.filter(_all_not_null(keys))
    aggs = []
    for name, source in measures.items():
        mean = F.avg(F.col(source).cast("double"))
        aggs.append((F.bround(mean, 0) if name in rounded else mean).alias(name))
    return keyed.groupBy(*keys).agg(*aggs)


def _all_not_null(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def with_day_type(df: DataFrame, weekend_days: Iterable[int] = WEEKEND_DAYS) -> DataFrame:
    return df.withColumn("day_type", day_type("weekday", weekend_days))


def daily_by_user_type(hours: DataFrame) -> DataFrame:
    return grouped_means(hours, ["system_id", "dteday"],
                         {"daily_casual": "casual", "daily_registered": "registered"})


def monthly_demand(hours: DataFrame) -> DataFrame:
    month = F.trunc("dteday", "month")
    return (hours.withColumn("month", month).filter(_all_not_null(["system_id", "month"]))
            .groupBy("system_id", "month")
            .agg(F.min(F.concat_ws("-", "yr", "mnth")).alias("month_label"),
                 F.avg(F.col("cnt").cast("double")).alias("avg_cnt"))
            .withColumn("avg_cnt_rounded", F.bround("avg_cnt", 0)))


def monthly_by_user_type(hours: DataFrame) -> DataFrame:
    df = hours.withColumn("month", F.trunc("dteday", "month"))
    return grouped_means(df, ["system_id", "month"],
                         {"avg_casual": "casual", "avg_registered": "registered"})


def hourly_demand(hours: DataFrame) -> DataFrame:
    return grouped_means(hours, ["system_id", "hr"], {"avg_cnt": "cnt"})


def hourly_by_day_type(hours: DataFrame, weekend_days: Iterable[int] = WEEKEND_DAYS) -> DataFrame:
    return grouped_means(with_day_type(hours, weekend_days),
                         ["system_id", "day_type", "hr"], {"avg_cnt": "cnt"})


def hourly_by_user_type(hours: DataFrame, weekend_days: Iterable[int] = WEEKEND_DAYS) -> DataFrame:
    return grouped_means(with_day_type(hours, weekend_days), ["system_id", "day_type", "hr"],
                         {"avg_casual": "casual", "avg_registered": "registered"})


def demand_by_weather(hours: DataFrame) -> DataFrame:
    means = grouped_means(hours, ["system_id", "weathersit"], {"avg_cnt": "cnt"})
    return means.select("system_id", "weathersit",
                        code_label("weathersit", WEATHER_LABELS).alias("weather"),
                        "avg_cnt", F.bround("avg_cnt", 0).alias("avg_cnt_rounded"))


def demand_by_season(hours: DataFrame) -> DataFrame:
    means = grouped_means(hours, ["system_id", "season"], {"avg_cnt": "cnt"})
    return means.select("system_id", "season",
                        code_label("season", SEASON_LABELS).alias("season_label"),
                        "avg_cnt", F.bround("avg_cnt", 0).alias("avg_cnt_rounded"))


def demand_by_holiday(hours: DataFrame) -> DataFrame:
    means = grouped_means(hours, ["system_id", "holiday"],
                          {"avg_registered": "registered", "avg_casual": "casual"},
                          rounded=["avg_registered", "avg_casual"])
    return means.select("system_id", "holiday",
                        code_label("holiday", HOLIDAY_LABELS).alias("holiday_label"),
                        "avg_registered", "avg_casual")


def labelled_hours(hours: DataFrame) -> DataFrame:
    """Code columns of each station-hour next to their labels."""
    return hours.select(
        "station_id", "dteday", "hr", "system_id",
        "weathersit", code_label("weathersit", WEATHER_LABELS).alias("weather_label"),
        "season", code_label("season", SEASON_LABELS).alias("season_label"),
        "holiday", code_label("holiday", HOLIDAY_LABELS).alias("holiday_label"),
        "cnt")


def system_overview(hours: DataFrame, systems: DataFrame) -> DataFrame:
    """Per rental system: stations, station-hours, demand and busiest hour.

    Pre-aggregates to (system, hour) and (system, station) before anything is
    combined, so the per-system step only sees a few thousand rows.
    """
    by_hour = (hours.filter(F.col("hr").isNotNull())
               .groupBy("system_id", "hr")
               .agg(F.sum("cnt").alias("s"), F.count("cnt").alias("n"),
                    F.count(F.lit(1)).alias("rows")))
    nulls_hr = (hours.filter(F.col("hr").isNull())
                .groupBy("system_id")
                .agg(F.sum("cnt").alias("s0"), F.count("cnt").alias("n0"),
                     F.count(F.lit(1)).alias("rows0")))
    per_system = by_hour.groupBy("system_id").agg(
        F.sum("rows").alias("station_hours_h"),
        F.sum("s").alias("total_h"), F.sum("n").alias("n_h"),
        F.max(F.struct((F.col("s") / F.col("n")).alias("mean"),
                       (-F.col("hr")).alias("neg_hr"))).alias("_peak"))
    stations = (hours.select("system_id", "station_id").distinct()
                .groupBy("system_id").agg(F.count(F.lit(1)).alias("stations")))
    joined = (systems.select("system_id", "system_code", "city")
              .join(per_system, "system_id", "left")
              .join(nulls_hr, "system_id", "left")
              .join(stations, "system_id", "left"))
    total = F.coalesce("total_h", F.lit(0)) + F.coalesce("s0", F.lit(0))
    n = F.coalesce("n_h", F.lit(0)) + F.coalesce("n0", F.lit(0))
    rows = F.coalesce("station_hours_h", F.lit(0)) + F.coalesce("rows0", F.lit(0))
    return joined.select(
        "system_id", "system_code", "city",
        F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"),
        rows.cast("bigint").alias("station_hours"),
        F.when(n > 0, total).cast("bigint").alias("total_cnt"),
        F.when(n > 0, total / n).alias("avg_cnt"),
        (-F.col("_peak.neg_hr")).cast("int").alias("peak_hr"))


def cleaned_hourly_by_day_type(hours: DataFrame, outlier: "F.Column",
                               weekend_days: Iterable[int]) -> DataFrame:
    """Hourly demand by day type over rows kept by an outlier predicate.

    ``removed`` counts the group's rows that the predicate drops.
    """
    df = with_day_type(hours, weekend_days).withColumn("_out", outlier)
    return (df.filter(F.col("system_id").isNotNull() & F.col("day_type").isNotNull()
                      & F.col("hr").isNotNull())
            .groupBy("system_id", "day_type", "hr")
            .agg(F.avg(F.when(~F.col("_out"), F.col("cnt").cast("double"))).alias("avg_cnt"),
                 F.count_if(F.col("_out")).alias("removed")))


def dashboard_charts(hours: DataFrame, weekend_days: Iterable[int] = WEEKEND_DAYS) -> DataFrame:
    """Points of every demand chart (``chart``, ``system_id``, ``x``, ``series``, ``value``), in one pass.

    All groupings are sets of one aggregation, so all charts show the same state. Points with
    a null key are left out, as in the single profiles; means of holidays are rounded as there.
    """
    keys = {"dteday": F.col("dteday"), "month": F.trunc("dteday", "month"), "season": F.col("season"),
            "weathersit": F.col("weathersit"), "holiday": F.col("holiday"), "hr": F.col("hr")}
    by = with_day_type(hours, weekend_days).filter(F.col("system_id").isNotNull()).select(
        "system_id", "day_type", *(x.alias(name) for name, x in keys.items()),
        *(F.col(name).cast("double").alias(name) for name in ("cnt", "casual", "registered")))
    sets = [[F.col("system_id"), F.col(name)] + ([F.col("day_type")] if name == "hr" else []) for name in keys]
    grouped = [F.col("system_id"), F.col("day_type"), *map(F.col, keys)]
    means = by.groupingSets(sets, *grouped).agg(
        *(F.avg(name).alias(f"avg_{name}") for name in ("cnt", "casual", "registered")))

    def point(chart: str, x: str, series: str | Column, value: str, digits: bool = False) -> Column:
        mean = F.col(f"avg_{value}")
        return F.when(F.col(x).isNotNull() & (F.col("day_type").isNotNull() if x == "hr" else F.lit(True)), F.struct(
            F.lit(chart).alias("chart"), F.col(x).cast("string").alias("x"),
            (F.lit(series) if isinstance(series, str) else series).alias("series"),
            (F.bround(mean, 0) if digits else mean).alias("value")))

    day_type = F.col("day_type")
    points = [*(point("daily", "dteday", user, user) for user in ("casual", "registered")), point("monthly", "month", "cnt", "cnt"),
              *(point("monthly_users", "month", user, user) for user in ("casual", "registered")),
              point("season", "season", "cnt", "cnt"), point("weather", "weathersit", "cnt", "cnt"),
              *(point("holiday", "holiday", user, user, True) for user in ("casual", "registered")),
              point("hourly", "hr", day_type, "cnt"),
              *(point(f"hourly_{user}", "hr", day_type, user) for user in ("casual", "registered"))]
    return (means.select("system_id", F.explode(F.array_compact(F.array(*points))).alias("p"))
            .select("p.chart", "system_id", "p.x", "p.series", "p.value"))
