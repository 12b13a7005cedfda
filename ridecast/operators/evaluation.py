"""Forecast evaluation: matching stored forecasts to actuals and scoring them.

Forecasts and hourly records are both fact-sized, so the match is a
shuffle join on the record id (unique per side after de-duplication: no
key skew). All scores are grouped means with partial aggregation; a run
holding most of the rows only makes its partial aggregates larger, never a
single task's input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.functions.columns import abs_error, pct_error
from ridecast.operators.splits import TEST, TRAIN, VALIDATION
from ridecast.schema import STATION_HOUR_KEY


def error_metrics(df: DataFrame, group_cols: Sequence[str], actual: str = "actual",
                  predicted: str = "predicted") -> DataFrame:
    """rows, MAE and MAPE (fraction, epsilon-floored denominator) per group."""
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(abs_error(actual, predicted)).alias("mae"),
        F.avg(pct_error(actual, predicted)).alias("mape"))


def unique_forecasts(forecasts: DataFrame) -> DataFrame:
    """Exact repeats of a forecast row count once.

    Copies share their forecast_id and so every other field, the record id
    included; de-duplicating on (instant, forecast_id) after clustering by
    instant is therefore the same as on forecast_id alone, but needs no
    exchange of its own, and the match on instant that follows reuses the
    same partitioning: forecasts are shuffled once, not twice.
    """
    return forecasts.repartition("instant").dropDuplicates(["instant", "forecast_id"])


def forecast_actuals(forecasts: DataFrame, clean: DataFrame) -> DataFrame:
    """Each unique forecast with the actual count and calendar of its record.

    Inner match on ``instant`` against validated records: forecasts of unknown
    or rejected records drop out, and a later correction of the station-hour
    does not replace the actual of the record the forecast names.
    """
    facts = clean.select("instant", "system_id", "station_id", "dteday", "hr",
                         F.col("cnt").alias("actual"))
    return (unique_forecasts(forecasts).join(facts, "instant", "inner")
            .select("forecast_id", "run_id", "instant", "system_id", "station_id", "dteday",
                    "hr", "actual", "predicted", "issued_at"))


def scored(matched: DataFrame) -> DataFrame:
    """Matched forecasts with a prediction (null predictions are not scored)."""
    return matched.filter(F.col("predicted").isNotNull())


def regression_metrics(matched: DataFrame) -> DataFrame:
    return error_metrics(scored(matched), ["run_id"])


def daily_backtest(matched: DataFrame, start_date=None, end_date=None) -> DataFrame:
    df = scored(matched)
    if start_date is not None and end_date is not None:
        df = df.filter(F.col("dteday").between(F.lit(start_date).cast("date"),
                                               F.lit(end_date).cast("date")))
    return (df.groupBy("run_id", F.col("dteday").alias("date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg(F.col("actual").cast("double")).alias("avg_actual"),
                 F.avg("predicted").alias("avg_predicted")))


def unpivot_series(daily: DataFrame) -> DataFrame:
    """(run_id, date, 'Real'/'Predicted', value) rows; nulls kept."""
    return daily.select(
        "run_id", "date",
        F.col("avg_actual").alias("Real"), F.col("avg_predicted").alias("Predicted"),
    ).unpivot(["run_id", "date"], ["Real", "Predicted"], "type", "value")


def error_by_hour(matched: DataFrame) -> DataFrame:
    return scored(matched).groupBy("run_id", "hr").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(abs_error("actual", "predicted")).alias("mae"),
        F.avg(F.col("predicted") - F.col("actual")).alias("bias"))


def system_backtest(matched: DataFrame) -> DataFrame:
    return scored(matched).groupBy("run_id", "system_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("actual").alias("total_actual"),
        F.sum("predicted").alias("total_predicted"),
        F.avg(abs_error("actual", "predicted")).alias("mae"),
        F.avg(pct_error("actual", "predicted")).alias("mape"))


def stored_model_comparison(matched: DataFrame, runs: DataFrame,
                            run_ids: Sequence[int] | None = None) -> DataFrame:
    """Score runs on the records every listed run forecast, ranked by MAE."""
    listed = runs if run_ids is None else runs.filter(F.col("run_id").isin(list(run_ids)))
    n_runs = listed.count()
    # Run ids number a handful: broadcast (after the size check), so a run
    # holding most forecasts never becomes one shuffle partition.
    df = scored(matched).join(listed.select("run_id"), "run_id", "left_semi")
    common = (df.groupBy("instant").agg(F.count_distinct("run_id").alias("k"))
              .filter(F.col("k") == n_runs).select("instant"))
    metrics = error_metrics(df.join(common, "instant", "left_semi"), ["run_id"])
    # ``metrics`` has one row per run: an unpartitioned rank over it is cheap.
    order = Window.orderBy(F.col("mae").asc_nulls_last(), F.col("run_id"))
    return (metrics.join(listed.select("run_id", "model_name", "feature_set", "target"),
                         "run_id")
            .select("run_id", "model_name", "feature_set", "target", "rows", "mae", "mape")
            .withColumn("rank", F.row_number().over(order)))


def forecast_quality(forecasts: DataFrame, valid_instants: DataFrame) -> DataFrame:
    """Per run: delivered rows, exact repeats, orphans, null and negative predictions."""
    delivered = forecasts.groupBy("run_id").agg(F.count(F.lit(1)).alias("delivered"))
    known = valid_instants.select("instant").withColumn("_known", F.lit(True))
    uniq = unique_forecasts(forecasts).join(known, "instant", "left")
    per_run = uniq.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_known").isNull()).alias("orphans"),
        F.count_if(F.col("predicted").isNull()).alias("null_predicted"),
        F.count_if(F.col("predicted") < 0).alias("negative_predicted"))
    return delivered.join(per_run, "run_id", "left").select(
        "run_id", "delivered",
        (F.col("delivered") - F.coalesce("distinct_rows", F.lit(0))).alias("repeats"),
        F.coalesce("orphans", F.lit(0)).alias("orphans"),
        F.coalesce("null_predicted", F.lit(0)).alias("null_predicted"),
        F.coalesce("negative_predicted", F.lit(0)).alias("negative_predicted"))


def cumulative_importance(importances: DataFrame, threshold: Column) -> DataFrame:
    """Per run: features by importance (desc, then name), running sum, selection.

    The running sum is exact on the 4-decimal values (decimal arithmetic), so
    a feature landing exactly on the threshold is selected. ``threshold`` is
    a column expression, allowing per-run thresholds.
    """
    w = (Window.partitionBy("run_id")
         .orderBy(F.col("importance").desc(), F.col("feature").asc()))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    imp = F.col("importance").cast("decimal(18,4)")
    out = importances.withColumn("position", F.row_number().over(w).cast("int"))
    out = out.withColumn("_cum", F.sum(imp).over(running))
    return out.select(
        "run_id", "feature", "importance", "position",
        F.col("_cum").cast("double").alias("cumulative"),
        (F.col("_cum") <= threshold.cast("decimal(18,6)")).alias("selected"))


def hour_mean_baseline_metrics(split_df: DataFrame) -> DataFrame:
    """Score the per-(system, hour) train mean on validation and test rows."""
    base = (split_df.filter(F.col("split") == TRAIN)
            .groupBy("system_id", "hr").agg(F.avg(F.col("cnt").cast("double")).alias("baseline")))
    rows = split_df.filter(F.col("split").isin(VALIDATION, TEST))
    joined = rows.join(base, ["system_id", "hr"], "inner")
    return error_metrics(joined, ["split"], actual="cnt", predicted="baseline")


def weekly_drift(matched: DataFrame) -> DataFrame:
    """Per run and week: MAE, MAPE and the MAE change since the run's first week.

    Weeks start on Monday. The first week is the earliest week in which the
    run has scored forecasts; a rising ``mae_change`` flags a stored model
    that degrades as its forecasts reach further from its training data.
    The window runs over the weekly aggregate (one row per run and week),
    never over forecast rows.
    """
    week = F.to_date(F.date_trunc("week", F.col("dteday")))
    weekly = error_metrics(scored(matched).withColumn("week", week), ["run_id", "week"])
    w = Window.partitionBy("run_id").orderBy("week")
    return (weekly
            .withColumn("first_week", F.first("week").over(w))
            .withColumn("first_week_mae", F.first("mae").over(w))
            .select("run_id", "week", "rows", "mae", "mape", "first_week", "first_week_mae",
                    (F.col("mae") - F.col("first_week_mae")).alias("mae_change")))


def forecasts_in_force(matched: DataFrame, current: DataFrame) -> DataFrame:
    """Per station-hour: the newest forecast issued by the time it began, whichever run made it.

    A forecast belongs to the station-hour of the record it names, whichever version that is;
    ``actual`` is the current count, corrections included. Later forecasts change nothing.
    """
    begins = F.timestamp_seconds(F.unix_date("dteday").cast("bigint") * 86400 + F.col("hr") * 3600)
    known = matched.filter(F.col("predicted").isNotNull() & ~F.isnan("predicted") & (F.col("issued_at") <= begins))
    newest = known.groupBy(*STATION_HOUR_KEY).agg(
        F.max(F.struct("issued_at", "forecast_id", "run_id", "predicted")).alias("newest"))
    return newest.join(current.select(*STATION_HOUR_KEY, F.col("cnt").alias("actual")), STATION_HOUR_KEY).select(
        *STATION_HOUR_KEY, "newest.forecast_id", "newest.run_id", "newest.issued_at", "newest.predicted", "actual")


def forecast_coverage(runs: DataFrame, matched: DataFrame, current: DataFrame) -> DataFrame:
    """Per run: current station-hours in its covered dates, and how many of them it forecast.

    A run's dates are listed and meet the station-hours by date, already counted by station
    and day. A station-hour with several forecasts counts once.
    """
    days = runs.filter(F.col("covers_from") <= F.col("covers_to")).select(
        "run_id", F.explode(F.sequence("covers_from", "covers_to")).alias("dteday"))
    expected = days.join(current.groupBy("station_id", "dteday").agg(F.count(F.lit(1)).alias("hours")), "dteday")
    known = matched.filter(F.col("predicted").isNotNull() & ~F.isnan("predicted"))
    made = (known.select("run_id", *STATION_HOUR_KEY).distinct().groupBy("run_id", "station_id", "dteday")
            .agg(F.count(F.lit(1)).alias("made")))
    has_any = F.col("made") > 0
    per_run = expected.join(made, ["run_id", "station_id", "dteday"], "left").groupBy("run_id").agg(
        F.sum("hours").alias("hours"), F.sum("made").alias("made"),
        (F.count_distinct("station_id") - F.count_distinct(F.when(has_any, F.col("station_id")))).alias("stations"),
        (F.count_distinct("dteday") - F.count_distinct(F.when(has_any, F.col("dteday")))).alias("days"))
    return runs.select("run_id").join(per_run, "run_id", "left").select(
        "run_id", F.coalesce("hours", F.lit(0)).alias("station_hours"), F.coalesce("made", F.lit(0)).alias("forecast_hours"),
        (F.coalesce("made", F.lit(0)) / F.col("hours")).alias("share"),
        F.coalesce("stations", F.lit(0)).alias("skipped_stations"), F.coalesce("days", F.lit(0)).alias("skipped_days"))
