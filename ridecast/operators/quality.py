"""Data-quality profiling and column statistics.

Every statistic over k columns is computed in ONE aggregation pass that
returns one row (partial aggregates per partition, a single tiny final
merge), then reshaped to one row per column with ``stack``. No operator
here explodes the fact rows except :func:`category_counts` and
:func:`exact_quantiles`, whose per-value counts are combined map-side before
the shuffle.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.functions.columns import sample_skewness
from ridecast.sources.sinks import materialize


def _stack(df: DataFrame, names: Sequence[str], fields: Sequence[str],
           name_col: str = "column") -> DataFrame:
    """Reshape one wide row (``<field>__<name>`` columns) to one row per name."""
    parts = []
    for n in names:
        parts.append(f"'{n}'")
        parts += [f"`{f}__{n}`" for f in fields]
    cols = ", ".join([name_col] + list(fields))
    return df.selectExpr(f"stack({len(names)}, {', '.join(parts)}) AS ({cols})")


def is_missing(df: DataFrame, c: str) -> Column:
    """Null, or NaN in a floating column; empty text is not missing."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def missing_fraction(df: DataFrame) -> DataFrame:
    """Missing values and their fraction of all rows, per column."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(is_missing(df, c)).alias(f"missing__{c}") for c in names]
    parts = []
    for n in names:
        parts += [f"'{n}'", f"`missing__{n}`"]
    return (df.agg(*aggs)
            .selectExpr(f"stack({len(names)}, {', '.join(parts)}) AS (column, missing)",
                        "__rows")
            .select("column", "missing",
                    F.try_divide(F.col("missing").cast("double"), F.col("__rows"))
                    .alias("missing_fraction")))


def table_info(df: DataFrame) -> DataFrame:
    """Declared type and non-null count per column, with the table's row count."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(F.col(c)).alias(f"non_null__{c}") for c in names]
    parts = []
    for n in names:
        parts += [f"'{n}'", f"'{df.schema[n].dataType.simpleString()}'", f"`non_null__{n}`"]
    return df.agg(*aggs).selectExpr(
        f"stack({len(names)}, {', '.join(parts)}) AS (column, data_type, non_null)",
        "__rows AS rows")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Integer and floating columns, minus ``exclude`` (decimals count too)."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)]


def numeric_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean of each column, rounded half to even at 2 decimals."""
    wide = df.agg(*[F.bround(F.avg(F.col(c).cast("double")), 2).alias(f"mean__{c}")
                    for c in columns])
    return _stack(wide, columns, ["mean"])


def exact_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]) -> dict[str, list[float | None]]:
    """Quantiles of each column by linear interpolation between closest ranks; None without values.

    Every distinct value is counted once, and the counts are sorted over all tasks. A range of
    them knows how many values lie before it, so each rank is found in one range and no task
    holds all distinct values of a column. Only the values at the wanted ranks are fetched.
    """
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    counts = (df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column, value)").filter("value IS NOT NULL")
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    ranges = materialize(counts.orderBy("column", "value")
                         .withColumn("part", F.shiftright(F.monotonically_increasing_id(), 33)), "value_counts")
    sizes = ranges.groupBy("column", "part").agg(F.sum("n").alias("rows")).collect()  # one number for each column and task
    total = {c: sum(r["rows"] for r in sizes if r["column"] == c) for c in columns}
    wanted, found = {}, {}
    for c in columns:
        at = [p * (total[c] - 1) for p in probabilities] if total[c] else []
        ranks = sorted({r for x in at for r in (math.floor(x), math.ceil(x))})
        before = 0
        for row in sorted((r for r in sizes if r["column"] == c), key=lambda r: r["part"]):
            inside = [r - before for r in ranks if before <= r < before + row["rows"]]
            if inside:
                wanted[c, row["part"]] = before, inside
            before += row["rows"]
    if wanted:
        up_to = F.sum("n").over(Window.partitionBy("column", "part").orderBy("value")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        chosen = functools.reduce(or_, ((F.col("column") == c) & (F.col("part") == part) for c, part in wanted))
        running = ranges.filter(chosen).withColumn("up_to", up_to)
        hits = functools.reduce(or_, ((F.col("column") == c) & (F.col("part") == part) & (F.col("up_to") > r) & (F.col("up_to") - F.col("n") <= r)
                                      for (c, part), (_, inside) in wanted.items() for r in inside))
        for row in running.filter(hits).collect():
            before, inside = wanted[row["column"], row["part"]]
            for r in inside:
                if row["up_to"] - row["n"] <= r < row["up_to"]:
                    found[row["column"], before + r] = row["value"]

    def between(c: str, x: float) -> float:
        low, high = found[c, math.floor(x)], found[c, math.ceil(x)]
        return low if low == high else low + (x - math.floor(x)) * (high - low)
    return {c: [between(c, p * (total[c] - 1)) if total[c] else None for p in probabilities] for c in columns}


def describe(df: DataFrame, columns: Sequence[str], digits: int = 2) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation), max."""
    quartiles = exact_quantiles(df, columns, (0.25, 0.5, 0.75))
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"count__{c}"),
            F.bround(F.avg(x), digits).alias(f"mean__{c}"),
            F.bround(F.stddev_samp(x), digits).alias(f"std__{c}"),
            F.bround(F.min(x), digits).alias(f"min__{c}"),
            *(F.bround(F.lit(q).cast("double"), digits).alias(f"{name}__{c}")
              for name, q in zip(("q25", "q50", "q75"), quartiles[c])),
            F.bround(F.max(x), digits).alias(f"max__{c}"),
        ]
    wide = df.agg(*aggs)
    return _stack(wide, columns, ["count", "mean", "std", "min", "q25", "q50", "q75", "max"])


def box_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Quartiles, Tukey whiskers (1.5 IQR) and count of points outside them.

    Quartiles come first, as literals; then the whiskers and outside counts as conditional
    min/max/count in one pass.
    """
    quartiles = exact_quantiles(df, columns, (0.25, 0.5, 0.75))
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        q1, med, q3 = quartiles[c]
        if q1 is None:
            aggs += [F.lit(None).cast("double").alias(f"{k}__{c}")
                     for k in ("q1", "median", "q3", "lower_whisker", "upper_whisker")]
            aggs.append(F.lit(0).cast("long").alias(f"outside__{c}"))
            continue
        iqr = q3 - q1
        lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        aggs += [
            F.lit(q1).alias(f"q1__{c}"), F.lit(med).alias(f"median__{c}"),
            F.lit(q3).alias(f"q3__{c}"),
            F.min(F.when(x >= lo, x)).alias(f"lower_whisker__{c}"),
            F.max(F.when(x <= hi, x)).alias(f"upper_whisker__{c}"),
            F.count_if((x < lo) | (x > hi)).alias(f"outside__{c}"),
        ]
    wide = df.agg(*aggs)
    return _stack(wide, columns,
                  ["q1", "median", "q3", "lower_whisker", "upper_whisker", "outside"])


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column, non-null value) of coded integer columns."""
    parts = ", ".join(f"'{c}', CAST(`{c}` AS INT)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {parts}) AS (column, value)")
    return (long.filter(F.col("value").isNotNull())
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Equal-width bins between each column's min and max, last bin closed.

    Pass one fetches min and max (one row); pass two counts every bin of every
    column as ``count_if`` aggregates in a single scan, so empty bins appear
    with 0 and nothing is exploded or shuffled.
    """
    bounds = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo__{c}") for c in columns],
                    *[F.max(F.col(c).cast("double")).alias(f"hi__{c}") for c in columns]).first()
    aggs, rows_spec = [], []
    for c in columns:
        lo, hi = bounds[f"lo__{c}"], bounds[f"hi__{c}"]
        if lo is None:
            continue
        x = F.col(c).cast("double")
        if hi == lo:
            aggs.append(F.count(x).alias(f"{c}__1"))
            rows_spec.append((c, 1, lo, hi))
            continue
        width = (hi - lo) / bins
        for b in range(1, bins + 1):
            b_lo = lo + (b - 1) * width
            b_hi = hi if b == bins else lo + b * width
            upper = (x <= F.lit(hi)) if b == bins else (x < F.lit(b_hi))
            aggs.append(F.count_if((x >= F.lit(b_lo)) & upper).alias(f"{c}__{b}"))
            rows_spec.append((c, b, b_lo, b_hi))
    schema = "column string, bin int, bin_lo double, bin_hi double, rows bigint"
    if not aggs:
        return df.sparkSession.createDataFrame([], schema)
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"'{c}', {b}, CAST({lo!r} AS DOUBLE), CAST({hi!r} AS DOUBLE), `{c}__{b}`"
        for c, b, lo, hi in rows_spec)
    return wide.selectExpr(
        f"stack({len(rows_spec)}, {parts}) AS (column, bin, bin_lo, bin_hi, rows)")


def skewness_screen(df: DataFrame, columns: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Columns whose bias-corrected sample skewness exceeds ``threshold``."""
    wide = df.agg(*[sample_skewness(F.col(c).cast("double")).alias(f"skewness__{c}")
                    for c in columns])
    return _stack(wide, columns, ["skewness"]).filter(F.col("skewness") > threshold)


def approx_quantiles(df: DataFrame, group: str, value: str, probabilities: Sequence[float],
                     relative_error: float = 0.001) -> DataFrame:
    """Approximate quantiles per group with a bounded-memory sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary of fixed size per
    group (accuracy 1/relative_error) instead of buffering values, so a group
    holding a third of all rows costs the same memory as a small one.
    """
    accuracy = int(round(1.0 / relative_error))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    q = (df.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
         .groupBy(group)
         .agg(F.percentile_approx(F.col(value), probs, accuracy).alias("_q")))
    pairs = F.arrays_zip(probs.alias("p"), F.col("_q").alias("value"))
    return (q.select(group, F.explode(pairs).alias("_z"))
            .select(group, F.col("_z.p").alias("p"), F.col("_z.value").alias("value")))


def station_coverage(current: DataFrame) -> DataFrame:
    """Share of station-hours present per rental system and calendar month.

    A station counts for a month when it reported at least once in it; each
    such station is expected to report every hour of every day of the month.
    ``zero_demand_hours`` counts present hours with no rentals, so a report
    can tell a missing hour (no row) from a quiet one (a row with cnt = 0).

    The distinct-station count is planned as a two-level aggregate on
    (system, month, station) first, so a system holding most stations is
    still spread over many tasks before the final per-system merge.
    """
    month = F.trunc("dteday", "month")
    per_month = (current.filter(F.col("dteday").isNotNull())
                 .groupBy("system_id", month.alias("month"))
                 .agg(F.count_distinct("station_id").alias("stations"),
                      F.count(F.lit(1)).alias("station_hours"),
                      F.count_if(F.col("cnt") == 0).alias("zero_demand_hours")))
    expected = (F.col("stations").cast("bigint") * F.dayofmonth(F.last_day("month")) * 24)
    return per_month.select(
        "system_id", "month", "stations", "station_hours",
        expected.alias("expected_station_hours"),
        (F.col("station_hours") / expected).alias("coverage"),
        "zero_demand_hours")


def delivery_delays(records: DataFrame, event_end_seconds: Column, allowance_hours: float,
                    probabilities: Sequence[float], relative_error: float = 0.001) -> DataFrame:
    """How late records reach the feed, per rental system.

    The delay of a record is the time from the end of the hour it describes
    to its ``loaded_at``, in hours. Reports the record count, how many came
    after ``allowance_hours`` (and their share), approximate delay quantiles
    and the largest delay. Quantiles use a fixed-size sketch per system, so a
    system holding most records needs no more memory than a small one, and
    the whole report is one partially aggregated pass.
    """
    accuracy = int(round(1.0 / relative_error))
    # Microsecond arithmetic: whole-second truncation would shift records
    # loaded within a second after the allowance to the on-time side.
    delay = ((F.unix_micros(F.col("loaded_at")) - event_end_seconds * 1_000_000)
             / 3_600_000_000.0)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    per_system = (records.select("system_id", delay.alias("delay_hours"))
                  .filter(F.col("delay_hours").isNotNull())
                  .groupBy("system_id")
                  .agg(F.count(F.lit(1)).alias("records"),
                       F.count_if(F.col("delay_hours") > allowance_hours).alias("late_records"),
                       F.percentile_approx("delay_hours", probs, accuracy).alias("_q"),
                       F.max("delay_hours").alias("max_delay_hours")))
    quantiles = [F.col("_q")[i].alias(f"p{int(round(p * 100))}_delay_hours")
                 for i, p in enumerate(probabilities)]
    return per_system.select(
        "system_id", "records", "late_records",
        (F.col("late_records") / F.col("records")).alias("late_share"),
        *quantiles, "max_delay_hours")
