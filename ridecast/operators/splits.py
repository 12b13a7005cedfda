"""Holdout selection and the chronological train/validation/test split.

The split is positional: after removing the holdout, the first
floor(n * (1 - val_ratio)) rows in (dteday, hr, station_id) order are train
and the rest validation. A global ``row_number`` would funnel every row
through one task, so instead:

1. count rows per (dteday, hr) — a table bounded by the number of hours;
2. a running total over that small table finds the single hour holding the
   cut, and how many of its rows still belong to train;
3. within that one hour, the station id at the cut is looked up;
4. every row is then labelled by comparing its key with those literals, a
   narrow projection with no shuffle of the fact rows.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAIN, VALIDATION, TEST = "train", "validation", "test"


@dataclass(frozen=True)
class HoldoutRule:
    """Holdout = year ``test_year`` from month ``test_month_start`` on, or,
    when ``cutoff_date`` is given, every date on or after it."""
    test_year: int = 1
    test_month_start: int = 11
    cutoff_date: _dt.date | str | None = None

    def predicate(self) -> Column:
        if self.cutoff_date is not None:
            return F.coalesce(F.col("dteday") >= F.lit(self.cutoff_date).cast("date"),
                              F.lit(False))
        return F.coalesce((F.col("yr") == self.test_year)
                          & (F.col("mnth") >= self.test_month_start), F.lit(False))


def calendar_holdout(hours: DataFrame, rule: HoldoutRule = HoldoutRule()) -> DataFrame:
    return hours.filter(rule.predicate())


def exclude_holdout(hours: DataFrame, rule: HoldoutRule = HoldoutRule()) -> DataFrame:
    """Rows not in the holdout; rows whose calendar is unknown are kept."""
    return hours.filter(~rule.predicate())


def date_range(hours: DataFrame, start_date, end_date, column: str = "dteday") -> DataFrame:
    """Rows whose date lies in [start_date, end_date]; null dates never match."""
    return hours.filter(F.col(column).between(F.lit(start_date).cast("date"),
                                              F.lit(end_date).cast("date")))


def chronological_split(hours: DataFrame, rule: HoldoutRule = HoldoutRule(),
                        val_ratio: float = 0.2) -> DataFrame:
    """Add ``split``: 'test' for the holdout, else 'train' then 'validation' in time order."""
    holdout = rule.predicate()
    rest = hours.filter(~holdout)
    per_hour = rest.groupBy("dteday", "hr").agg(F.count(F.lit(1)).alias("n"))
    running = Window.orderBy("dteday", "hr").rowsBetween(Window.unboundedPreceding, -1)
    # ``per_hour`` has one row per distinct hour of the calendar, not per fact
    # row, so an unpartitioned running total over it is cheap.
    cum = per_hour.withColumn("before", F.coalesce(F.sum("n").over(running), F.lit(0)))
    total = per_hour.agg(F.sum("n").alias("n")).first()["n"] or 0
    cut = int(total * (1.0 - val_ratio))
    if cut <= 0:
        in_train = F.lit(False)
    elif cut >= total:
        in_train = F.lit(True)
    else:
        b = (cum.filter((F.col("before") < cut) & (F.col("before") + F.col("n") >= cut))
             .select("dteday", "hr", "before").first())
        k = cut - b["before"]
        # k-th smallest station of the boundary hour: at most one row per station.
        station = (rest.filter((F.col("dteday") == F.lit(b["dteday"])) & (F.col("hr") == b["hr"]))
                   .select("station_id")
                   .withColumn("pos", F.row_number().over(Window.orderBy("station_id")))
                   .filter(F.col("pos") == k).first()["station_id"])
        d, h = F.lit(b["dteday"]), F.lit(b["hr"])
        in_train = ((F.col("dteday") < d)
                    | ((F.col("dteday") == d) & (F.col("hr") < h))
                    | ((F.col("dteday") == d) & (F.col("hr") == h)
                       & (F.col("station_id") <= F.lit(station))))
    split = (F.when(holdout, F.lit(TEST))
             .when(in_train, F.lit(TRAIN))
             .otherwise(F.lit(VALIDATION)))
    return hours.withColumn("split", split)


def split_sizes(split_df: DataFrame) -> DataFrame:
    """Rows per split and their share of all rows."""
    counts = split_df.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    # ``counts`` holds at most three rows.
    return counts.withColumn("share", F.col("rows") / total)
