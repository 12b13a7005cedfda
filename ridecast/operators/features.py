"""Row-wise feature engineering on station-hour tables.

Every transform is a projection of built-in expressions, so chains of them
collapse into one codegen'd stage with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.functions import columns as C
from ridecast.schema import WEEKEND_DAYS

# Rush hours of the two feature presets: the study used 7-9 and 16-18, the
# serving application 7-9 and 17-19.
STUDY_RUSH_HOURS = (7, 8, 9, 16, 17, 18)
SERVING_RUSH_HOURS = (7, 8, 9, 17, 18, 19)

# Cycle lengths per encoded column. The study divides hours by 23 and
# weekdays by 6 (so 0 and 23, and Sunday and Saturday, coincide); serving
# uses a 24-hour cycle.
STUDY_PERIODS = {"hr": 23, "season": 4, "weekday": 6}
SERVING_PERIODS = {"hr": 24, "season": 4}

# Columns each preset removes from the feature set.
STUDY_LEAKAGE = ("instant", "dteday", "casual", "registered", "atemp", "mnth")
SERVING_LEAKAGE = ("instant", "dteday", "casual", "registered", "atemp")


def add_day_type(df: DataFrame, weekend_days: Iterable[int] = WEEKEND_DAYS) -> DataFrame:
    return df.withColumn("day_type", C.day_type("weekday", weekend_days))


def add_daylight_period(df: DataFrame, hour: str = "hr",
                        output: str = "daylight_period") -> DataFrame:
    return df.withColumn(output, C.daylight_period(hour))


def add_daylight_label_from_cyclic(df: DataFrame, sin_col: str = "hr_sin",
                                   cos_col: str = "hr_cos",
                                   output: str = "daylight_period") -> DataFrame:
    """Label from a period-24 encoded hour: morning/afternoon/evening/night."""
    return df.withColumn(output, C.daylight_label(C.hour_from_cyclic(sin_col, cos_col)))


def add_rush_hour(df: DataFrame, hours: Iterable[int] = SERVING_RUSH_HOURS,
                  hour: str = "hr") -> DataFrame:
    return df.withColumn("rush_hour", C.in_hours_flag(hour, hours))


def add_cyclic(df: DataFrame, periods: Mapping[str, float], drop_source: bool = False) -> DataFrame:
    """Add ``<c>_sin`` and ``<c>_cos`` of 2*pi*x/period for each column."""
    new = {}
    for c, period in periods.items():
        s, co = C.cyclic_pair(c, period)
        new[f"{c}_sin"] = s
        new[f"{c}_cos"] = co
    out = df.withColumns(new)
    return out.drop(*periods.keys()) if drop_source else out


def add_weather_interactions(df: DataFrame) -> DataFrame:
    """Pairwise sums (not products) of temperature, humidity and wind speed."""
    return df.withColumns({
        "temp_hum": F.col("temp") + F.col("hum"),
        "temp_windspeed": F.col("temp") + F.col("windspeed"),
        "hum_windspeed": F.col("hum") + F.col("windspeed"),
    })


def replace_with_log(df: DataFrame, column: str = "windspeed") -> DataFrame:
    """Replace a column by ``<column>_log`` = ln(1 + x) (null out of domain)."""
    return df.withColumn(f"{column}_log", C.log1p_or_null(column)).drop(column)


def drop_leakage(df: DataFrame, removed: Iterable[str], keep: Iterable[str] = ()) -> DataFrame:
    """Drop identifier/date/user-split columns, keeping the listed ones."""
    keep = set(keep)
    return df.drop(*[c for c in removed if c in df.columns and c not in keep])
