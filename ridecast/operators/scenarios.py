"""What-if requests: normalise hand-typed labels, validate, build model rows.

All label matching is a lookup in small fixed maps built from the data
dictionary (a handful of entries), so it runs as a JVM map lookup per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.functions.columns import label_code, nan_to_null, squeeze_spaces
from ridecast.schema import DAY_TYPE_LABELS, SEASON_LABELS, WEATHER_LABELS

# First calendar year of the hourly data; ``yr`` counts years from it.
BASE_YEAR = 2011


def canonical_label(column: str, labels: Sequence[str]):
    """Match a hand-typed label case-insensitively after space clean-up."""
    pairs = []
    for label in labels:
        pairs += [F.lit(label.lower()), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), F.lower(squeeze_spaces(column)))


def scenario_intake(scenarios: DataFrame) -> DataFrame:
    """Canonical labels, NaN-free measures, and the first failing check."""
    df = scenarios.select(
        "scenario_id", "system_id", "scenario_date", "hour",
        canonical_label("season", list(SEASON_LABELS.values())).alias("season"),
        canonical_label("day_type", DAY_TYPE_LABELS).alias("day_type"),
        canonical_label("weather", list(WEATHER_LABELS.values())).alias("weather"),
        nan_to_null("temp").alias("temp"),
        nan_to_null("hum").alias("hum"),
        nan_to_null("windspeed").alias("windspeed"),
    )

    def bad_measure(c: str):
        return F.col(c).isNull() | (F.col(c) < 0) | (F.col(c) > 1)

    reason = (F.when(F.col("scenario_date").isNull(), F.lit("missing_date"))
              .when(F.col("hour").isNull() | (F.col("hour") < 0) | (F.col("hour") > 23),
                    F.lit("bad_hour"))
              .when(F.col("season").isNull() | F.col("day_type").isNull()
                    | F.col("weather").isNull(), F.lit("bad_label"))
              .when(bad_measure("temp") | bad_measure("hum") | bad_measure("windspeed"),
                    F.lit("bad_measure")))
    return df.withColumn("reason", reason).select(
        "scenario_id", "system_id", "scenario_date", "hour", "season", "day_type", "weather",
        "temp", "hum", "windspeed", F.col("reason").isNull().alias("valid"), "reason")


def label_lookup(intake: DataFrame) -> DataFrame:
    """Codes of the canonical weather and season labels (unknown: null)."""
    return intake.select(
        "scenario_id", "weather", label_code("weather", WEATHER_LABELS).alias("weathersit"),
        "season", label_code("season", SEASON_LABELS).alias("season_code"))


def scenario_features(intake: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Model input rows of valid requests; calendar codes come from the date.

    Weekday counts from Sunday = 0. Labels win over the date: the season and
    weather codes come from the request's labels.
    """
    valid = intake.filter(F.col("valid"))
    day = F.col("day_type")
    return valid.select(
        "scenario_id", "system_id",
        (F.year("scenario_date") - base_year).cast("int").alias("yr"),
        F.month("scenario_date").cast("int").alias("mnth"),
        (F.dayofweek("scenario_date") - 1).cast("int").alias("weekday"),
        F.col("hour").cast("int").alias("hr"),
        label_code("season", SEASON_LABELS).cast("int").alias("season"),
        F.when(day == "Holiday", 1).otherwise(0).cast("int").alias("holiday"),
        F.when(day == "Working Day", 1).otherwise(0).cast("int").alias("workingday"),
        label_code("weather", WEATHER_LABELS).cast("int").alias("weathersit"),
        "temp", "hum", "windspeed")


def align_features(df: DataFrame, reference: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Exactly the reference's columns, order and types (plus ``keep`` ids first).

    Missing columns are added as 0 of the reference type, extra ones dropped,
    existing nulls kept.
    """
    present = set(df.columns)
    cols = [F.col(k) for k in keep]
    for field in reference.fields:
        if field.name in keep:
            continue
        src = F.col(field.name) if field.name in present else F.lit(0)
        cols.append(src.cast(field.dataType).alias(field.name))
    return df.select(*cols)
