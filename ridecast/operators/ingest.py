"""Validate, de-duplicate and merge the raw hourly feed.

The feed repeats some deliveries (same record id, later ``loaded_at``) and
sends corrections of a station-hour as new records. Validation rejects
records whose date text is not a real date or whose hour is outside 0-23.
The *clean hours* hold one row per valid record, taken from its earliest
delivery; the *current hours* hold one row per station-hour: the version
delivered last.

Plan: one exchange on the record id picks each record's earliest delivery
(only deliveries sharing id and ``loaded_at`` are guaranteed to be copies,
so the values must come from that delivery), and one exchange on the
station-hour key merges versions. Both keys are narrow, at most a handful
of rows per key, so neither step is exposed to the skew between rental
systems.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.functions.columns import nan_to_null, parse_feed_date
from ridecast.schema import CURRENT_HOURS_COLUMNS, HOURLY_COLUMNS, STATION_HOUR_KEY

BAD_DATE = "bad_date"
BAD_HOUR = "bad_hour"


def rejection_reason(parsed_date: Column, raw_hr: Column) -> Column:
    """First validation rule a record breaks, or null when it is valid."""
    return (F.when(parsed_date.isNull(), F.lit(BAD_DATE))
            .when(raw_hr.isNull() | (raw_hr < 0) | (raw_hr > 23), F.lit(BAD_HOUR)))


def validate_feed(raw: DataFrame) -> DataFrame:
    """Type and check each delivered row; never drops a row.

    Adds ``raw_dteday`` (the text as delivered) and ``reason`` (null when
    valid). ``dteday`` becomes a DATE, weather codes outside 1-4 and NaN
    measurements become null, and the free-text ``feed_note`` is dropped
    before anything is shuffled.
    """
    typed = raw.select(
        "instant", "system_id", "station_id",
        parse_feed_date("dteday").alias("dteday"),
        "season", "yr", "mnth", "hr", "holiday", "weekday", "workingday",
        F.when(F.col("weathersit").between(1, 4), F.col("weathersit")).alias("weathersit"),
        nan_to_null("temp").alias("temp"),
        nan_to_null("atemp").alias("atemp"),
        nan_to_null("hum").alias("hum"),
        nan_to_null("windspeed").alias("windspeed"),
        "casual", "registered", "cnt", "loaded_at",
        F.col("dteday").alias("raw_dteday"),
    )
    return typed.withColumn("reason", rejection_reason(F.col("dteday"), F.col("hr")))


def _earliest_delivery(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per ``keys``: the values of the earliest-loaded delivery."""
    rest = [c for c in columns if c not in keys and c != "loaded_at"]
    first = F.min(F.struct(F.col("loaded_at"), *[F.col(c) for c in rest])).alias("_d")
    return df.groupBy(*keys).agg(first).select(
        *keys, *[F.col(f"_d.{c}").alias(c) for c in ["loaded_at"] + rest])


def first_deliveries(validated: DataFrame) -> DataFrame:
    """Each record's earliest delivery, valid or not (one row per instant).

    Rows are dealt by record first: few are repeats, so combining them before the exchange
    would sort every file's rows whole and save next to nothing.
    """
    cols = validated.columns
    return _earliest_delivery(validated.repartition("instant"), ["instant"], cols).select(*cols)


def valid_records(records: DataFrame) -> DataFrame:
    """The valid rows of :func:`first_deliveries`, as clean hourly records."""
    return records.filter(F.col("reason").isNull()).select(*HOURLY_COLUMNS)


def rejected_records(records: DataFrame) -> DataFrame:
    """The rejected rows of :func:`first_deliveries`, as quarantine rows."""
    return records.filter(F.col("reason").isNotNull()).select(
        "instant", "station_id", "raw_dteday", F.col("hr").alias("raw_hr"), "reason",
        "loaded_at")


def clean_hours(validated: DataFrame) -> DataFrame:
    """Valid records, one per instant (its earliest delivery)."""
    return (first_deliveries(validated.drop("raw_dteday"))
            .filter(F.col("reason").isNull()).select(*HOURLY_COLUMNS))


def quarantine(validated: DataFrame) -> DataFrame:
    """Rejected records, one row per instant, with the first rule they break."""
    firsts = first_deliveries(validated.select(
        "instant", "station_id", "raw_dteday", F.col("hr").alias("raw_hr"), "reason",
        "loaded_at"))
    return firsts.filter(F.col("reason").isNotNull()).select(
        "instant", "station_id", "raw_dteday", "raw_hr", "reason", "loaded_at")


def current_hours(clean: DataFrame) -> DataFrame:
    """Merge versions: per station-hour keep the latest delivered record.

    Latest ``loaded_at`` wins, the larger instant on a tie; ``versions``
    counts the distinct records of the station-hour. A pure function of the
    set of clean records, so re-running it, or feeding records in any order,
    gives the same rows.
    """
    # Both halves combine inside each map task before the exchange, so even
    # a station-hour delivered very many times never lands whole in one
    # task: the rank-one filter lets Spark cut every task's rows to one per
    # key ahead of the shuffle, and the version count is a partial count.
    latest = Window.partitionBy(*STATION_HOUR_KEY).orderBy(
        F.col("loaded_at").desc(), F.col("instant").desc())
    winners = (clean.withColumn("_rank", F.row_number().over(latest))
               .filter(F.col("_rank") == 1).drop("_rank"))
    versions = clean.groupBy(*STATION_HOUR_KEY).agg(F.count(F.lit(1)).alias("versions"))
    return winners.join(versions, STATION_HOUR_KEY).select(*CURRENT_HOURS_COLUMNS)


def current_hours_from_feed(raw: DataFrame) -> DataFrame:
    """Raw feed to current hours: validate, de-duplicate, merge."""
    return current_hours(clean_hours(validate_feed(raw)))
