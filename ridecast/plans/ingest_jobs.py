"""Feed ingest jobs: validate, quarantine, merge and report on the raw feed.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the rental
tables as ``<name>.parquet``, and returns a DataFrame. Jobs that must leave
a table behind write it under the session's shared folder
(``spark.checkpoint.dir``) and return the table as read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.operators import ingest, quality
from ridecast.session import new_output_dir
from ridecast.sources.tables import read_feed, read_feed_csv, table_version, write_feed_csv
from ridecast.streaming.feed_stream import LATE_ALLOWANCE_HOURS, FeedState, validated_deliveries

_WRITTEN: dict[tuple, DataFrame] = {}


def written_once(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    """A derived table written once per session and feed version, then reused.

    Reports read the compact written table instead of re-running the ingest
    shuffles; a change to any file of the feed or a new session
    rebuilds it. The table lives in the shared folder, so executor loss does
    not replay the ingest.
    """
    from ridecast.sources.sinks import materialize
    key = (spark.sparkContext.applicationId, data_dir,
           table_version(spark, data_dir, "rental_hours"), name)
    if key not in _WRITTEN:
        _WRITTEN[key] = materialize(build(), name)
    return _WRITTEN[key]


def load_current_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current station-hours (latest version of each) from the raw feed.

    Built from the written clean records, so a session that needs both
    tables scans, validates and shuffles the raw feed once.
    """
    return written_once(spark, data_dir, "current_hours",
                        lambda: ingest.current_hours(load_clean_hours(spark, data_dir)))


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed record's earliest delivery, valid or not, with its rejection reason.

    Written once per session. The clean records, the quarantine and the
    ingest report are filters or aggregates of it, so the raw feed is
    scanned, validated and shuffled on the record id once.
    """
    return written_once(spark, data_dir, "records",
                        lambda: ingest.first_deliveries(
                            ingest.validate_feed(read_feed(spark, data_dir))))


def load_clean_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated records, one per instant, corrections included."""
    return ingest.valid_records(load_records(spark, data_dir))


def write_ingest(records: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the clean and quarantine tables of one ingest run; return paths."""
    clean_path = os.path.join(out_dir, "clean_hours")
    quarantine_path = os.path.join(out_dir, "quarantine")
    ingest.valid_records(records).write.mode("overwrite").parquet(clean_path)
    ingest.rejected_records(records).write.mode("overwrite").parquet(quarantine_path)
    return clean_path, quarantine_path


def hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and type the raw feed, quarantine bad records, write both.

    Returns the written clean table: one row per valid instant.
    """
    out = new_output_dir(spark, "hourly_ingest")
    clean_path, _ = write_ingest(load_records(spark, data_dir), out)
    return spark.read.parquet(clean_path)


def hourly_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rejected records with the first rule they break."""
    out = new_output_dir(spark, "hourly_quarantine")
    path = os.path.join(out, "quarantine")
    ingest.rejected_records(load_records(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed in its delivered form: written as headed CSV files, read with declared types."""
    path = os.path.join(new_output_dir(spark, "feed_csv"), "feed")
    write_feed_csv(read_feed(spark, data_dir), path)
    return read_feed_csv(spark, path)


def upsert_deliveries(feed: DataFrame, folder: str) -> DataFrame:
    """Merge a delivery of the raw feed into the hours kept in ``folder``; the current hours.

    The delivery's rows are appended, and each station-hour's latest version holds. So rows
    that a delivery does not touch stay, and one that is merged again changes nothing.
    """
    state = FeedState(folder)
    validated_deliveries(feed).write.mode("append").parquet(state.path("deliveries"))
    return state.current_hours(feed.sparkSession)


def hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late corrections: one row per station-hour, latest version.

    Returns the session's written current-hours table (built once in the
    shared folder), so the reports that follow read it instead of merging
    again. :func:`upsert_deliveries` merges a partial delivery into stored hours.
    """
    return load_current_hours(spark, data_dir)


def parse_dates(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse the feed's text dates into dates and month starts.

    Lenient by default: unreadable text gives null. With ``strict`` any
    non-null text that does not parse fails the job.
    """
    records = load_records(spark, data_dir)
    raw_text, parsed = F.col("raw_dteday"), F.col("dteday")
    if strict:
        # A row filter, not a column expression: the check must run even when
        # a consumer reads no date column (column pruning would drop it).
        unreadable = raw_text.isNotNull() & parsed.isNull()
        records = records.filter(
            F.when(unreadable, F.raise_error(F.concat(F.lit("unparsable date: "), raw_text)))
            .otherwise(F.lit(True)))
    return records.select(
        "instant", raw_text.alias("raw_dteday"), parsed.alias("dteday")
    ).withColumn("month", F.trunc("dteday", "month"))


def _event_end_seconds(dteday: str = "dteday", hr: str = "hr"):
    return F.unix_date(F.col(dteday)).cast("long") * 86400 + (F.col(hr).cast("long") + 1) * 3600


def is_late(loaded_at: str = "loaded_at", hours: int = LATE_ALLOWANCE_HOURS):
    """True when a record arrived more than ``hours`` after its hour ended."""
    return F.unix_micros(F.col(loaded_at)) > (_event_end_seconds() + hours * 3600) * 1_000_000


# Delay quantiles reported by the delivery-delay profile.
DELAY_PROBABILITIES = (0.5, 0.9, 0.99)


def delivery_delay_profile(spark: SparkSession, data_dir: str,
                           allowance_hours: int = LATE_ALLOWANCE_HOURS) -> DataFrame:
    """Per rental system: how long after its hour each valid record arrived.

    Read against the allowance of the closed-hour demand stream: the share of
    records arriving later is the share that stream leaves uncounted.
    """
    return quality.delivery_delays(load_clean_hours(spark, data_dir), _event_end_seconds(),
                                   allowance_hours, DELAY_PROBABILITIES)


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rental system: what the feed delivered and what ingest did with it."""
    raw = read_feed(spark, data_dir)
    rows_read = raw.groupBy("system_id").agg(F.count(F.lit(1)).alias("rows_read"))
    per_instant = load_records(spark, data_dir)
    valid = F.col("reason").isNull()
    instants = per_instant.groupBy("system_id").agg(
        F.count(F.lit(1)).alias("instants"),
        F.count_if(F.col("reason") == ingest.BAD_DATE).alias("bad_date"),
        F.count_if(F.col("reason") == ingest.BAD_HOUR).alias("bad_hour"),
        F.count_if(valid).alias("valid_instants"),
        F.count_if(valid & is_late()).alias("late_rows"),
        F.count_if(valid & (F.col("casual").isNull() | F.col("registered").isNull()))
        .alias("null_cnt_parts"),
    )
    station_hours = (per_instant.filter(valid)
                     .select("system_id", "station_id", "dteday", "hr").distinct()
                     .groupBy("system_id").agg(F.count(F.lit(1)).alias("station_hours")))
    return (rows_read.join(instants, "system_id", "left")
            .join(station_hours, "system_id", "left")
            .select(
                "system_id", "rows_read",
                (F.col("rows_read") - F.coalesce("instants", F.lit(0))).alias("repeat_rows"),
                F.coalesce("bad_date", F.lit(0)).alias("bad_date"),
                F.coalesce("bad_hour", F.lit(0)).alias("bad_hour"),
                F.coalesce("valid_instants", F.lit(0)).alias("valid_instants"),
                F.coalesce("station_hours", F.lit(0)).alias("station_hours"),
                (F.coalesce("valid_instants", F.lit(0))
                 - F.coalesce("station_hours", F.lit(0))).alias("superseded"),
                F.coalesce("late_rows", F.lit(0)).alias("late_rows"),
                F.coalesce("null_cnt_parts", F.lit(0)).alias("null_cnt_parts"),
            ))


# Reference SQL (DuckDB) over the raw tables registered as views.
# Validated feed: dates parsed from trimmed yyyy-MM-dd / yyyy/MM/dd text.
VALIDATED_FEED_SQL = r"""
validated AS (
  SELECT instant, system_id, station_id,
    CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(t, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(t, '%Y/%m/%d') AS DATE)
    END AS dteday,
    season, yr, mnth, hr, holiday, weekday, workingday,
    CASE WHEN weathersit BETWEEN 1 AND 4 THEN weathersit END AS weathersit,
    CASE WHEN NOT isnan(temp) THEN temp END AS temp,
    CASE WHEN NOT isnan(atemp) THEN atemp END AS atemp,
    CASE WHEN NOT isnan(hum) THEN hum END AS hum,
    CASE WHEN NOT isnan(windspeed) THEN windspeed END AS windspeed,
    casual, registered, cnt, loaded_at, raw_dteday
  FROM (SELECT *, dteday AS raw_dteday,
               regexp_replace(dteday, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS t
        FROM rental_hours)
),
checked AS (
  SELECT *, CASE WHEN dteday IS NULL THEN 'bad_date'
                 WHEN hr IS NULL OR hr < 0 OR hr > 23 THEN 'bad_hour' END AS reason
  FROM validated
),
per_instant AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY instant ORDER BY loaded_at) AS rn FROM checked)
  WHERE rn = 1
),
clean AS (
  SELECT instant, system_id, station_id, dteday, season, yr, mnth, hr, holiday, weekday,
         workingday, weathersit, temp, atemp, hum, windspeed, casual, registered, cnt, loaded_at
  FROM per_instant WHERE reason IS NULL
),
current_hours AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, dteday, hr
                                 ORDER BY loaded_at DESC, instant DESC) AS rn,
              count(*) OVER (PARTITION BY station_id, dteday, hr) AS versions
    FROM clean)
  WHERE rn = 1
)"""

HOURLY_INGEST_SQL = "WITH " + VALIDATED_FEED_SQL + "\nSELECT * FROM clean"

HOURLY_QUARANTINE_SQL = "WITH " + VALIDATED_FEED_SQL + """
SELECT instant, station_id, raw_dteday, hr AS raw_hr, reason, loaded_at
FROM per_instant WHERE reason IS NOT NULL"""

HOURLY_UPSERT_SQL = "WITH " + VALIDATED_FEED_SQL + "\nSELECT * FROM current_hours"

PARSE_DATES_SQL = "WITH " + VALIDATED_FEED_SQL + """
SELECT instant, raw_dteday, dteday, CAST(date_trunc('month', dteday) AS DATE) AS month
FROM per_instant"""

INGEST_QUALITY_REPORT_SQL = "WITH " + VALIDATED_FEED_SQL + """,
late AS (
  SELECT *, epoch(loaded_at) > (CAST(dteday - DATE '1970-01-01' AS BIGINT) * 86400
                                + (hr + 1) * 3600 + 48 * 3600) AS is_late
  FROM per_instant
),
by_instant AS (
  SELECT system_id, count(*) AS instants,
         count(*) FILTER (WHERE reason = 'bad_date') AS bad_date,
         count(*) FILTER (WHERE reason = 'bad_hour') AS bad_hour,
         count(*) FILTER (WHERE reason IS NULL) AS valid_instants,
         count(*) FILTER (WHERE reason IS NULL AND is_late) AS late_rows,
         count(*) FILTER (WHERE reason IS NULL AND (casual IS NULL OR registered IS NULL)) AS null_cnt_parts
  FROM late GROUP BY system_id
),
sh AS (
  SELECT system_id, count(*) AS station_hours FROM (
    SELECT DISTINCT system_id, station_id, dteday, hr FROM per_instant WHERE reason IS NULL)
  GROUP BY system_id
),
rr AS (SELECT system_id, count(*) AS rows_read FROM rental_hours GROUP BY system_id)
SELECT rr.system_id, rows_read, rows_read - coalesce(instants, 0) AS repeat_rows,
       coalesce(bad_date, 0) AS bad_date, coalesce(bad_hour, 0) AS bad_hour,
       coalesce(valid_instants, 0) AS valid_instants, coalesce(station_hours, 0) AS station_hours,
       coalesce(valid_instants, 0) - coalesce(station_hours, 0) AS superseded,
       coalesce(late_rows, 0) AS late_rows, coalesce(null_cnt_parts, 0) AS null_cnt_parts
FROM rr LEFT JOIN by_instant USING (system_id) LEFT JOIN sh USING (system_id)"""
