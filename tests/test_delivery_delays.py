"""Delivery-delay profile: exact counts against DuckDB, quantiles by rank."""

import datetime as dt
import math

from pyspark.sql import functions as F

from helpers import duckdb_frame, sf_dir
from ridecast.operators import quality
from ridecast.plans import ingest_jobs
from ridecast.plans.ingest_jobs import VALIDATED_FEED_SQL

_DELAYS = "WITH " + VALIDATED_FEED_SQL + """
SELECT system_id,
       (epoch(loaded_at) - (CAST(dteday - DATE '1970-01-01' AS BIGINT) * 86400
                            + (hr + 1) * 3600)) / 3600.0 AS delay_hours
FROM clean"""


def test_counts_and_quantiles_match_brute_force(spark):
    data = sf_dir("odd")
    got = {r.system_id: r for r in ingest_jobs.delivery_delay_profile(spark, data).collect()}
    delays = duckdb_frame(data, _DELAYS)
    by_system = {s: sorted(g["delay_hours"].tolist()) for s, g in delays.groupby("system_id")}
    assert set(got) == set(by_system)
    for system, xs in by_system.items():
        r = got[system]
        n = len(xs)
        assert r.records == n
        assert r.late_records == sum(1 for x in xs if x > 48)
        assert math.isclose(r.late_share, r.late_records / n)
        assert math.isclose(r.max_delay_hours, xs[-1])
        for p, value in [(0.5, r.p50_delay_hours), (0.9, r.p90_delay_hours),
                         (0.99, r.p99_delay_hours)]:
            target = math.ceil(p * n)
            lo = next(i for i, v in enumerate(xs) if math.isclose(v, value)) + 1
            hi = max(i for i, v in enumerate(xs) if math.isclose(v, value)) + 1
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (system, p, lo, hi)


def test_small_hand_computed_case(spark):
    # Three records of one system: 1 h, 2 h and 50 h after their hour ended.
    day = dt.date(2012, 1, 1)
    end = dt.datetime(2012, 1, 1, 6)
    rows = [(1, day, 5, end + dt.timedelta(hours=1)),
            (1, day, 5, end + dt.timedelta(hours=2)),
            (1, day, 5, end + dt.timedelta(hours=50))]
    df = spark.createDataFrame(rows, "system_id long, dteday date, hr int, loaded_at timestamp")
    end_seconds = F.unix_date("dteday").cast("long") * 86400 + (F.col("hr") + 1) * 3600
    r = quality.delivery_delays(df, end_seconds, 48, (0.5,)).collect()[0]
    assert (r.records, r.late_records, r.p50_delay_hours, r.max_delay_hours) == (3, 1, 2.0, 50.0)


def test_late_flag_counts_sub_second_overrun(spark):
    # The hour 05:00-06:00 ends at 06:00; the allowance ends 48 h later.
    cutoff = dt.datetime(2012, 1, 3, 6)
    rows = [(dt.date(2012, 1, 1), 5, cutoff),
            (dt.date(2012, 1, 1), 5, cutoff + dt.timedelta(milliseconds=500))]
    df = spark.createDataFrame(rows, "dteday date, hr int, loaded_at timestamp")
    flags = [r[0] for r in df.select(ingest_jobs.is_late()).collect()]
    assert flags == [False, True]
