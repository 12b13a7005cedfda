"""Approximate quantiles checked against exact ranks computed in DuckDB."""

import math

from helpers import duckdb_frame, sf_dir
from ridecast.plans import quality_jobs
from ridecast.plans.ingest_jobs import VALIDATED_FEED_SQL


def test_approx_quartiles_within_rank_tolerance(spark):
    data = sf_dir("odd")
    got = quality_jobs.approx_quartiles(spark, data).collect()
    values = duckdb_frame(data, "WITH " + VALIDATED_FEED_SQL +
                          "\nSELECT system_id, cnt FROM current_hours WHERE cnt IS NOT NULL")
    by_system = {s: sorted(g["cnt"].tolist()) for s, g in values.groupby("system_id")}
    assert {r.system_id for r in got} == set(by_system)
    for r in got:
        xs = by_system[r.system_id]
        n = len(xs)
        target = math.ceil(r.p * n)
        lo = next(i for i, v in enumerate(xs) if v == r.value) + 1
        hi = max(i for i, v in enumerate(xs) if v == r.value) + 1
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r, lo, hi, target)
