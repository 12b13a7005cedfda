"""Every job that has reference SQL must return the same rows as DuckDB.

Jobs and their SQL live side by side in ``ridecast.plans``: a job function
``name`` and a constant ``NAME_SQL``. Checked on the smallest data set and
on the copy with nulls, repeated rows and repeated keys.
"""

import importlib

import pytest

from helpers import assert_same_rows, duckdb_frame, sf_dir

MODULES = ["ingest_jobs", "profile_jobs", "quality_jobs", "split_jobs", "forecast_jobs",
           "model_jobs", "history_jobs"]


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"ridecast.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if callable(getattr(mod, name, None)):
                    out.append((m, name))
    return out


PAIRS = _pairs()


def test_sql_constants_found():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", PAIRS)
def test_matches_reference_sql(spark, module, name, data):
    mod = importlib.import_module(f"ridecast.plans.{module}")
    got = getattr(mod, name)(spark, sf_dir(data))
    expected = duckdb_frame(sf_dir(data), getattr(mod, name.upper() + "_SQL"))
    assert_same_rows(got, expected)
