"""Physical-plan checks: the shuffles we expect, and no more."""

import re

import pytest

from helpers import sf_dir
from ridecast.operators import ingest, profiles
from ridecast.sources.tables import read_feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_hours_shuffle_only_narrow_keys_after_map_side_combining(spark):
    plan = _plan(ingest.current_hours_from_feed(read_feed(spark, sf_dir("sf0.001"))))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    keys = [re.sub(r"#\d+L?", "", e).rsplit(", ", 1)[0] for e in exchanges]
    # Fact rows cross the record-id exchange, then the station-hour one after
    # a map-side group limit; the version counts cross the station-hour key
    # as partial counts. (Adaptive execution lists the record-id exchange of
    # both branches before it reuses one, so exchanges are not counted.)
    assert sorted(set(keys)) == ["instant", "station_id, dteday, hr"], keys
    assert "WindowGroupLimit" in plan and "partial_count" in plan, plan
    assert "feed_note" not in plan.split("Exchange")[-1].split("FileScan")[0]


def test_profiles_aggregate_partially_before_the_shuffle(spark):
    hours = ingest.current_hours_from_feed(read_feed(spark, sf_dir("sf0.001")))
    plan = _plan(profiles.hourly_by_day_type(hours))
    assert "partial_avg" in plan


def test_scan_prunes_unused_columns(spark):
    from ridecast.plans import ingest_jobs
    df = ingest_jobs.parse_dates(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "feed_note" not in read_schema and "cnt" not in read_schema
    raw = read_feed(spark, sf_dir("sf0.001")).select("instant", "dteday")
    raw_plan = raw._jdf.queryExecution().executedPlan().toString()
    raw_schema = re.search(r"ReadSchema: struct<([^>]*)>", raw_plan).group(1)
    assert raw_schema == "instant:bigint,dteday:string"


def test_strict_date_parsing_fails_on_unreadable_text(spark):
    from ridecast.plans import ingest_jobs
    lenient = ingest_jobs.parse_dates(spark, sf_dir("odd"))
    unreadable = lenient.filter("raw_dteday IS NOT NULL AND dteday IS NULL").count()
    assert unreadable > 0
    with pytest.raises(Exception, match="unparsable date"):
        ingest_jobs.parse_dates(spark, sf_dir("odd"), strict=True).count()


def test_repeats_are_removed_without_sorting_whole_files(spark):
    firsts = ingest.first_deliveries(ingest.validate_feed(read_feed(spark, sf_dir("sf0.001"))))
    before_exchange = _plan(firsts).split("Exchange hashpartitioning(instant")[-1]
    assert "Sort" not in before_exchange and "Aggregate" not in before_exchange
