"""Feed files in text form, dates with line breaks and partial deliveries."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duckdb_frame, sf_dir

from ridecast.functions.columns import parse_feed_date
from ridecast.plans import ingest_jobs
from ridecast.sources.tables import read_feed, read_feed_csv, write_feed_csv


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_text_form_keeps_every_value(spark, size):
    feed, back = read_feed(spark, sf_dir(size)), ingest_jobs.csv_scan(spark, sf_dir(size))
    assert back.schema == feed.schema
    assert feed.exceptAll(back).count() == 0 and back.exceptAll(feed).count() == 0


def test_text_form_keeps_odd_notes(spark):
    row = read_feed(spark, sf_dir("sf0.001")).limit(1)
    notes = ["", " ", "NA", 'a "b", \\ c', "one\ntwo\r\nthree", "\\", "é", None]  # made up for the test
    feed = row.drop("feed_note").crossJoin(spark.createDataFrame([(n,) for n in notes], "feed_note string"))
    path = tempfile.mkdtemp(prefix="csv-") + "/feed"
    write_feed_csv(feed, path)
    got = {r.feed_note for r in read_feed_csv(spark, path).select("feed_note").collect()}
    assert got == set(notes)


def test_date_before_a_line_break(spark):
    dates = spark.createDataFrame([("2011-01-05\n",), ("2011/01/05 ",), ("2011-02-30",)], "d string")
    assert [str(r[0]) for r in dates.select(parse_feed_date("d")).collect()] == ["2011-01-05", "2011-01-05", "None"]


def test_partial_delivery_keeps_other_hours(spark):
    data, folder = sf_dir("sf0.001"), tempfile.mkdtemp(prefix="hours-") + "/state"
    feed = read_feed(spark, data)
    late = F.col("loaded_at") > F.lit("2012-10-01").cast("timestamp")
    ingest_jobs.upsert_deliveries(feed.filter(~late), folder)
    ingest_jobs.upsert_deliveries(feed.filter(late), folder)
    merged = ingest_jobs.upsert_deliveries(feed.filter(late), folder)
    assert_same_rows(merged, duckdb_frame(data, ingest_jobs.HOURLY_UPSERT_SQL))


def test_one_rewritten_file_of_the_feed_is_seen(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    feed = pq.read_table(sf_dir("sf0.001") + "/rental_hours.parquet")
    os.mkdir(folder + "/rental_hours.parquet")
    half = len(feed) // 2
    pq.write_table(feed.slice(0, half), folder + "/rental_hours.parquet/a.parquet")
    pq.write_table(feed.slice(half), folder + "/rental_hours.parquet/b.parquet")
    before = ingest_jobs.load_records(spark, folder)
    assert ingest_jobs.load_records(spark, folder) is before
    pq.write_table(feed.slice(half, 10), folder + "/rental_hours.parquet/b.parquet")
    expected = len(set(feed.slice(0, half + 10)["instant"].to_pylist()))
    assert ingest_jobs.load_records(spark, folder).count() == expected < before.count()


def test_no_feed_file_is_longer_than_asked(spark):
    feed, path = read_feed(spark, sf_dir("sf0.001")).limit(1000).coalesce(1), tempfile.mkdtemp(prefix="csv-") + "/feed"
    write_feed_csv(feed, path, file_rows=300)
    back = read_feed_csv(spark, path)
    sizes = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert sorted(sizes) == [100, 300, 300, 300]
