"""Readers for the rental tables, always with a declared schema.

Parquet readers prune columns and push filters into the scan; no reader
infers a schema, so a changed upstream file fails loudly instead of
silently re-typing columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.schema import RAW_FEED_SCHEMA, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the rental tables (``<data_dir>/<name>.parquet``)."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Number and digest of a table's files by path, length and time; another one once any file changes.

    Spark lists the files, so this holds on every file system; their content is not read.
    """
    files = spark.read.format("binaryFile").load(table_path(data_dir, name))
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return tuple(files.agg(F.count("*"), digest).first())


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw hourly feed as delivered."""
    return read_table(spark, data_dir, "rental_hours")


#: Options that keep every value apart from every other in text form. Null has a mark of its
#: own, so that empty text, white space and words such as NA stay what they are.
FEED_CSV = {"header": True, "nullValue": "\u0001null", "emptyValue": "", "escape": '"', "nanValue": "NaN",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


#: Most rows of one feed file, about 100 MB: a file is read whole by one task.
FEED_FILE_ROWS = 500_000


def write_feed_csv(feed: DataFrame, path: str, file_rows: int = FEED_FILE_ROWS) -> None:
    """Write the hourly feed as headed CSV files of at most ``file_rows`` rows to a new folder."""
    feed.write.options(**FEED_CSV, quoteAll=True, maxRecordsPerFile=file_rows).csv(path)


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files of the hourly feed with the declared schema.

    Values that do not fit their type fail the job instead of turning into nulls, and
    the header must name the declared columns. A file is read by one task, because
    notes may hold line breaks.
    """
    return (spark.read.schema(RAW_FEED_SCHEMA)
            .options(**FEED_CSV, multiLine=True, enforceSchema=False, mode="FAILFAST").csv(path))
