"""Sinks: written tables, headed text exports and lineage cuts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from ridecast.session import new_output_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it read back.

    Used before a job reads the same intermediate several times: later passes
    scan compact Parquet instead of recomputing shuffles, and the lineage is
    cut, so a lost executor does not replay the upstream stages.
    """
    spark = df.sparkSession
    path = os.path.join(new_output_dir(spark, name), "data")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_headed_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write a delimited text export with a header line, replacing ``path``.

    Parts carry no order, so exports include a key column. ``single_file``
    funnels the data through one task and is only meant for small exports.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)
    return path


def read_headed_csv(spark, path: str, schema) -> DataFrame:
    """Read back an export written by :func:`write_headed_csv`."""
    return (spark.read.schema(schema).option("header", True)
            .option("enforceSchema", False).option("mode", "FAILFAST").csv(path))
