"""Connected components of a distributed edge list."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.session import shared_dir


BATCH_ROWS = 500
EDGES_PER_TASK = 1 << 18


def use_small_batches(spark: SparkSession) -> None:
    """Let Python workers get texts in batches of at most ``BATCH_ROWS`` rows.

    The usual 10,000 rows are made for numbers; as many long texts take hundreds of
    megabytes in each worker. The setting stays with the session, as results are lazy.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store a narrow table in the shared checkpoint folder and go on from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _spanning(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of each batch by a star around each group's smallest node."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ra, rb = root(a), root(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        stars = [(x, r) for x in parent if (r := root(x)) != x]
        yield pa.RecordBatch.from_arrays([pa.array([s[0] for s in stars], pa.int64()),
                                          pa.array([s[1] for s in stars], pa.int64())], ["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges``: bigint columns ``a`` and ``b``; direction, repeats, self-loops and
    nulls do not matter. Returns ``node`` and ``component``, nodes that are their
    component's smallest included.

    Every batch of edges is first thinned to a spanning forest in its task.
    Then each step hangs all larger neighbours of a node on its smallest one,
    and after it all smaller ones, until only stars are left; that takes about
    as many steps as the logarithm of the longest path. A node with very many
    edges only takes part in grouped minima and in joins that adaptive
    execution splits. Each step has as many tasks as its edges fill, so what is left of
    a short list is not shuffled at all.
    """
    stars = cut_lineage(edges.select(F.col("a").cast("bigint"), F.col("b").cast("bigint"))
                        .where("a <> b").mapInArrow(_spanning, "a bigint, b bigint").distinct())
    n, seen = stars.count(), None
    while True:
        both = stars.union(stars.select("b", "a")).coalesce(1 + n // EDGES_PER_TASK)
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        hung = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                .distinct())
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        stars = cut_lineage(
            hung.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                      F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct())
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        n, seen = state[0], state
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(stars.select("b", "b").distinct()))
