"""Near-duplicate vectors: all pairs of small labels, sorted projection passes over large ones.

1. Equal vectors of one label become one row with its number of copies.
2. A label's size and mean vector give the number of passes that would miss 1 in
   10,000 pairs at the threshold. If all pairs in blocks need no more copies of the
   vectors than that, all pairs are compared and none is missed.
3. Otherwise, in each pass every vector gets the signs of ``BITS`` random projections
   of its difference from the mean as one sort key. Vectors in key order are compared
   with those up to ``WINDOW`` places before, by exact cosine in double precision.
4. The pairs found are united to components.
5. Links are counted inside each component, in blocks of bounded size that return
   sums only, so a large group of near copies yields no list of its pairs.

With n vectors of a label, neighbours share about log2(n / WINDOW) leading signs. The
number of passes follows from the chance that a pair at the threshold agrees in them,
which falls as the label's vectors point in more similar directions. It takes them as
spread evenly around their mean; labels of several dense clusters can miss more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.graph import connected_components
from ridecast.sources.sinks import materialize
from ridecast.sources.tables import table_path

BITS, WINDOW, MISSED = 48, 512, 1e-4
BLOCK = 1024


def _pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes with a digest; none for vectors that can't be compared."""
    for batch in batches:
        packed, digests = [], []
        for i in range(batch.num_rows):
            value = batch.column(2)[i].values
            vector = None if value is None or value.null_count else value.to_numpy() + 0.0
            if vector is None or not len(vector) or not np.isfinite(vector).all() or not vector.any():
                packed.append(None)
                digests.append(None)
                continue
            packed.append(vector.astype("<f8").tobytes() if vector.dtype != np.float32 else vector.astype("<f4").tobytes())
            digests.append(hashlib.blake2b(packed[-1], digest_size=16).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(packed, pa.binary()), pa.array(digests, pa.binary())],
            ["id", "label", "vector", "digest"])


def _unit(vectors: pa.Array, kind: str) -> np.ndarray:
    """Vectors of equal length as rows of length 1 in double precision."""
    rows = np.frombuffer(b"".join(vectors.to_pylist()), kind).astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def passes_needed(n: int, density: float, least: float) -> float:
    """Passes that miss a share ``MISSED`` of the pairs of cosine ``least`` among ``n`` vectors of mean cosine ``density``."""
    cosine = 1 - (1 - least) / max(1 - density, 1e-12)
    agree = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
    found = agree ** max(np.log2(n / WINDOW), 0)
    return 1 if found >= 1 else np.inf if found < 1e-12 else np.ceil(np.log(MISSED) / np.log1p(-found))


def _sums(kind: str):
    """Number and sum of the unit vectors of each label and length in a batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places: dict[tuple, list[int]] = {}
            for i, key in enumerate(zip(batch.column("label").to_pylist(), batch.column("size").to_pylist())):
                places.setdefault(key, []).append(i)
            sums = [_unit(batch.column("vector").take(pa.array(at)), kind).sum(axis=0).tobytes() for at in places.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in places], pa.string()), pa.array([k[1] for k in places], pa.int32()),
                 pa.array([len(at) for at in places.values()], pa.int64()), pa.array(sums, pa.binary())],
                ["label", "size", "n", "total"])
    return run


def _plan(least: float):
    """Mean vector of a label, its number of blocks, and of passes (0: all pairs of blocks)."""
    def run(group: pa.Table) -> pa.Table:
        n = sum(group.column("n").to_pylist())
        mean = sum(np.frombuffer(x.as_buffer()) for x in group.column("total")) / n
        blocks, passes = -(-n // BLOCK), passes_needed(n, mean @ mean, least)
        return pa.table({"label": group.column("label")[:1], "size": group.column("size")[:1], "mean": pa.array([mean.tobytes()], pa.binary()),
                         "blocks": pa.array([blocks], pa.int32()), "passes": pa.array([0 if blocks <= passes else int(passes)], pa.int32())})
    return run


def _keys(kind: str):
    """Sort key of every vector in every pass of its label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                rows = _unit(part.column("vector"), kind)
                rows -= np.frombuffer(b"".join(part.column("mean").to_pylist())).reshape(rows.shape)
                passes = part.column("passes").to_numpy()
                for number in range(passes.max()):
                    planes = np.random.default_rng([number, rows.shape[1]]).standard_normal((rows.shape[1], BITS))
                    key = (rows @ planes > 0) @ (np.int64(1) << np.arange(BITS - 1, -1, -1, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(key), number, np.int32)), part.column("label"), part.column("size"),
                         pa.array(key), part.column("node"), part.column("vector")],
                        ["pass", "label", "size", "key", "node", "vector"]).filter(pa.array(passes > number))
    return run


def _stars(nodes: np.ndarray, rows: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each vector to the smallest node it is connected with among ``nodes``."""
    close = rows @ rows.T >= least
    np.fill_diagonal(close, True)
    busy = np.flatnonzero(close.sum(axis=1) > 1)
    close, nodes = close[np.ix_(busy, busy)], nodes[busy]
    best = nodes
    while len(nodes):
        lower = np.where(close, best, np.iinfo(np.int64).max).min(axis=1)
        if (lower == best).all():
            break
        best = lower
    return nodes[best != nodes], best[best != nodes]


def _compare_blocks(kind: str, least: float):
    """Edges among the vectors of one or two blocks."""
    def run(group: pa.Table) -> pa.Table:
        a, b = _stars(group.column("node").to_numpy(), _unit(group.column("vector").combine_chunks(), kind), least)
        return pa.table({"a": a, "b": b})
    return run


def _compare_windows(kind: str, least: float):
    """Edges from each vector to the smallest node it is connected with in its window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, tail = None, None
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("pass", "label", "size"))))
            begin = 0
            while begin < len(keys):
                end = begin + 1
                while end < len(keys) and end - begin < WINDOW and keys[end] == keys[begin]:
                    end += 1
                nodes = batch.column("node").slice(begin, end - begin).to_numpy()
                rows = _unit(batch.column("vector").slice(begin, end - begin), kind)
                if keys[begin] == group:
                    nodes, rows = np.concatenate((tail[0], nodes)), np.concatenate((tail[1], rows))
                group, tail = keys[begin], (nodes[-WINDOW:], rows[-WINDOW:])
                a, b = _stars(nodes, rows, least)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
                begin = end
    return run


def _count_links(kind: str, least: float):
    """Copies linked to each vector of a block by the vectors of another (or the same) block."""
    def run(group: pa.Table) -> pa.Table:
        second = group.column("second").to_numpy()
        nodes, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
        rows = _unit(group.column("vector").combine_chunks(), kind)
        inner = group.column("x")[0] == group.column("y")[0]
        one, two = (slice(None), slice(None)) if inner else (~second, second)
        close = rows[one] @ rows[two].T >= least
        if inner:
            np.fill_diagonal(close, False)
            return pa.table({"node": nodes, "n": close @ copies})
        return pa.table({"node": np.concatenate((nodes[one], nodes[two])),
                         "n": np.concatenate((close @ copies[two], close.T @ copies[one]))})
    return run


def _in_blocks(members: DataFrame) -> DataFrame:
    """Every row once for each pair ``x``, ``y`` of its group's ``blocks`` that its own block is in."""
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (members.withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"x": F.least("block", "other"), "y": F.greatest("block", "other"), "second": F.col("block") > F.col("other")}))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", least_cosine: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least_cosine``.

    Returns per input row ``id_col``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links, itself included) and ``kept``.
    Rows with a null label, a null, empty or zero vector, or null or non-finite
    components are linked with nothing; nor are vectors of different lengths. Rows
    that repeat a vector are linked with each other. Rows with a null id are linked only
    through an equal vector that has one, and are never kept. Other columns are not read.
    """
    kind = "<f4" if dict(vectors.dtypes)[vector_col] == "array<float>" else "<f8"
    own = materialize(
        vectors.select(F.col(id_col).cast("bigint"), F.col(label_col).cast("string"),
                       F.col(vector_col).cast("array<float>" if kind == "<f4" else "array<double>"))
        .mapInArrow(_pack_vectors, "id bigint, label string, vector binary, digest binary"), "vectors")
    classes = materialize(own.where("label is not null and digest is not null").groupBy("label", "digest").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.min("vector").alias("vector"))
        .where("node is not null"), "distinct-vectors")
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sized = classes.select("label", "node", "vector", F.octet_length("vector").alias("size"))
    plan = materialize(sized.mapInArrow(_sums(kind), "label string, size int, n bigint, total binary")
                       .groupBy("label", "size").applyInArrow(
                           _plan(least_cosine), "label string, size int, mean binary, blocks int, passes int"), "label-plan")
    keyed = materialize(sized.join(plan.where("passes > 0"), ["label", "size"]).mapInArrow(
        _keys(kind), "pass int, label string, size int, key bigint, node bigint, vector binary"), "projections")
    order = ["pass", "label", "size", "key"]
    near = (keyed.repartitionByRange(tasks, *order).sortWithinPartitions(*order, "node")
            .mapInArrow(_compare_windows(kind, least_cosine), "a bigint, b bigint"))
    whole = (_in_blocks(sized.join(plan.where("passes = 0").drop("mean"), ["label", "size"]))
             .select("label", "size", "x", "y", "node", "vector")
             .groupBy("label", "size", "x", "y").applyInArrow(_compare_blocks(kind, least_cosine), "a bigint, b bigint"))
    groups = connected_components(near.union(whole))

    members = classes.join(groups, "node")
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    pairs = _in_blocks(members.join(blocks, "component")).select("component", "x", "y", "second", "node", "copies", "vector")
    links = (pairs.groupBy("component", "x", "y").applyInArrow(_count_links(kind, least_cosine), "node bigint, n bigint")
             .groupBy("node").agg(F.sum("n").alias("n")))
    found = (classes.select("label", "digest", "node", "copies").join(groups, "node", "left").join(links, "node", "left")
             .select("label", "digest", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    return (own.join(found, ["label", "digest"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their labels, at cosine 0.93."""
    return near_duplicate_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
