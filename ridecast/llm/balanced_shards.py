"""Deal documents to shards of nearly equal bytes by sampled splitters.

1. Keys are sampled with a chance in proportion to the record's size; quantiles of
   the sample cut the key order into many more ranges than there are shards.
2. All records are counted by range. Ranges that turn out too full are cut again by
   a sample of their own.
3. The ranges, a few hundred whatever the number of records, are packed into the
   shards, largest first.

The key is a hash of the text, so equal texts stand together: only a group of copies
larger than a fair shard is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.sources.sinks import materialize
from ridecast.sources.tables import table_path

RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 50

Cut = tuple[int, int]
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def _cuts(sample: list[Cut], ranges: int) -> set[Cut]:
    """Lower ends of ranges at the quantiles of a sample of (key, tie) pairs.

    A key met once is not divided: the cut moves before it. A key met at several
    quantiles is heavy: it gets ranges of its own, divided by the tie value.
    """
    sample = sorted(sample)
    picked = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []
    times: dict[int, int] = {}
    for key, _ in picked:
        times[key] = times.get(key, 0) + 1
    cuts = {(key, _LOWEST) for key in times}
    for key, tie in picked:
        if times[key] > 1:
            cuts.add((key, tie))
            if key < _HIGHEST:
                cuts.add((key + 1, _LOWEST))
    return cuts


def _find_range(cuts: list[Cut]):
    keys = np.array([c[0] for c in cuts], np.int64)
    ties = np.array([c[1] for c in cuts], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, tie = batch.column("key").to_numpy(), batch.column("tie").to_numpy()
            at = np.searchsorted(keys, key, "right")
            first = np.searchsorted(keys, key, "left")
            for key_cut in np.unique(first[at > first]):
                rows = np.flatnonzero((first == key_cut) & (at > first))
                at[rows] = key_cut + np.searchsorted(ties[key_cut:at[rows[0]]], tie[rows], "right")
            yield batch.append_column("range", pa.array(at.astype(np.int32)))
    return run


def _pack(sizes: dict[int, int], cuts: list[Cut], shards: int) -> dict[int, int]:
    """Shard of each range: the largest first, into the emptiest shard; ranges of one heavy key together if they fit."""
    fair = sum(sizes.values()) / shards
    groups: dict[object, list[int]] = {}
    for at in sorted(sizes):
        inside = at > 0 and (at < len(cuts)) and cuts[at] == (cuts[at - 1][0] + 1, _LOWEST) or (
            0 < at < len(cuts) and cuts[at][0] == cuts[at - 1][0])
        groups.setdefault(("key", cuts[at - 1][0]) if inside else ("range", at), []).append(at)
    parts = []
    for group in groups.values():
        whole = sum(sizes[at] for at in group) <= fair
        parts += [group] if whole else [[at] for at in group]
    parts.sort(key=lambda part: (-sum(sizes[at] for at in part), part))
    filled, home = [0] * shards, {}
    for part in parts:
        shard = filled.index(min(filled))
        filled[shard] += sum(sizes[at] for at in part)
        home.update(dict.fromkeys(part, shard))
    return home


def assign_shards(records: DataFrame, shards: int, size_col: str = "size", key_col: str = "key",
                  tie_col: str = "tie") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``key_col`` and ``tie_col`` are bigint and not null, ``size_col`` is positive. Records
    with one key share a shard unless they are more than a fair share; the tie value says
    where a heavy key is cut, so it should differ between its records. The result
    depends on the records alone. Pass few and narrow columns: all are shuffled once.
    """
    records = records.withColumnsRenamed({key_col: "key", tie_col: "tie"})
    total, n = records.agg(F.sum(size_col), F.count("*")).first()
    total = total or 0
    ranges = shards * RANGES_PER_SHARD
    chance = F.pmod(F.xxhash64("key", "tie"), F.lit(1 << 40)) / F.lit(float(1 << 40))

    def sample(rows: DataFrame, wanted: int, size: int) -> list[Cut]:
        return [tuple(r) for r in rows.where(chance * size < F.col(size_col) * wanted).select("key", "tie").collect()]

    cuts = sorted(_cuts(sample(records, ranges * SAMPLES_PER_RANGE, total), ranges)) if total else []
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in records.schema) + ", range int"
    while True:
        placed = records.mapInArrow(_find_range(cuts), schema)
        counted = {r.range: r for r in placed.groupBy("range").agg(
            F.sum(size_col).alias("size"), F.count("*").alias("rows"), F.min("key").alias("low"), F.max("key").alias("high")).collect()}
        full = [at for at, r in counted.items() if r["size"] > 4 * total / ranges and r["low"] < r["high"]]
        more = set(cuts)
        for at in full:
            size = counted[at]["size"]
            parts = 1 + size * ranges // total
            more |= _cuts(sample(placed.where(F.col("range") == at), parts * SAMPLES_PER_RANGE, size), parts)
        if len(more) == len(cuts):
            break
        cuts = sorted(more)
    home = _pack({at: r["size"] for at, r in counted.items()}, cuts, shards)
    filled, rows = [0] * shards, []
    for at in sorted(home):
        rows.append((at, home[at], filled[home[at]]))
        filled[home[at]] += counted[at]["rows"]
    homes = records.sparkSession.createDataFrame(rows, "range int, shard int, earlier bigint")
    within = Window.partitionBy("range").orderBy("key", "tie")
    return (placed.withColumn("place", F.row_number().over(within)).join(F.broadcast(homes), "range")
            .withColumn("slot", F.col("earlier") + F.col("place") - 1)
            .drop("range", "earlier", "place").withColumnsRenamed({"key": key_col, "tie": tie_col}))


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot of every document, by bytes.

    Returns ``id_col``, ``size`` (UTF-8 bytes plus 1; a null text has none),
    ``text_crc32``, ``shard`` and ``slot``. A null text counts as an empty one. Rows
    that repeat an id, or have none, are placed like others. Other columns are not read.
    """
    text = F.encode(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "utf-8")
    records = materialize(docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", (F.length("text") + 1).cast("bigint").alias("size"), F.crc32("text").alias("text_crc32"),
        F.xxhash64("text").alias("key"), F.xxhash64("id", "text").alias("tie")), "records")
    return assign_shards(records, shards).select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, folder: str, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write all columns of ``docs`` by ``shard`` and ``slot`` to the new ``folder``.

    ``id_col`` must be unique. Columns of ``docs`` with one of these two names are written
    as ``own_shard`` and ``own_slot``.
    """
    places = shard_documents(docs, shards, id_col, text_col).select(F.col(id_col).alias("placed_id"), "shard", "slot")
    own = docs.select(F.col(id_col).alias("placed_id"), F.struct(*(
        F.col(c).alias(f"own_{c}" if c in ("shard", "slot") else c) for c in docs.columns)).alias("document"))
    (own.join(places, "placed_id").select("document.*", "shard", "slot")
     .repartition("shard", F.floor(F.col("slot") / 100_000)).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes over all documents."""
    placed = shard_documents(spark.read.parquet(table_path(data_dir, "documents")))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
