"""Draw documents by importance: those that resemble a target set are likelier to be drawn.

Features are single words and pairs of neighbouring words, hashed to a fixed number of
buckets. A bucket's gain is the logarithm of how much commoner it is in the target texts
than in the documents; a document's weight is the mean gain of its features. Adding Gumbel
noise, fixed by seed and document id, to the weights and taking the highest sums draws
without replacement in proportion to the exponentials of the weights.

Each batch interns its features in an open-addressed table, so checksums are taken once
for each distinct feature and not for each occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ridecast.llm.graph import use_small_batches
from ridecast.llm.words import text_slices
from ridecast.sources.sinks import materialize
from ridecast.sources.tables import table_path

BUCKETS = 10_000
SLICE_BYTES = 1 << 18

#: Digits, letters and all bytes outside ASCII belong to words; A-Z become a-z, the rest white space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))


_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


class Spans:
    """Byte spans of one text; ``eights`` and ``fours`` have the next eight and four bytes at each position."""

    def __init__(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        self.data, self.starts, self.sizes = data, starts, ends - starts
        self.bytes = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint64)
        twos = self.bytes[:-1] | self.bytes[1:] << np.uint64(8)
        self.fours = twos[:-2] | twos[2:] << np.uint64(16)
        self.eights = self.fours[:-4] | self.fours[4:] << np.uint64(32)

    def hashes(self) -> np.ndarray:
        """The xxhash64 of each span."""
        sizes, starts = self.sizes, self.starts
        h = _P5 + sizes.astype(np.uint64)
        for k in range(3):
            at = np.flatnonzero(sizes >= 8 * k + 8)
            lane = _turn(self.eights[starts[at] + 8 * k] * _P2, 31) * _P1
            h[at] = _turn(h[at] ^ lane, 27) * _P1 + _P4
        at = np.flatnonzero(sizes & 4)
        h[at] = _turn(h[at] ^ self.fours[starts[at] + (sizes[at] & ~7)] * _P1, 23) * _P2 + _P3
        for k in range(3):
            at = np.flatnonzero(sizes & 3 > k)
            h[at] = _turn(h[at] ^ self.bytes[starts[at] + (sizes[at] & ~3) + k] * _P5, 11) * _P1
        h = (h ^ h >> np.uint64(33)) * _P2
        h = (h ^ h >> np.uint64(29)) * _P3
        h ^= h >> np.uint64(32)
        for i in np.flatnonzero(sizes >= 32).tolist():
            h[i] = xxh64_intdigest(self.data[starts[i]:starts[i] + sizes[i]])
        return h

    def equal(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether spans ``x`` and ``y`` have the same bytes, pair by pair."""
        same = self.sizes[x] == self.sizes[y]
        at, done = np.flatnonzero(same), 0
        while len(at):
            rest = np.minimum(self.sizes[x[at]] - done, 8).astype(np.uint64)
            differ = self.eights[self.starts[x[at]] + done] ^ self.eights[self.starts[y[at]] + done]
            same[at] = differ << np.uint64(64) - rest * np.uint64(8) == 0
            done += 8
            at = at[same[at] & (self.sizes[x[at]] > done)]
        return same


class FeatureTable:
    """Distinct features of a batch in an open-addressed table with linear probing.

    ``slots`` has the table place of every occurrence; ``buckets`` and ``counts`` have
    bucket and occurrences of the feature at each place. Features with equal ``keys`` are
    told apart by their bytes.
    """

    def __init__(self, spans: Spans, keys: np.ndarray) -> None:
        size = 1 << (2 * len(keys)).bit_length()
        first = np.full(size, -1, np.int64)
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        left = np.arange(len(keys))
        while len(left):
            place = self.slots[left]
            free = first[place] < 0
            first[place[free]] = left[free]  # of several new features the last one gets the place
            holder = first[place]
            same = keys[holder] == keys[left]
            at = np.flatnonzero(same & (holder != left))
            same[at] = spans.equal(left[at], holder[at])
            left = left[~same]
            self.slots[left] = (self.slots[left] + 1) & (size - 1)
        self.counts = np.bincount(self.slots, minlength=size)
        self.buckets = np.zeros(size, np.int64)
        used = np.flatnonzero(first >= 0)
        starts = spans.starts[first[used]]
        ends = starts + spans.sizes[first[used]]
        texts = map(spans.data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
        self.buckets[used] = np.fromiter(map(crc32, texts), np.int64, len(used)) % BUCKETS


def _features(texts: pa.Array) -> tuple[FeatureTable, np.ndarray, np.ndarray]:
    """Table of a slice's features, with the numbers of words and of features of each text.

    Features stand in text order: each word, followed by the pair that it opens.
    """
    words = [text.translate(_WORD_BYTES).split() for text in texts.to_pylist()]
    n_words = np.fromiter(map(len, words), np.int64, len(words))
    data = b" ".join([word for own in words for word in own])
    ends = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) == 32), len(data))[:n_words.sum()]
    starts = np.concatenate((np.zeros(1, np.int64), ends + 1))[:len(ends)]
    pair_ends = np.append(ends[1:], 0)[:len(ends)]
    opens = np.ones(len(ends), bool)
    opens[np.cumsum(n_words)[n_words > 0] - 1] = False
    kept = np.column_stack((np.ones(len(ends), bool), opens)).ravel()
    spans = Spans(data, np.repeat(starts, 2)[kept], np.column_stack((ends, pair_ends)).ravel()[kept])
    return FeatureTable(spans, spans.hashes()), n_words, np.maximum(2 * n_words - 1, 0)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features per bucket of all texts in a task."""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, texts in text_slices(batch.column(0), SLICE_BYTES):
            table, _, _ = _features(texts)
            used = np.flatnonzero(table.counts)
            np.add.at(counts, table.buckets[used], table.counts[used])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], ["bucket", "n"])


def _weigh(gains: np.ndarray):
    """Numbers of words and features of each text, and the floored mean of its features' gains."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_slices(batch.column(1), SLICE_BYTES):
                table, n_words, n_features = _features(texts)
                sums = np.concatenate(([0], np.cumsum(gains[table.buckets][table.slots])))
                ends = np.cumsum(n_features)
                weight = (sums[ends] - sums[ends - n_features]) // np.maximum(n_features, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(texts)), pa.array(n_words), pa.array(n_features), pa.array(weight)],
                    ["id", "n_words", "n_features", "weight"])
    return run


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counted = (texts.select(F.col(text_col).cast("string")).mapInArrow(_count, "bucket bigint, n bigint")
               .groupBy("bucket").agg(F.sum("n").alias("n")))
    counts = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():  # one number for each bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus frequency, each count raised by one."""
    s_all, t_all = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def rank_towards(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Weight, score and rank of every document in a draw towards the ``target`` texts.

    Returns a row per input row: ``id_col``, ``n_features``, ``weight``, ``score`` and
    ``rank`` (1 for the highest score; null if not drawn). ``percent`` of the documents with
    ``least_words`` or more words are drawn, rounded down; ties go to the smaller id. Null
    and empty texts have no features and weight 0. Rows without an id have no score and are
    never drawn. Rows that repeat an id share its noise and are drawn one by one. Without
    target texts all gains follow from the documents alone. Other columns are not read.
    """
    use_small_batches(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    own = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(share)))
    weighed = materialize(own.mapInArrow(_weigh(gains), "id bigint, n_words bigint, n_features bigint, weight bigint"),
                          "document-weights")
    weighed = (weighed.withColumn("score", F.col("weight") + noise)
               .withColumn("eligible", (F.col("n_words") >= least_words) & F.col("id").isNotNull()))
    # Sorted over all tasks; a row's place follows from its part of the order and its place there.
    placed = materialize(
        weighed.orderBy(F.desc("eligible"), F.desc("score"), "id", "weight", "n_features")
        .withColumn("part", F.shiftright(F.monotonically_increasing_id(), 33))
        .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), "resampling-order")
    parts = placed.groupBy("part").agg(F.count("*").alias("rows"), F.count_if("eligible").alias("eligible"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier"))
    drawn = (parts.agg(F.sum("eligible")).first()[0] or 0) * percent // 100
    rank = F.col("earlier") + F.col("place") + 1
    return placed.join(earlier, "part").select(
        F.col("id").alias(id_col), "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def drawn_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that :func:`rank_towards` draws, with all their columns; ids must be unique."""
    ranks = rank_towards(docs, target, id_col=id_col, **options).where("rank is not null")
    return docs.join(ranks.select(id_col), id_col, "left_semi").select(*docs.columns)


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn towards the benchmark's texts."""
    return rank_towards(spark.read.parquet(table_path(data_dir, "documents")),
                        spark.read.parquet(table_path(data_dir, "benchmark")))
