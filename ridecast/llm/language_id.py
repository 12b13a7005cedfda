"""Identify the language of texts from several kinds of evidence.

* Text: letter trigrams under one multinomial model per language. The models are counted
  over all texts that declare one of the languages.
* Declaration: how often texts of each language carry the declared code, counted over all
  texts, so wrong declarations weigh as little as they deserve.
* Address: the languages found on a host, smoothed by those found under its address
  suffix, and these by those of the whole corpus.

Bayes' rule combines them. A text that fits none of the models better than evenly spread
trigrams, or that has no letters, is in none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.llm.graph import use_small_batches
from ridecast.llm.words import text_slices
from ridecast.sources.sinks import materialize
from ridecast.sources.tables import table_path

LANGUAGES = ("en", "de", "fr", "es")
BUCKETS = 1 << 14
#: Trigrams of one text overlap and repeat; together they count as this many at most.
TEXT_WEIGHT = 40
HOST_TEXTS, SUFFIX_TEXTS = 20.0, 100.0

_LETTER = np.full(256, 32, np.uint8)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every trigram around a letter."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    if buffer is None or offsets[-1] - offsets[0] < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = _LETTER[np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]]]
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    at = np.flatnonzero((data[1:-1] != 32) & (text[2:] == text[:-2]))
    code = data[at].astype(np.uint32) | data[at + 1].astype(np.uint32) << 8 | data[at + 2].astype(np.uint32) << 16
    return ((code * np.uint32(0x9E3779B1)) >> np.uint32(18)).astype(np.int64), text[at]


def _count(languages: tuple[str, ...]):
    """Trigram counts of all texts in a task by declared language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * BUCKETS, np.int64)
        for batch in batches:
            number = {name: i for i, name in enumerate(languages)}
            declared = np.array([number[x] for x in batch.column(1).to_pylist()], np.int64)
            for begin, texts in text_slices(batch.column(0)):
                bucket, text = _trigrams(texts)
                counts += np.bincount(declared[begin + text] * BUCKETS + bucket, minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["bucket", "n"])
    return run


def _score(column: int, model: np.ndarray):
    """Append to each batch the text's log-likelihood under every language, or null if it fits none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores: list[list[float] | None] = []
            for _, texts in text_slices(batch.column(column)):
                bucket, text = _trigrams(texts)
                n = np.bincount(text, minlength=len(texts))
                mean = np.stack([np.bincount(text, row[bucket], len(texts)) for row in model]) / np.maximum(n, 1)
                fits = (n > 0) & (mean.max(axis=0) > -np.log(BUCKETS))
                weighed = (mean * np.minimum(n, TEXT_WEIGHT)).T.tolist()
                scores += [row if ok else None for row, ok in zip(weighed, fits)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.list_(pa.float64()))],
                                             [*batch.schema.names, "text_scores"])
    return run


def _shares(counts: Column, prior: Column, weight: float) -> Column:
    """Language shares of a group's counts, drawn towards its prior."""
    total = F.aggregate(counts, F.lit(0.0), lambda s, n: s + n)
    return F.zip_with(counts, prior, lambda n, p: (n + weight * p) / (total + weight))


def identify_languages(docs: DataFrame, text_col: str = "text", declared: Column | None = None,
                       host: Column | None = None, languages: tuple[str, ...] = LANGUAGES,
                       out_col: str = "identified") -> DataFrame:
    """All rows and columns of ``docs`` and the struct ``out_col``.

    It has ``language`` (null if the text is in none of ``languages``), ``probability``, and
    ``text_language``, the best guess from the text alone. ``declared`` is a language code such
    as ``de`` or ``de-AT``; ``host`` is the address or source that the text is from, whose part
    after the last dot is the suffix. Both may be missing or null; then they say nothing. Null and
    empty texts are in no language. Equal rows get equal results. ``docs`` must have no column
    named ``out_col``; other names do not matter.
    """
    spark = docs.sparkSession
    use_small_batches(docs.sparkSession)
    none = F.lit(None).cast("string")
    declared = F.lower(F.regexp_extract((none if declared is None else declared).cast("string"), "^[A-Za-z]+", 0))
    declared = F.when(declared != "", declared)
    host = (none if host is None else host).cast("string")
    own = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"),
                      F.col(text_col).cast("string").alias("text"), declared.alias("declared"), host.alias("host"))

    counted = (own.where(F.col("declared").isin(*languages)).select("text", "declared")
               .mapInArrow(_count(languages), "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")))
    table = np.zeros(len(languages) * BUCKETS)
    for row in counted.toLocalIterator():  # at most a number for each language and bucket
        table[row.bucket] = row.n
    table = table.reshape(len(languages), BUCKETS) + 0.05
    model = np.log(table / table.sum(axis=1, keepdims=True))

    def scored(rows: DataFrame) -> DataFrame:
        schema = T.StructType([*rows.schema.fields, T.StructField("text_scores", T.ArrayType(T.DoubleType()))])
        return rows.mapInArrow(_score(rows.columns.index("text"), model), schema)

    names = F.array(*map(F.lit, languages))
    fits = F.col("text_scores").isNotNull()
    best = F.when(fits, F.element_at(names, F.array_position("text_scores", F.array_max("text_scores")).cast("int")))
    suffix = F.substring_index("host", ".", -1)
    guesses = materialize(
        scored(own.select("text", "declared", "host")).where("text_scores is not null")
        .groupBy("declared", "host", best.alias("guess")).agg(F.count("*").cast("double").alias("n")), "language-guesses")
    per_language = F.array(*(F.coalesce(F.sum(F.when(F.col("guess") == name, F.col("n"))), F.lit(0.0)) for name in languages))
    everywhere = guesses.agg(per_language.alias("n")).first()["n"]
    total = sum(everywhere)
    corpus = [(n + 1) / (total + len(languages)) for n in everywhere]
    corpus_col = F.array(*map(F.lit, corpus))

    by_suffix = (guesses.where("host is not null").groupBy(suffix.alias("suffix")).agg(per_language.alias("n"))
                 .select("suffix", _shares(F.col("n"), corpus_col, SUFFIX_TEXTS).alias("suffix_prior")))
    by_host = materialize(
        guesses.where("host is not null").groupBy("host").agg(per_language.alias("n")).withColumn("suffix", suffix)
        .join(by_suffix, "suffix").select("host", _shares(F.col("n"), F.col("suffix_prior"), HOST_TEXTS).alias("prior")), "host-languages")
    sizes = F.array(*(F.lit(n + len(languages)) for n in everywhere))
    by_code = materialize(
        guesses.where("declared is not null").groupBy("declared").agg(per_language.alias("n"))
        .select("declared", F.zip_with("n", sizes, lambda n, size: (n + 0.5) / size).alias("code_likelihood")), "declared-languages")

    flat = F.array(*(F.lit(1.0) for _ in languages))
    known = scored(own).join(by_host, "host", "left").join(by_code, "declared", "left")
    evidence = F.zip_with(F.zip_with("text_scores", F.coalesce("prior", corpus_col), lambda s, p: s + F.log(p)),
                          F.coalesce("code_likelihood", flat), lambda s, p: s + F.log(p))
    known = known.withColumn("evidence", evidence).withColumn("top", F.array_max("evidence"))
    mass = F.aggregate(F.transform("evidence", lambda s: F.exp(s - F.col("top"))), F.lit(0.0), lambda s, p: s + p)
    language = F.element_at(names, F.array_position("evidence", F.col("top")).cast("int"))
    found = F.struct(F.when(fits, language).alias("language"),
                     (1 / mass).alias("probability"), best.alias("text_language"))
    return known.select(*(F.col("row").getField(c).alias(c) for c in docs.columns), found.alias(out_col))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from its text, declared language and source."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang", "source")
    return (identify_languages(docs, declared=F.col("lang"), host=F.col("source"))
            .select("doc_id", F.col("lang").alias("declared"), "identified.*")
            .withColumn("kept", F.col("language").isNotNull()))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, from its visible text, markup language and address."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    markup = F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([A-Za-z-]+)", 1)
    host = F.lower(F.regexp_extract("url", "://([^/?#:]*)", 1))
    rows = pages.select("page_id", visible.alias("text"), markup.alias("markup"), host.alias("host"))
    return (identify_languages(rows, declared=F.col("markup"), host=F.when(F.col("host") != "", F.col("host")))
            .select("page_id", "host", F.col("markup").alias("declared"), "identified.*"))
