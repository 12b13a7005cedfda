"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes the documents that the one before it kept and returns those that it
keeps, with all their columns; the last writes token records and returns where each
document lies in them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.benchmark_leaks import without_leaks
from ridecast.llm.language_id import identify_languages
from ridecast.llm.near_duplicate_texts import near_duplicate_groups
from ridecast.llm.source_mixing import mixed_rows
from ridecast.llm.token_records import write_token_records
from ridecast.session import new_output_dir
from ridecast.sources.sinks import materialize
from ridecast.sources.tables import table_path

#: Name of the column by which stages tell rows apart; documents have no column of this name.
KEY = "_pipeline_key"


def in_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is identified, each with a ``KEY`` of its own."""
    found = identify_languages(docs, declared=F.col("lang"), host=F.col("source"), out_col="_identified")
    return found.where("_identified.language is not null").drop("_identified").withColumn(
        KEY, F.monotonically_increasing_id())


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, on five-word shingles at 80 percent.

    It is the one with the smallest ``doc_id``. Rows are told apart by ``KEY``, so
    repeated rows leave one and rows without an id are documents like others.
    """
    groups = near_duplicate_groups(docs, id_col=KEY, shingle_words=5, percent=80).select(KEY, "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", KEY))[KEY]
    kept = docs.select(KEY, "doc_id").join(groups, KEY).groupBy("component_id").agg(first.alias(KEY))
    return docs.join(kept, KEY, "left_semi").select(*docs.columns).drop(KEY)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mixed_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources at their target weights; a document stands there as often as the mixture takes it.

    Near-duplicate removal leaves no text twice, so a text's digest is its document's key,
    also where ``doc_id`` is null or repeated.
    """
    return mixed_rows(docs.withColumn(KEY, F.sha2("text", 256)), id_col=KEY).drop(KEY)


def as_token_records(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents as binary records; the index of the files.

    The records stand in random order, so that each file holds the mixture.
    """
    index = write_token_records(docs, new_output_dir(spark, "token-records"),
                                os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                                order=F.xxhash64("text", F.monotonically_increasing_id()))
    return index.withColumnRenamed("id", "doc_id").drop("first")


STAGES = [
    ("language identification", in_known_languages),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("source mixing", mixed_by_source),
    ("token records", as_token_records),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written before the next reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
