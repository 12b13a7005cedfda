"""Stages of the corpus pipeline on repeated rows and null ids."""

import os
import tempfile
from collections import Counter

import corpus_pipeline
from ridecast.llm.balanced_shards import write_shards
from ridecast.sources.sinks import materialize


def test_repeated_rows_and_null_ids_pass_the_stages_once(spark):
    """The texts are made up for the test."""
    texts = ["The old bridge over the river was closed for repairs and the people of the town had to walk around it.",
             "She said that she would come back in the morning with all of the books that we had asked for.",
             "There is no reason to think that the weather will be any better than it was at the end of last week.",
             "When the train was late again, they took their bikes and went to the market by the long way."]
    rows = [(7, texts[0])] * 4 + [(None, texts[1]), (None, texts[2]), (3, texts[3]), (2, texts[3]), (3, texts[1].upper() + " Yes.")]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in rows], "doc_id bigint, text string, lang string, source string")
    stages = dict(corpus_pipeline.STAGES)
    known = materialize(stages["language identification"](spark, docs, ""), "known")
    assert known.count() == len(rows)
    single = materialize(stages["near-duplicate removal"](spark, known, ""), "single")
    assert sorted((r.doc_id or 0, r.text) for r in single.collect()) == sorted(
        [(7, texts[0]), (0, texts[2]), (2, texts[3]), (3, texts[1].upper() + " Yes.")])
    uses = Counter(r.text for r in stages["source mixing"](spark, single, "").collect())
    assert set(uses) == {r.text for r in single.collect()} and max(uses.values()) <= 2


def test_all_stages_with_clashing_columns_and_without_rows(spark):
    """The texts are made up for the test."""
    clash = ["uses", "use", "used_id", "shard", "slot", "row_key", "text_key", "place"]
    start = "It was said that the people of the town number %d had to wait for the train and "
    texts = [" ".join([start % i + f"then they went to house {i} with the {w} of their friends"] + [f"{w}{i}{j}" for j in range(20)])
             for i, w in enumerate(["books", "bikes", "maps", "bread", "lamps", "coats"])]
    docs = spark.createDataFrame([(i, t, "en", "web", *clash) for i, t in enumerate(texts + texts[:2])],
                                 "doc_id bigint, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in clash))
    folder, empty = tempfile.mkdtemp(prefix="corpus-"), tempfile.mkdtemp(prefix="corpus-")
    items = spark.createDataFrame([(1, texts[3][40:])], "item_id bigint, text string")
    for rows, path in ((docs, folder), (docs.limit(0), empty)):
        rows.write.parquet(path + "/documents.parquet")
        items.write.parquet(path + "/benchmark.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in found} <= {0, 1, 2, 4, 5} and len(found) >= 5
    assert corpus_pipeline.run(spark, empty).count() == 0
    write_shards(docs, os.path.join(folder, "shards"), shards=2)
    back = spark.read.parquet(os.path.join(folder, "shards"))
    assert {(r.doc_id, r.own_shard, r.own_slot, r.uses) for r in back.collect()} == {(i, "shard", "slot", "uses") for i in range(8)}
