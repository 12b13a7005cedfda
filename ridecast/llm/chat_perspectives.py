"""Render dialogues once from the perspective of every participant.

In each rendering one speaker is the assistant, whose words are trained on, and all
others are named users. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.sources.sinks import materialize
from ridecast.sources.tables import table_path

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
SEGMENT_TURNS = 256


def _plain(text: Column) -> Column:
    """Text in which nothing reads as a mark of the template."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _segments(turns: DataFrame) -> DataFrame:
    """Adds ``segment``: how many times ``SEGMENT_TURNS`` turns of its dialogue stand before a turn.

    Turns are sorted over all tasks and numbered within each task's range, so a dialogue
    of any length is spread over as many tasks as it needs. Repeats have one number.
    """
    order = ["turn", "speaker", "said"]
    in_range = Window.partitionBy("conversation", "alone", "block").orderBy(*order)
    placed = materialize(turns.repartitionByRange("conversation", "alone", *order)
                         .withColumn("block", F.spark_partition_id())
                         .withColumn("number", F.dense_rank().over(in_range) - 1), "turns")
    earlier = Window.partitionBy("conversation").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # A range can only begin inside one dialogue, so there is at most one such row for each range.
    begun = (placed.where("alone is null").groupBy("conversation", "block").agg((F.max("number") + 1).alias("turns"))
             .select("conversation", "block", F.sum("turns").over(earlier).alias("before")).where("before > 0"))
    segment = F.floor((F.col("number") + F.coalesce("before", F.lit(0))) / SEGMENT_TURNS)
    return (placed.join(F.broadcast(begun), ["conversation", "block"], "left")
            .withColumn("segment", F.when(F.col("alone").isNull(), segment).otherwise(0)))


def rotate_perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                        speaker_col: str = "role", text_col: str = "text", narrator: str = "system") -> DataFrame:
    """A row per dialogue and participant.

    Returns ``conversation_col``, ``segment``, ``speaker`` (the participant rendered as
    assistant), ``n_turns``, ``text`` (the rendered dialogue) and ``trained``: character
    positions ``[begin, end)`` in ``text``, from 0, of what the speaker says, end marks
    included. ``narrator`` turns stay system turns and have no perspective.

    Turns stand in order of ``turn_col``, then speaker and text; exact repeats of a turn
    count once. Turns without a speaker are shown as a user's and have no perspective; a
    dialogue in which nobody else speaks gives one row with a null speaker. A null text is
    an empty one. A turn without a conversation or number is a dialogue of its own.
    A dialogue of more than ``SEGMENT_TURNS`` turns is rendered in segments of that many,
    so that no row grows without bound; all others are whole. Other columns are not read.
    """
    own = turns.select(F.col(conversation_col).alias("conversation"), F.col(turn_col).cast("bigint").alias("turn"),
                       F.trim(F.col(speaker_col).cast("string")).alias("speaker"),
                       F.col(text_col).cast("string").alias("said"))
    own = own.withColumn("speaker", F.when(F.col("speaker") != "", F.col("speaker")))
    alone = F.when(F.col("conversation").isNull() | F.col("turn").isNull(),
                   F.xxhash64("conversation", "turn", "speaker", "said"))
    dialogues = (_segments(own.withColumn("alone", alone)).groupBy("conversation", "segment", "alone")
                 .agg(F.sort_array(F.collect_set(F.struct("turn", "speaker", "said"))).alias("turns")))
    speakers = F.array_sort(F.array_distinct(F.filter(
        F.transform("turns", lambda t: t["speaker"]), lambda s: s.isNotNull() & (s != narrator))))
    views = dialogues.select("*", F.explode_outer(speakers).alias("speaker"))

    def part(turn: Column) -> Column:
        mine = F.coalesce(turn["speaker"] == F.col("speaker"), F.lit(False))
        head = (F.when(mine, F.lit(f"{OPEN}assistant\n")).when(turn["speaker"] == narrator, F.lit(f"{OPEN}system\n"))
                .otherwise(F.concat(F.lit(f"{OPEN}user name="), F.coalesce(_plain(turn["speaker"]), F.lit("unknown")), F.lit("\n"))))
        return F.struct(head.alias("head"), F.concat(_plain(turn["said"]), F.lit(CLOSE)).alias("body"), mine.alias("mine"))

    def place(state: Column, p: Column) -> Column:
        begin = state["at"] + F.length(p["head"])
        end = begin + F.length(p["body"])
        return F.struct(end.alias("at"), F.when(p["mine"], F.concat(
            state["trained"], F.array(F.struct(begin.alias("begin"), end.alias("end"))))).otherwise(state["trained"]).alias("trained"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("trained"))
    return (views.withColumn("parts", F.transform("turns", part))
            .select(F.col("conversation").alias(conversation_col), "segment", "speaker", F.size("turns").alias("n_turns"),
                    F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
                    F.aggregate("parts", empty, place)["trained"].alias("trained")))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations from the perspective of each of their participants."""
    return rotate_perspectives(spark.read.parquet(table_path(data_dir, "conversations")))
