"""Perspective rotation: one training example of a dialogue for each of its speakers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Turns rendered into one example part; longer dialogues continue in the next part.
PART_TURNS = 64
NARRATOR = "system"
NAMELESS = "unnamed"


def header(speaker: Column, perspective: Column) -> Column:
    """Opening of a message: the perspective's own are the assistant's, others are named users."""
    return (
        F.when(speaker == NARRATOR, F.lit("<|im_start|>system\n"))
        .when(speaker == perspective, F.lit("<|im_start|>assistant\n"))
        .otherwise(F.concat(F.lit("<|im_start|>user name="), speaker, F.lit("\n")))
    )


def rotate_perspectives(
    turns: DataFrame, dialogue: str = "conv_id", order: str = "turn", speaker: str = "role", text: str = "text"
) -> DataFrame:
    """Render every dialogue once for each participant, with that speaker as the assistant.

    Returns one row for each dialogue, perspective and part: the dialogue id,
    ``perspective``, ``block`` and ``part`` (their order is that of the dialogue;
    almost every dialogue has one of each), ``n_turns``, ``text`` and ``mask``,
    the spans of ``text`` to train on as (start, end) character offsets: what
    the perspective's speaker says, with the closing mark. Concatenating the
    parts gives the whole dialogue, so the longest one never has to fit into one
    row. System turns are shown in every perspective and have none of their own.

    A turn that is there twice with the same speaker and words is rendered once;
    different turns of one number follow each other by speaker and words. Turns
    without a number come first, a null text is an empty message, and turns
    without a speaker belong to one called ``unnamed``. A dialogue of system
    turns only gives no row, as does an empty table. Turns without a dialogue id
    form one dialogue of their own. Other columns are left out.
    """
    said = turns.select(
        F.col(dialogue).alias("_dialogue"),
        F.col(order).alias("_order"),
        F.coalesce(F.col(speaker), F.lit(NAMELESS)).alias("_speaker"),
        F.coalesce(F.col(text), F.lit("")).alias("_text"),
    ).distinct()
    block = F.coalesce(F.floor(F.col("_order") / PART_TURNS), F.lit(-1)).cast("long")
    # Dealt by dialogue and block of turns, so a dialogue with most of the rows is spread.
    in_block = Window.partitionBy("_dialogue", "block").orderBy("_order", "_speaker", "_text")
    placed = said.withColumn("block", block).withColumn("_row", F.row_number().over(in_block) - 1)
    people = said.filter(F.col("_speaker") != NARRATOR).select(F.col("_dialogue").alias("_of"), F.col("_speaker").alias("perspective"))
    seen = placed.join(people.distinct(), F.col("_dialogue").eqNullSafe(F.col("_of")))
    own = F.col("_speaker") == F.col("perspective")
    parts = seen.groupBy("_dialogue", "perspective", "block", F.floor(F.col("_row") / PART_TURNS).alias("part")).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "_row",
                    header(F.col("_speaker"), F.col("perspective")).alias("head"),
                    F.concat("_text", F.lit("<|im_end|>\n")).alias("body"),
                    own.alias("own"),
                )
            )
        ).alias("_said")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def add(state: Column, m: Column) -> Column:
        begin = state["at"] + F.length(m["head"])
        end = begin + F.length(m["body"])
        # The line break after the closing mark is the template's, not the speaker's.
        span = F.array(F.struct(begin.alias("start"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(m["own"], F.concat(state["mask"], span)).otherwise(state["mask"]).alias("mask"))

    return parts.select(
        F.col("_dialogue").alias(dialogue),
        "perspective",
        "block",
        "part",
        F.size("_said").alias("n_turns"),
        F.array_join(F.transform("_said", lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
        F.aggregate("_said", start, add, lambda s: s["mask"]).alias("mask"),
    )
