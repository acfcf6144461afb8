"""Multi-party dialogues rendered once from the view of every participant.

In a participant's view their own turns are the assistant's, all others speak as named users,
and the loss covers the assistant's words only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vocabgraph.llm.common import text_of

START, END = "<|im_start|>", "<|im_end|>"


def _plain(said: Column) -> Column:
    """Text in which control marks are no longer marks, so that nobody can forge a turn."""
    return F.regexp_replace(said, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def _header(speaker: Column, turn: Column, narrator: str) -> Column:
    who = turn["speaker"]
    return F.concat(F.lit(START), F.when(who == speaker, "assistant").when(who == narrator, "system").otherwise(
        F.concat(F.lit("user name="), F.translate(_plain(who), "\r\n", "  "))), F.lit("\n"))


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text", narrator: str = "system") -> DataFrame:
    """One row per conversation and participant: ``perspective`` (the speaker rendered as the
    assistant), ``turns``, ``text`` and ``loss_spans``, the [start, end) character ranges of ``text``
    that the assistant says, end marks included.

    Dialogues are rendered whole. Turns are in order of their number, then speaker and text; a null
    number comes first. The narrator's turns set the scene and take no perspective of their own; a
    conversation of the narrator alone gives no row. A null speaker is named "unknown", a null text
    is empty, and repeated turns stay. Null conversation ids form one conversation. Control marks in
    texts and names are written with spaces, ``<| im_end |>``, and line breaks in names as spaces.
    """
    said = turns.select(
        F.struct(F.col(conv_col)).alias("key"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("unknown")).alias("speaker"), _plain(text_of(text_col)).alias("text"))
    dialogues = said.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("said"),
        F.sort_array(F.collect_set(F.when(F.col("speaker") != narrator, F.col("speaker")))).alias("views"))
    rendered = dialogues.withColumn("perspective", F.explode("views"))
    speaker = F.col("perspective")
    pieces = F.transform("said", lambda t: F.struct(
        _header(speaker, t, narrator).alias("head"), F.concat(t["text"], F.lit(END)).alias("body"),
        (t["speaker"] == speaker).alias("own")))
    rendered = rendered.withColumn("pieces", pieces)
    empty = F.expr("named_struct('at', 0L, 'spans', cast(array() as array<struct<start:bigint,end:bigint>>))")

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.char_length(piece["head"])
        stop = begin + F.char_length(piece["body"])
        span = F.array(F.struct(begin.alias("start"), stop.alias("end")))
        return F.struct((stop + 1).alias("at"), F.when(piece["own"], F.concat(state["spans"], span)).otherwise(
            state["spans"]).alias("spans"))

    return rendered.select(
        F.col(f"key.{conv_col}").alias(conv_col), "perspective", F.size("said").alias("turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("pieces", empty, step)["spans"].alias("loss_spans"))
