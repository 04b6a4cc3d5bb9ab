"""Chat training text from every participant's point of view.

Each dialogue is rendered once per participant: that speaker is the assistant, whose
turns are trained on, and all others are users under their own names. Instructions
(role ``system``) are no participant; they open every view, unmasked turns never
among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSTRUCTION_ROLE = "system"
START, END, ASSISTANT = "<|im_start|>", "<|im_end|>", "<|im_start|>assistant\n"


def _plain(text: Column) -> Column:
    """Text in which turn marks are spaced out, so that nobody can forge a turn."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def render_perspectives(turns: DataFrame, segment_turns: int | None = None, instructions: str | None = INSTRUCTION_ROLE) -> DataFrame:
    """One row per conversation and participant with the whole dialogue.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``. Columns of
    the result: ``conv_id``, ``speaker``, ``segment``, ``n_turns``, ``text`` and
    ``trained``: the spans ``[start, stop)`` of characters to learn from, which are the
    speaker's own words and the end mark after them.

    ``segment`` is 0. For dialogues too long for one row, ``segment_turns`` cuts them after
    so many turn numbers; later segments open with the instructions of those before, which
    ``n_turns`` leaves out. ``instructions`` names the role that gives them; NULL if none does.

    Turns with equal numbers are ordered by speaker and text, and repeated rows are kept. A
    NULL text is an empty turn; rows without a conversation, turn number or speaker are left
    out. Turn marks within a text or name are spaced out, as are line breaks in a name.
    """
    instructs = F.col("name") == instructions if instructions is not None else F.lit(False)
    spoken = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").alias("name"), _plain(F.coalesce("text", F.lit(""))).alias("said")).where(
        "conv_id IS NOT NULL AND turn IS NOT NULL AND name IS NOT NULL")
    segment = F.floor(F.col("turn") / segment_turns) if segment_turns else F.lit(0).cast("long")
    rows = spoken.select("*", segment.alias("segment"), F.lit(0).alias("repeated"))
    if segment_turns:
        given = rows.where(instructs).withColumnRenamed("segment", "given").withColumn("repeated", F.lit(1))
        later = rows.select("conv_id", "segment").distinct()
        rows = rows.unionByName(given.join(later, "conv_id").where("segment > given").drop("given"))

    shown = F.concat(F.lit("user name="), _plain(F.regexp_replace("name", r"[\r\n]", " ")))
    header = F.concat(F.lit(START), F.when(instructs, F.lit("system")).otherwise(shown), F.lit("\n"))
    said = rows.withColumns({"header": header, "body": F.concat("said", F.lit(END))})

    # Places in the text as if all were users, less what the speaker's own headers save.
    keys = ["conv_id", "segment"]
    order = Window.partitionBy(*keys).orderBy("turn", "name", "said")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    own_before = Window.partitionBy(*keys, "name").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    sum_ = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    placed = said.withColumns({"place": F.row_number().over(order), "at": sum_(F.length("header") + F.length("body") + 1, before)})
    start = F.col("at") - sum_(F.length("header") - len(ASSISTANT), own_before) + len(ASSISTANT)
    own = placed.where(~instructs).select(*keys, F.col("name").alias("speaker"), start.alias("start"), (start + F.length("body")).alias("stop"))
    trained = own.groupBy(*keys, "speaker").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("trained"))

    dialogues = placed.groupBy(*keys).agg(
        F.sum(1 - F.col("repeated")).alias("n_turns"), F.sort_array(F.collect_list(F.struct("place", "name", "header", "body"))).alias("turns"))
    speakers = spoken.where(~instructs).select("conv_id", F.col("name").alias("speaker")).distinct()
    views = dialogues.join(speakers, "conv_id").join(trained, [*keys, "speaker"], "left")
    line = lambda t: F.concat(F.when(t["name"] == F.col("speaker"), F.lit(ASSISTANT)).otherwise(t["header"]), t["body"], F.lit("\n"))
    return views.select(
        "conv_id", "speaker", "segment", "n_turns", F.array_join(F.transform("turns", line), "").alias("text"),
        F.coalesce("trained", F.array().cast("array<struct<start:bigint,stop:bigint>>")).alias("trained"))
