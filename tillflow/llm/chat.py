"""Chat formatting with perspective rotation for dialogues of any number of speakers.

Each dialogue is rendered once per participant.  That speaker's turns become the assistant's
and are what a model is to learn; all others become named users.  System turns stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.numbering import dense_global_number

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Characters that would end a name in the text; each is written as % and its two-digit code.
NAME_ENDS = "% \t\n\x0b\f\r<>|"


def split_long(turns: DataFrame, max_turns: int, system_speaker: str) -> DataFrame:
    """Add ``part``: 0, or for conversations of over ``max_turns`` the run of turns each is in.

    Such parts also get rows that are not their ``own``: the system turns of earlier parts, and
    each participant of the conversation once, with NULL as what is said.
    """
    turns = turns.withColumn("own", F.lit(True))
    sizes = turns.groupBy("conversation").agg(F.count("*").alias("n")).where(F.col("n") > max_turns).select(F.col("conversation").alias("long")).checkpoint()
    if sizes.isEmpty():
        return turns.withColumn("part", F.lit(0).cast("long"))
    same = F.col("conversation").eqNullSafe(F.col("long"))
    short = turns.join(sizes, same, "left_anti").withColumn("part", F.lit(0).cast("long"))
    order = [F.col(c) for c in ("conversation", "at", "speaker", "said", "tie")]
    # Numbers over all long conversations, sorted in many tasks, minus the first of each.
    numbered = dense_global_number(turns.join(sizes, same, "left_semi").withColumn("tie", F.monotonically_increasing_id()), order).drop("tie")
    firsts = numbered.groupBy(F.col("conversation").alias("long")).agg(F.min("n").alias("first"))
    part = F.floor((F.col("n") - F.col("first")) / max_turns)
    long = numbered.join(firsts, same).withColumn("part", part).drop("long", "first", "n")
    system = F.col("speaker") == system_speaker
    present = long.where(~system).select("conversation", "speaker").distinct().withColumn("part", F.lit(-1).cast("long"))
    parts = long.select(F.col("conversation").alias("long"), F.col("part").alias("to")).distinct()
    added = long.where(system).unionByName(present, allowMissingColumns=True).join(parts, same & (F.col("to") > F.col("part")))
    return short.unionByName(long).unionByName(added.withColumn("part", F.col("to")).withColumn("own", F.lit(False)).drop("long", "to"))


def render_perspectives(
    turns: DataFrame,
    *,
    conversation_col: str = "conv_id",
    order_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    system_speaker: str = "system",
    max_turns: int | None = None,
) -> DataFrame:
    """One row per dialogue and participant: ``conversation, part, speaker, turns, text, learn``.

    ``learn`` lists the code point ranges (``start, end``) of ``text`` with the speaker's own
    words and their end marks; the loss of all else is masked.

    With ``max_turns``, which bounds the memory that a dialogue takes, a longer one is rendered
    in consecutive parts, each for every participant of the whole.  A part opens with the system turns of the parts before it.  ``turns`` does not
    count these, so the last ``turns`` turns of a speaker's parts in order are the dialogue.

    Turns go by their order, NULL first, then by speaker and text.  A NULL text is empty, a
    NULL or empty speaker is ``unknown``, and a turn with a NULL conversation is a dialogue of
    its own.  Repeated turns stay.  Speakers whose names differ are different participants.  A dialogue of system turns alone has no participant and no row.
    Chat marks inside a text are broken up, so that it cannot end its own turn.
    """
    name = F.col(speaker_col).cast("string")
    for end in NAME_ENDS:
        name = F.replace(name, F.lit(end), F.lit(f"%{ord(end):02X}"))
    speaker = F.coalesce(F.nullif(name, F.lit("")), F.lit("unknown"))
    said = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"<\|", "< |")
    plain = turns.select(F.col(conversation_col).alias("conversation"), F.col(order_col).alias("at"), speaker.alias("speaker"), said.alias("said"))
    whole = {"own": F.lit(True), "part": F.lit(0).cast("long")}
    known = plain.where(F.col("conversation").isNotNull())
    known = known.withColumns(whole) if max_turns is None else split_long(known, max_turns, system_speaker)
    alone = plain.where(F.col("conversation").isNull()).withColumns(whole).withColumn("alone", F.monotonically_increasing_id())
    parts = known.unionByName(alone, allowMissingColumns=True).groupBy("conversation", "part", "alone").agg(
        # array_sort puts a NULL field first within structs.
        F.array_sort(F.collect_list(F.when(F.col("said").isNotNull(), F.struct("at", "speaker", "said")))).alias("all"),
        F.collect_set("speaker").alias("speakers"),
        F.count_if("own").cast("int").alias("turns"),
    )
    views = parts.withColumn("speaker", F.explode(F.array_remove("speakers", system_speaker)))

    def head(turn: Column) -> Column:
        named = F.concat(F.lit("user name="), turn["speaker"])
        role = F.when(turn["speaker"] == F.col("speaker"), "assistant").when(turn["speaker"] == system_speaker, "system").otherwise(named)
        return F.concat(F.lit(OPEN), role, F.lit("\n"))

    pieces = F.transform("all", lambda t: F.struct(head(t).alias("head"), F.concat(t["said"], F.lit(CLOSE)).alias("body"), (t["speaker"] == F.col("speaker")).alias("own")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("learn"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["head"])
        end = begin + F.length(piece["body"])
        own = F.array_append(state["learn"], F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(piece["own"], own).otherwise(state["learn"]).alias("learn"))

    return views.withColumn("pieces", pieces).select(
        "conversation",
        "part",
        "speaker",
        "turns",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("pieces", start, step, lambda s: s["learn"]).alias("learn"),
    )
