"""Multi-party dialogues rendered from each participant's perspective."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rotated_perspectives(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    narrators: Sequence[str] = ("system",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render every dialogue once for each participant, who speaks as the assistant.

    All other participants appear as users who carry their name; ``narrators``
    set the scene, keep their role and get no perspective of their own.

    Returns (conversation, speaker, part, text, pieces).  ``pieces`` are the
    consecutive parts of ``text``, each with a ``trained`` flag: true for what
    the speaker says and the end mark after it, false for headers and for all
    that others say.

    A dialogue is cut after every ``turns_per_part`` turn numbers, so one
    endless dialogue is spread over many rows and tasks.  Every later part opens
    with the first thing a narrator said, and only those who speak in a part get
    it from their perspective.  Turns are in order of their number, then speaker
    and text; turns without a number form a part of their own, numbered NULL.
    Rows that repeat exactly with their turn number count once; without a number
    all count.  A NULL speaker is called "unknown", a NULL text is empty, and
    rows without conversation are left out.  Control marks inside a text are
    broken up, so no text can pose as another speaker.
    """
    content = F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit("<|"), F.lit("< |"))
    said = turns.where(F.col(conversation_col).isNotNull()).select(
        F.col(conversation_col).alias("conversation"),
        F.floor(F.col(turn_col) / turns_per_part).alias("part"),
        F.col(turn_col).alias("turn"),
        F.replace(F.coalesce(F.col(speaker_col), F.lit("unknown")), F.lit("<|"), F.lit("< |")).alias("speaker"),
        content.alias("content"),
    )
    # Equal turns without a number are told apart by their row.
    copy = F.when(F.col("turn").isNull(), F.monotonically_increasing_id())
    turns_of_part = F.array_sort(F.collect_set(F.struct("turn", "speaker", "content", "copy")))
    parts = said.withColumn("copy", copy).groupBy("conversation", "part").agg(turns_of_part.alias("turns"))
    narrated = F.col("speaker").isin(*narrators) & F.col("turn").isNotNull()
    opening = F.min(F.when(narrated, F.struct("turn", "speaker", "content", F.lit(None).cast("bigint").alias("copy"))))
    cut = F.min("part").isNotNull() & ((F.max("part") > F.min("part")) | (F.count("part") < F.count("*")))
    openings = (
        said.groupBy("conversation")
        .agg(opening.alias("opening"), cut.alias("cut"))
        .where(F.col("cut") & F.col("opening").isNotNull())
        .select("conversation", "opening")
    )
    elsewhere = ~F.col("part").eqNullSafe(F.floor(F.col("opening.turn") / turns_per_part))
    present = F.array_distinct(F.transform("turns", lambda t: t["speaker"]))
    voices = F.array_except(present, F.array(*map(F.lit, narrators)).cast("array<string>"))
    heard = F.when(F.col("opening").isNotNull() & elsewhere, F.concat(F.array("opening"), "turns")).otherwise(F.col("turns"))

    def pieces(turn):
        own = turn["speaker"] == F.col("speaker")
        role = (
            F.when(own, "assistant")
            .when(turn["speaker"].isin(*narrators), turn["speaker"])
            .otherwise(F.concat(F.lit("user name="), turn["speaker"]))
        )
        header = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))
        return F.array(
            F.struct(header.alias("text"), F.lit(False).alias("trained")),
            F.struct(F.concat(turn["content"], F.lit("<|im_end|>\n")).alias("text"), own.alias("trained")),
        )

    spoken = parts.join(openings, "conversation", "left").select(
        "conversation", "part", heard.alias("turns"), F.explode(voices).alias("speaker")
    )
    rendered = spoken.withColumn("pieces", F.flatten(F.transform("turns", pieces)))
    return rendered.select(
        F.col("conversation").alias(conversation_col),
        "speaker",
        "part",
        F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("text"),
        "pieces",
    )
