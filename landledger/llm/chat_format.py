"""Chat formatting: each dialogue once from the view of every participant.

The participant speaks as the assistant and everybody else as a named user, so a
conversation of k people gives k training texts. Only the participant's own
words are to be learnt; their places in the text are listed in ``learnt``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

SYSTEM = "system"


def _head(role: Column) -> Column:
    """What stands before a turn's words."""
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))


def _unmarked(text: Column) -> Column:
    """The text with the marks that begin or end a turn broken up."""
    return F.replace(text, F.lit("<|im_"), F.lit("<| im_"))


def rotated(turns: DataFrame) -> DataFrame:
    """Renders ``turns`` (conv_id, turn, role, text) for every participant.

    Returns a row per conversation and participant: conv_id, speaker, n_turns, text
    (the whole dialogue), and learnt, an array of the (start, length) in characters
    of the speaker's own words.

    ``role`` names the speaker of a turn; "system" turns stay system turns in all
    views. A turn without a role is said by "unknown", who has no view. A null
    text is empty. Identical rows count once; turns of the same number are
    ordered by role and text. Rows without conversation or turn number have no
    place in a dialogue and are left out. Marks inside a text or a speaker's name
    are broken up, and a name's line breaks are blanks, so that neither can pose
    as a turn.
    """
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
        _unmarked(F.coalesce("text", F.lit(""))).alias("words"),
    ).where("conv_id is not null and turn is not null").distinct()
    speakers = turns.where(F.col("role") != SYSTEM).select("conv_id", F.col("role").alias("speaker")).distinct()
    own = F.col("role") == F.col("speaker")
    head = _head(F.when(own, "assistant").when(F.col("role") == SYSTEM, SYSTEM)
                 .otherwise(F.concat(F.lit("user name="), _unmarked(F.regexp_replace("role", r"\R", " ")))))
    view = Window.partitionBy("conv_id", "speaker").orderBy("turn", "role", "words")
    size = F.length("head") + F.length("words") + F.length("tail")
    placed = (said.join(speakers, "conv_id")
              .withColumns({"head": head, "tail": F.lit("<|im_end|>\n"), "own": own})
              .withColumn("number", F.row_number().over(view))
              .withColumn("start", F.sum(size).over(view.rowsBetween(Window.unboundedPreceding, 0)) - size + F.length("head")))
    line = F.struct("number", F.concat("head", "words", "tail").alias("line"))
    learnt = F.when(F.col("own"), F.struct("start", F.length("words").cast("long").alias("length")))
    return placed.groupBy("conv_id", "speaker").agg(
        F.count("*").alias("n_turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(line)), lambda x: x["line"]), "").alias("text"),
        F.array_sort(F.collect_list(learnt)).alias("learnt"))


def conversation_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation rendered from the view of each of its participants."""
    return rotated(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
