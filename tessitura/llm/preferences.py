"""Preference data: one prompt with a chosen and a rejected completion for each conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: The role whose words a model is trained on.
TRAINED_ROLE = "assistant"


def without_marks(turn: Column) -> Column:
    """A turn whose own chat marks can't be read as the start or end of one: a backslash follows their ``<``."""

    def escaped(text: Column) -> Column:
        return F.regexp_replace(text, r"<(?=\\*\|im_(start|end)\|>)", r"<\\")

    return F.struct(turn["turn"].alias("turn"), escaped(turn["role"]).alias("role"), escaped(turn["text"]).alias("text"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def render(turns: Column) -> Column:
    """Turns as chat markup, in order."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(TURN_END))), "")


def trained_spans(turns: Column) -> Column:
    """Code-point ranges of :func:`render` that hold the trained role's words and their end mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_head(turn))
        end = begin + F.length(turn["text"]) + len(TURN_END)
        span = F.array(F.struct(begin.alias("start"), (end - 1).alias("end")))
        spans = F.when(turn["role"] == TRAINED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, step, lambda state: state["spans"])


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """Number of leading turns that both conversations have alike."""
    alike = F.zip_with(chosen, rejected, lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    first_other = F.array_position(alike, False)
    return F.when(first_other > 0, first_other - 1).otherwise(F.size(alike)).cast("int")


def format_preferences(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``(id, n_prompt_turns, prompt, chosen, rejected, chosen_mask, rejected_mask)`` per conversation.

    Both inputs have one row for each turn: the id, ``turn``, ``role`` and ``text``.  The leading
    turns that both share become the prompt; what follows on each side is its completion.
    Two equal conversations give a full prompt and two empty completions.  Chat marks inside
    texts are escaped by a backslash.  The masks give the ranges of a completion that count in training.  Turns are ordered by
    ``turn``, ties by role and text; repeated rows count once; null roles and texts are empty.
    A conversation that only one side has gets no prompt and an empty completion for the
    other.  Rows without an id are left out.  A conversation is one training example and so
    one row, however many conversations are copies of one another.
    """

    def turns(side: DataFrame, name: str) -> DataFrame:
        turn = F.struct(
            F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
        )
        return side.filter(F.col(id_col).isNotNull()).select(F.col(id_col), F.lit(name).alias("side"), turn.alias("t"))

    def of(name: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("side") == name, F.col("t")))).alias(name)

    pairs = turns(chosen, "chosen").union(turns(rejected, "rejected")).groupBy(id_col).agg(of("chosen"), of("rejected"))
    pairs = pairs.withColumn("n_prompt_turns", shared_turns(F.col("chosen"), F.col("rejected")))
    pairs = pairs.withColumns({side: F.transform(side, without_marks) for side in ("chosen", "rejected")})

    def rest(side: str) -> Column:
        return F.slice(side, F.col("n_prompt_turns") + 1, F.size(side))

    pairs = pairs.select(
        id_col,
        "n_prompt_turns",
        render(F.slice("chosen", F.lit(1), F.col("n_prompt_turns"))).alias("prompt"),
        rest("chosen").alias("chosen"),
        rest("rejected").alias("rejected"),
    )
    return pairs.select(
        id_col,
        "n_prompt_turns",
        "prompt",
        render(F.col("chosen")).alias("chosen"),
        render(F.col("rejected")).alias("rejected"),
        trained_spans(F.col("chosen")).alias("chosen_mask"),
        trained_spans(F.col("rejected")).alias("rejected_mask"),
    )
