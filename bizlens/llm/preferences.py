"""Preference pairs from chosen and rejected versions of conversations.

The two versions of a conversation start with the same turns. That longest
common prefix is rendered once, as the prompt; what follows in each version
becomes a completion whose segments say whether a model learns from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _plain(text: Column) -> Column:
    """The text with one more backslash in each ``<|``, so that it can't pass for the start of a turn."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _heading(turn: Column) -> Column:
    return F.concat(F.lit("<|"), _plain(turn.role), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(_plain(turn.text), F.lit("\n"))


def _rendered(turn: Column) -> Column:
    return F.concat(_heading(turn), _body(turn))


def _segments(turns: Column) -> Column:
    """A heading and a body per turn; only what the assistant says is learned."""
    parts = lambda t: F.array(
        F.struct(_heading(t).alias("text"), F.lit(False).alias("learned")),
        F.struct(_body(t).alias("text"), (t.role == "assistant").alias("learned")),
    )
    return F.flatten(F.transform(turns, parts))


def preference_pairs(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation: ``prompt``, ``prompt_turns``, ``chosen`` and ``rejected``.

    ``turns`` has ``id_column``, ``turn``, ``role``, ``text`` and ``chosen``,
    which says to which version a row belongs. ``chosen`` and ``rejected`` in
    the result are arrays of segments with ``text`` and ``learned``. Turns are
    ordered by number, then role and text; rows that repeat wholly count
    once. ``<|`` inside a text or role becomes ``<\\|``, and ``<\\|`` gets another
    backslash, so the change can be undone. A missing role or text counts as empty, and rows without ``chosen``
    are ignored. Equal versions have empty completions, and a conversation
    with one version has an empty prompt and one empty completion. One
    conversation is one training example, so it has to fit into memory.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    version = lambda wanted: F.array_sort(F.collect_set(F.when(F.col("chosen") == wanted, turn)))
    both = turns.where("chosen IS NOT NULL").groupBy(id_column).agg(version(True).alias("a"), version(False).alias("b"))
    said = lambda t: F.struct(t.role, t.text)
    same = F.zip_with("a", "b", lambda x, y: x.isNotNull() & y.isNotNull() & said(x).eqNullSafe(said(y)))
    first_other = F.array_position(same, F.lit(False))
    split = both.withColumn("n", F.when(first_other == 0, F.size(same)).otherwise(first_other - 1).cast("int"))
    after = lambda c: _segments(F.slice(c, F.col("n") + 1, F.greatest(F.size(c) - F.col("n"), F.lit(0))))
    prompt = F.array_join(F.transform(F.slice("a", F.lit(1), F.col("n")), _rendered), "")
    return split.select(id_column, prompt.alias("prompt"), F.col("n").alias("prompt_turns"), after("a").alias("chosen"), after("b").alias("rejected"))
