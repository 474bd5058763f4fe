"""Chat formatting: conversations as one training text each, with a loss mask.

A formatted conversation starts with ``<s>``; each block of adjacent turns by
one role is ``<role mark>text</s>``, further turns of the block follow after
``[NEXT]``. Control strings inside texts get a backslash after their first
character, which :func:`turns_of` takes out again. Spark expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text import let, running

#: Marks that open a block; any other role is written out between [ROLE] and [/ROLE].
ROLE_MARKS = {"user": "[INST]", "assistant": "[/INST]", "system": "<<SYS>>"}
START, END, NEXT = "<s>", "</s>", "[NEXT]"
#: What follows the first character of a control string.
CONTROL_REST = r"(?:/?s>|/?INST\]|<SYS>>|/?ROLE\]|NEXT\])"
OPENING = r"(?:\[INST\]|\[/INST\]|<<SYS>>|\[ROLE\](?s:.*?)\[/ROLE\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL_REST})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={CONTROL_REST})", "$1$2")


def _opening(role: Column) -> Column:
    mark = F.concat(F.lit("[ROLE]"), escape(role), F.lit("[/ROLE]"))
    for name, text in ROLE_MARKS.items():
        mark = F.when(role == name, F.lit(text)).otherwise(mark)
    return mark


def format_conversations(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss`` of every conversation.

    ``loss`` lists the (start, length) of the assistant texts in ``formatted``,
    in characters from 0. Turns are ordered by ``turn``, nulls first; equal turns
    by role, then text, and repeated rows stay. A null text or role is empty.
    No rows give no rows; other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def piece(turn: Column, k: Column) -> Column:
        joins_last = F.coalesce(F.get(F.col("turns"), k - 1)["role"] == turn["role"], F.lit(False))
        joins_next = F.coalesce(F.get(F.col("turns"), k + 1)["role"] == turn["role"], F.lit(False))
        return F.struct(
            F.when(joins_last, F.lit(NEXT)).otherwise(_opening(turn["role"])).alias("before"),
            escape(turn["text"]).alias("text"),
            F.when(joins_next, F.lit("")).otherwise(F.lit(END)).alias("after"),
            (turn["role"] == "assistant").alias("learn"),
        )

    pieces = turns.select("conv_id", F.transform("turns", piece).alias("pieces"))
    sizes = F.transform("pieces", lambda p: F.length(p["before"]) + F.length(p["text"]) + F.length(p["after"]))

    def learned(ends: Column) -> Column:
        def place(p: Column, k: Column) -> Column:
            start = F.lit(len(START)) + F.get(ends, k) - F.length(p["after"]) - F.length(p["text"])
            return F.when(p["learn"], F.struct(start.alias("start"), F.length(p["text"]).alias("length")))

        return F.array_compact(F.transform("pieces", place))

    return pieces.select(
        "conv_id",
        F.concat(F.lit(START), F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"], p["after"])), "")).alias("formatted"),
let(running(sizes, lambda a, b: a + b), learned).alias("loss"),
    )


def turns_of(formatted: Column) -> Column:
    """Read a formatted conversation back: an array of (role, text), one per turn."""
    blocks = F.regexp_extract_all(formatted, F.lit(rf"{OPENING}(?s:.*?){END}"), F.lit(0))

    def turns(block: Column) -> Column:
        opening = F.regexp_extract(block, f"^{OPENING}", 0)
        role = unescape(F.regexp_replace(opening, r"^\[ROLE\]|\[/ROLE\]$", ""))
        for name, mark in ROLE_MARKS.items():
            role = F.when(opening == mark, F.lit(name)).otherwise(role)
        body = F.substring(block, F.length(opening) + 1, F.length(block) - F.length(opening) - len(END))
        return F.transform(F.split(body, r"\[NEXT\]"), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def formatted_digest(rows: DataFrame) -> DataFrame:
    """Format conversations and read them back: turns, text under the loss mask and total length."""
    read = format_conversations(rows).withColumn("turns", turns_of(F.col("formatted")))
    learned = F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    read = read.withColumn("learned", learned)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
