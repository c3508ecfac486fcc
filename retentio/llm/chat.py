"""Chat formatting that provably reads back.

A conversation becomes one text in which every turn is marked:

    <|im_start|>role
    what was said<|im_end|>

What was said may itself hold such marks, or those of other chat formats. Each
turn is therefore rendered plainly and read again by the parser; only if that
doesn't give back the very same turn, its control strings are broken up with
backslashes, which the parser takes out again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Strings that chat models take as control tokens; none may stand inside a text.
CONTROL_STRINGS = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
# Java's syntax needs these characters escaped.
_SPECIAL = re.compile(r"([\[\]|<>/\\])")
CONTROL = "|".join(_SPECIAL.sub(r"\\\1", c) for c in CONTROL_STRINGS)
CONFLICT = r"\\|" + "|".join(rf"{_SPECIAL.sub(r'\\\1', c[0])}(?={_SPECIAL.sub(r'\\\1', c[1:])})" for c in CONTROL_STRINGS)
# A role ends at the first line feed without a backslash before it.
ROLE = r"(?s)^[^\\\n]*+(?:\\.[^\\\n]*+)*+"
TURNS = "array<struct<role:string,text:string>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONFLICT, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def parse(chat: Column) -> Column:
    """The turns of a formatted text; null if a control string stands inside a turn."""
    def turn(part: Column) -> Column:
        own = F.substr(part, F.lit(len(START) + 1))
        role = F.regexp_extract(own, ROLE, 0)
        text = F.substr(own, F.length(role) + 2)
        return F.when(~own.rlike(CONTROL), F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    parts = F.split(chat, _SPECIAL.sub(r"\\\1", END))
    turns = F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)
    return F.when(~F.exists(turns, lambda t: t.isNull()), turns)


def format_turns(rows: DataFrame) -> DataFrame:
    """conv_id, chat (the formatted text), loss_spans (where the assistant's texts stand in it: start from 0, length).

    rows: conv_id, turn, role, text. Turns go by number, without one first, and
    equal numbers by role and text; repeated rows are turns of their own. A null role or text is empty.
    """
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    role, text = F.col("role"), F.col("text")
    source = F.array(F.struct("role", "text"))
    broken_role = F.regexp_replace(escape(role), "\n", "\\\\\\\n")
    tries = [(role, text), (broken_role, escape(text))]
    reads_back = [F.when(F.coalesce(parse(render(*t)) == source, F.lit(False)), F.struct(t[0].alias("role"), t[1].alias("text"))) for t in tries]
    shown = F.coalesce(*reads_back, F.raise_error(F.lit("a turn does not read back")).cast("struct<role:string,text:string>"))
    turns = rows.select("conv_id", F.struct("turn", "role", "text", shown.alias("shown")).alias("row")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("row")).alias("rows"))

    def spans(chats: DataFrame) -> DataFrame:
        # Running positions: what a turn takes up is its marks, its role, a line feed and its text.
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

        def add(state: Column, row: Column) -> Column:
            before = state["at"] + len(START) + F.length(row["shown"]["role"]) + 1
            size = F.length(row["shown"]["text"])
            own = F.when(row["role"] == "assistant", F.array(F.struct(before.alias("start"), size.alias("length")))).otherwise(
                F.array().cast("array<struct<start:int,length:int>>"))
            return F.struct((before + size + len(END)).alias("at"), F.concat(state["spans"], own).alias("spans"))

        return chats.withColumn("loss_spans", F.aggregate("rows", start, add)["spans"])

    chat = F.array_join(F.transform("rows", lambda row: render(row["shown"]["role"], row["shown"]["text"])), "")
    return spans(turns).select("conv_id", chat.alias("chat"), "loss_spans")


def read_back(chats: DataFrame) -> DataFrame:
    """conv_id, turns (role and text as they were), loss_text (all text under the loss spans, as it was)."""
    own = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("chat"), s["start"] + 1, s["length"])))
    return chats.select("conv_id", parse(F.col("chat")).cast(TURNS).alias("turns"), F.array_join(own, "").alias("loss_text"), "chat")
