"""Render conversations as training text that parses back to exactly the same turns.

The grammar: an assistant turn is ``<s>text</s>``, a user turn is
``[INST] text [/INST]``, any other role is named in the opening mark,
``[INST =role] text [/INST]``.  Control strings inside a text get a backslash
after their first character, which parsing takes off again, so no text can pass
for a mark of the template.  The rendered conversation is parsed again and must
give the source back.  What lies in assistant turns is under the loss mask.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TURN = re.compile(r"<s>(?P<said>.*?)</s>|\[INST(?: =(?P<role>[^\]]*))?\] (?P<asked>.*?) \[/INST\]", re.DOTALL)
_CONTROL = r"(/?s>|INST(?: =[^\]]*)?\]|/INST\])"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The (role, text) turns of a rendered conversation, or None if it does not follow the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if turn is None:
            return None
        if turn["said"] is not None:
            role, text = "assistant", turn["said"]
        else:
            role, text = "user" if turn["role"] is None else unquote(turn["role"]), turn["asked"]
        turns.append((role, _ESCAPED.sub(r"\1\2\3", text)))
        at = turn.end()
    return turns


def _turn(role: str, text: str) -> str:
    if role == "assistant":
        return f"<s>{text}</s>"
    return f"[INST] {text} [/INST]" if role == "user" else f"[INST ={quote(role, safe='')}] {text} [/INST]"


def render(turns: list[tuple[str, str]]) -> str:
    """One string for all turns, with the control strings in their texts escaped."""
    formatted = "".join(_turn(role, _PLAIN.sub(r"\1\\\2\3", text)) for role, text in turns)
    if parse(formatted) != turns:
        raise ValueError("a rendered conversation does not parse back to its turns")
    return formatted


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted``: one row per conversation from rows of ``conv_id, turn, role, text``.

    Turns are in order of ``turn``, ties in order of role and text, repeated
    rows stay.  A null role or text is an empty one, null ids are one
    conversation.  A conversation is one string in the end, so one task holds
    each.
    """
    empty = F.lit("")
    ordered = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", empty).alias("role"),
                                                   F.coalesce("text", empty).alias("text"))))
    talks = turns.groupBy("conv_id").agg(ordered.alias("_turns")) \
        .select("conv_id", F.col("_turns.role").alias("roles"), F.col("_turns.text").alias("texts"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for talk in batches:
            talk["formatted"] = [render(list(zip(roles, texts))) for roles, texts in zip(talk.roles, talk.texts)]
            yield talk[["conv_id", "formatted"]]

    return talks.mapInPandas(write, turns.select("conv_id").schema.add("formatted", "string"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """The turns of each row's ``formatted`` text, parsed: adds ``turns``, an array of (role, text)."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for talk in batches:
            talk["turns"] = [[{"role": role, "text": text} for role, text in parse(x)] for x in talk.formatted]
            yield talk

    turn = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    return formatted.mapInPandas(read, T.StructType([*formatted.schema, T.StructField("turns", T.ArrayType(turn))]))


def round_trip_report(turns: DataFrame) -> DataFrame:
    """Formats all conversations and reads the result back: what came out, and what the loss is taken on."""
    def joined(parts):
        return F.array_join(parts, "")

    back = read_turns(format_conversations(turns))
    said = joined(F.transform(F.filter("turns", lambda t: t.role == "assistant"), lambda t: t.text))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))), 256).alias("turns_sha256"),
        F.length(said).cast("long").alias("loss_chars"), F.sha2(said, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
