"""Training texts from chat logs kept as events.

A log holds, per conversation and in order of ``seq``, what happened to each message: it was sent
whole, streamed in pieces, edited or generated anew. The fold keeps what each message said in the
end; the template then marks the turns and says which parts a model learns from.

    event     effect on the message
    message   its text is this text
    delta     this text follows what is there
    edit      its text is replaced by this text
    restart   its text is dropped; pieces that follow make a new one
    delete    the message goes

Defined cases: a NULL text is empty; a NULL role is an empty one; messages stand in the order of
their first event; events with equal ``seq`` are ordered by kind, role and text; repeated events
are folded as often as they come; unknown kinds are an error; an empty log gives an empty result.
A conversation is one row of the result, so it must fit one.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
KINDS = ("message", "delta", "edit", "restart", "delete")


def fold_events(events: DataFrame) -> DataFrame:
    """conv_id and turns (array of role, text) of an event log: conv_id, seq, message_id, kind, role, text."""
    kind = F.when(F.col("kind").isin(*KINDS), F.col("kind")).otherwise(
        F.raise_error(F.concat(F.lit("unknown kind of chat event: "), F.coalesce("kind", F.lit("NULL")))))
    event = F.struct(F.col("seq"), kind.alias("kind"), F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
    # Dealt by conversation once; the messages of a conversation are then already together.
    messages = (events.repartition("conv_id").groupBy("conv_id", "message_id")
                .agg(F.array_sort(F.collect_list(event)).alias("events")))
    numbered = F.transform("events", lambda e, i: F.struct(i.alias("i"), e["kind"].alias("kind"), e["text"].alias("text")))
    last_start = F.coalesce(F.array_max(F.transform(F.filter("numbered", lambda e: e["kind"] != "delta"), lambda e: e["i"])), F.lit(0))
    kept = F.filter("numbered", lambda e: (e["i"] >= F.col("last_start")) & (e["kind"] != "restart"))
    folded = (messages.withColumn("numbered", numbered).withColumn("last_start", last_start)
              .where(F.element_at("events", F.col("last_start") + 1)["kind"] != "delete")
              .select("conv_id", F.struct(F.col("events")[0]["seq"].alias("seq"), F.col("message_id"),
                                          F.col("events")[0]["role"].alias("role"),
                                          F.array_join(F.transform(kept, lambda e: e["text"]), "").alias("text")).alias("turn")))
    turns = F.transform(F.array_sort(F.collect_list("turn")), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return folded.groupBy("conv_id").agg(turns.alias("turns"))


def escape(text: str) -> str:
    r"""``text`` without the sequence ``<|``: one more backslash goes between the two signs."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render(turns: list[tuple[str, str]], learned_role: str = LEARNED_ROLE) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans (end exclusive) of the texts to learn from."""
    parts, at, spans = [], 0, []
    for role, text in turns:
        head, body, tail = f"{START}{_escape_role(role)}\n", escape(text), f"{END}\n"
        if role == learned_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, tail]
        at += len(head) + len(body) + len(tail)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns = []
    for turn in formatted.split(START)[1:]:
        role, _, text = turn.partition("\n")
        turns.append((_unescape_role(role), unescape(text[:text.rindex(END)])))
    return turns


def format_conversations(events: DataFrame) -> DataFrame:
    """conv_id, formatted and loss_spans (code points, end exclusive) of every conversation of an event log."""
    @F.pandas_udf("formatted string, loss_spans array<struct<first:int,end:int>>")
    def rendered(turns: pd.Series) -> pd.DataFrame:
        made = [render([(t["role"], t["text"]) for t in ts]) for ts in turns]
        return pd.DataFrame({"formatted": [m[0] for m in made],
                             "loss_spans": [[{"first": a, "end": b} for a, b in m[1]] for m in made]})

    return fold_events(events).withColumn("out", rendered("turns")).select("conv_id", "out.*")
