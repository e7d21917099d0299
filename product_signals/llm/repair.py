"""Repairs conversations so that turns alternate: an optional system turn, then user and assistant in turn.

Blank and repeated turns must go; others may stay, change their role or go, and empty turns may come in.
Every edit has a cost, and the cheapest edits count, of equally cheap ones those whose letters come first:
D (delete), I (insert), K (keep), R (change role).

Turns are sorted over all tasks, so that a very long conversation lies in several, and cut into segments
of a bounded number of turns. A depth-first branch-and-bound search finds the best edits of a segment
between any two roles that it may join (``search``); then the segments of a conversation are joined two
by two (``join_ways``). Only letters, not texts, come together for that, about a dozen for each turn.

Defined cases: NULL ids are one conversation; NULL roles and texts count as one space; turns are ordered by their number, NULL first,
then by role and text; repeated rows are repeated turns; a conversation without turns, and one that is
best deleted whole, come out empty; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SEGMENT_BITS = 5  # a segment has up to 32 turns
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs
ROLES = {"u": "user", "a": "assistant"}

# What the turns so far end with: nothing yet, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = "0sua"
NEXT = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
COMPLETE = START + ASSISTANT

Way = tuple[int, str, str]  # cost, letters of the edits, what the turns end with


def _edits(turn: str | None, state: str):
    """Cost, letter and new state of all edits at a turn: its role's initial, and after it ``x`` if it must go or ``t`` if truncated."""
    for role in NEXT[state].replace("s", ""):
        yield INSERT, "I", role
    if turn is None:
        return
    yield DELETE, "D", state
    if turn[1] != "x":
        extra = TRUNCATED if turn[1] == "t" else 0
        for role in NEXT[state]:
            if turn[0] == role:
                yield extra, "K", role
            elif role != "s":
                yield extra + REROLE, "R", role


@lru_cache(maxsize=100_000)
def search(turns: str, start: str, ends: str) -> Way | None:
    """The best edits of ``turns`` (two letters each) that lead from the state ``start`` to one of ``ends``.

    Whatever follows a turn costs at least the cheapest treatment of every later turn by itself. A prefix goes
    no further when it can't beat the best complete repair found, or when another one has reached the same
    turn and state at less cost, or at the same cost with earlier letters.
    """
    steps = [turns[i:i + 2] for i in range(0, len(turns), 2)]
    at_least = [0] * (len(steps) + 1)
    for i in range(len(steps) - 1, -1, -1):
        role, fault = steps[i]
        at_least[i] = at_least[i + 1] + (DELETE if fault == "x" else min(DELETE, (fault == "t") * TRUNCATED + (role not in "sua") * REROLE))
    best: Way | None = None
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, "", 0, start)]
    while stack:
        cost, letters, i, state = stack.pop()
        if best and (cost + at_least[i], letters) >= (best[0], best[1]) or reached.get((i, state), (cost + 1,)) <= (cost, letters):
            continue
        reached[i, state] = cost, letters
        if i == len(steps) and state in ends:
            best = cost, letters, state
            continue
        ways = [(cost + c, letters + letter, i + (letter != "I"), new) for c, letter, new in _edits(steps[i] if i < len(steps) else None, state)]
        stack += sorted(ways, key=lambda w: (w[0] + at_least[w[2]], w[1]), reverse=True)  # the most promising is looked at first
    return best


def join_ways(left: list[dict], right: list[dict]) -> list[dict]:
    """The best way through two neighbours for every first and last state; ``path`` lists the states between segments."""
    best: dict[tuple[str, str], dict] = {}
    for a in left:
        for b in right:
            if a["last"] == b["first"]:
                way = {"first": a["first"], "last": b["last"], "cost": a["cost"] + b["cost"], "audit": a["audit"] + b["audit"], "path": a["path"] + b["path"]}
                old = best.get((way["first"], way["last"]))
                if old is None or (way["cost"], way["audit"], way["path"]) < (old["cost"], old["audit"], old["path"]):
                    best[way["first"], way["last"]] = way
    return list(best.values())


def ways_through(turns: str, only: bool) -> list[dict]:
    """The best edits of a segment for every pair of states around it; of the only segment, the best of all."""
    pairs = [(START, COMPLETE)] if only else [(a, b) for a in "0sua" for b in "0sua"]
    found = [(a, search(turns, a, b)) for a, b in pairs]
    return [{"first": a, "last": w[2], "cost": w[0], "audit": w[1], "path": w[2]} for a, w in found if w]


def best_way(segments: list[list[dict]]) -> dict:
    """The best edits of a whole conversation from the ways through its segments."""
    while len(segments) > 1:
        segments = [join_ways(*segments[i:i + 2]) if i + 1 < len(segments) else segments[i] for i in range(0, len(segments), 2)]
    return min((w for w in segments[0] if w["first"] == START and w["last"] in COMPLETE), key=lambda w: (w["cost"], w["audit"]))


def inspect(turns: DataFrame, *, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """key, turn, role, text, place (their order) and fault of every turn: blank, duplicate, truncated or NULL."""
    rows = turns.select(F.col(key).alias("key"), F.col(turn).alias("turn"), *[F.coalesce(F.col(c), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    order = [F.asc_nulls_first("key"), F.asc_nulls_first("turn"), "role", "text"]
    # Written once, as places would change if the rows were sorted again.
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    same = ["key", "role", "digest"]
    marked = rows.withColumn("digest", F.sha2("text", 256))
    repeated = marked.groupBy(*same).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return (marked.alias("m").join(repeated.alias("r"), [F.col(f"m.{c}").eqNullSafe(F.col(f"r.{c}")) for c in same], "left")
            .select("m.key", "turn", "m.role", "text", "place", fault.alias("fault")))


_WAYS = "array<struct<first:string,last:string,cost:long,audit:string,path:string>>"
_PLAN = "cost long, audit string, illegal long, edits array<struct<place:long,nth:int,edit:string,role:string>>"


def _ways(turns: pd.Series, only: pd.Series) -> pd.Series:
    return pd.Series([ways_through(t, o) for t, o in zip(turns, only)])


def _joined(conversations: pd.Series) -> pd.DataFrame:
    """The best repair from the segments in order (place of the first turn, turns, ways)."""
    out = []
    for segments in conversations:
        segments = list(segments)
        way, edits, state = best_way([list(s["ways"]) for s in segments]), [], START
        for segment, last in zip(segments, way["path"]):
            at, end = segment["place"], segment["place"] + len(segment["turns"]) // 2 - 1
            letters = next(w["audit"] for w in segment["ways"] if w["first"] == state and w["last"] == last)
            for nth, letter in enumerate(letters):
                kept = letter == "K" and segment["turns"][2 * (at - segment["place"])]
                state = state if letter == "D" else kept or NEXT[state][-1]
                edits.append({"place": min(at, end), "nth": nth, "edit": letter, "role": ROLES[state] if letter in "IR" else None})
                at += letter != "I"
        initials = "".join(s["turns"] for s in segments)[::2]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        out.append((way["cost"], way["audit"], illegal, edits))
    return pd.DataFrame(out, columns=["cost", "audit", "illegal", "edits"])


def plan_repairs(inspected: DataFrame) -> DataFrame:
    """key, cost, audit (letters of the edits in order), illegal (neighbouring roles that may not follow each other) and
    edits of every conversation. ``inspected`` comes from ``inspect``."""
    letters = F.concat(F.rpad(F.substring("role", 1, 1), 1, " "), F.when(F.col("fault") == "truncated", "t").when(F.col("fault").isNotNull(), "x").otherwise("."))
    segments = (inspected.groupBy("key", F.shiftright("place", SEGMENT_BITS).alias("segment"))
                .agg(F.min("place").alias("place"), F.array_sort(F.collect_list(F.struct("place", letters.alias("letters")))).alias("turns"))
                .withColumn("turns", F.array_join("turns.letters", "")))
    ways, joined = F.pandas_udf(_ways, _WAYS), F.pandas_udf(_joined, _PLAN)
    ends = inspected.groupBy("key").agg(F.shiftright(F.min("place"), SEGMENT_BITS).alias("one"), F.shiftright(F.max("place"), SEGMENT_BITS).alias("other"))
    return (segments.alias("s").join(ends.alias("e"), F.col("s.key").eqNullSafe(F.col("e.key")))
            .select("s.key", "place", "turns", ways("turns", F.col("one") == F.col("other")).alias("ways"))
            .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("place", "turns", "ways"))).alias("segments"))
            .select("key", joined("segments").alias("found")).select("key", "found.*"))


def repaired_turns(inspected: DataFrame, plans: DataFrame) -> DataFrame:
    """key, place, nth, edit, role and text of every turn that stays or comes in, in order of place and nth."""
    edits = plans.select("key", F.explode("edits").alias("e")).select("key", "e.*").where("edit <> 'D'")
    own = inspected.select("place", F.col("role").alias("old"), F.col("text").alias("said"))
    inserted = F.col("edit") == "I"
    return (edits.join(own, "place").select("key", "place", "nth", "edit", F.coalesce("role", "old").alias("role"),
                                            F.when(inserted, "").otherwise(F.col("said")).alias("text")))
