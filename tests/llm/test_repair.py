"""Repairs against dynamic programming over all edits. All conversations are made up for the tests."""

import hashlib
import random
import re

from product_signals.llm import queries, repair

SCHEMA = "conv_id long, turn long, role string, text string"
GRAMMAR = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """Cost, letters and repaired lines of the best repair of (role, text, fault), trying every edit at every turn."""
    best = {"": (0, "", ())}  # by the last role's initial; only the best way to each counts

    def offer(to, state, way):
        if state not in to or way < to[state]:
            to[state] = way

    def follow(state):
        return {"": "su", "s": "u", "u": "a", "a": "u"}[state]

    def with_inserts(ways):
        for _ in range(3):
            for state, (cost, letters, lines) in list(ways.items()):
                role = follow(state)[-1]
                offer(ways, role, (cost + 2, letters + "I", (*lines, repair.ROLES[role] + ":")))
        return ways
    best = with_inserts(best)
    for role, text, fault in turns:
        after = {}
        for state, (cost, letters, lines) in best.items():
            offer(after, state, (cost + 3, letters + "D", lines))
            if fault not in ("blank", "duplicate"):
                for new in follow(state):
                    extra = fault == "truncated"
                    if role[0] == new:
                        offer(after, new, (cost + extra, letters + "K", (*lines, f"{role}:{text}")))
                    elif new != "s":
                        offer(after, new, (cost + extra + 2, letters + "R", (*lines, f"{repair.ROLES[new]}:{text}")))
        best = with_inserts(after)
    return min(way for state, way in best.items() if state in ("", "a"))


def plain_repair(rows):
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    seen, turns = set(), []
    for _, _, role, text in rows:
        visible = re.sub("[\x20\x09-\x0D]+", "", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    cost, audit, lines = cheapest(turns)
    numbers, initials = [t for known, t, _, _ in rows if known], [r[0] for r, _, _ in turns]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = [sum(f == name for _, _, f in turns) for name in ("blank", "duplicate", "truncated")]
    return (gaps, *faults, sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_made_up_conversations(spark):
    rng, rows = random.Random(2), []
    for c in range(250):
        for turn in range(rng.choice([1, 2, 5, 12, 40, 90])):
            role = rng.choice(["user", "assistant"] if rng.random() < 0.3 else [("user", "assistant")[turn % 2]] * 6 + ["system", "tool", None])
            rows.append((c if c else None, rng.choice([turn, turn, turn, turn + 1, None]), role, rng.choice(["Yes.", "No!", "cut off", "", " \n", None, f"{turn}?", f"Ünd {turn}. \t"])))
    got = {r[0]: tuple(r)[1:] for r in queries.repaired_conversations(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()}
    by_key = {}
    for c, *row in rows:
        by_key.setdefault(c, []).append(row)
    assert got == {c: plain_repair(r) for c, r in by_key.items()}


def test_repaired_turns_alternate(spark):
    rows = [(1, i, role, f"{i} is said.") for i, role in enumerate("user user system assistant assistant user".split())] + [(2, 0, "user", "")]
    inspected = repair.inspect(spark.createDataFrame(rows, SCHEMA)).checkpoint()
    out = repair.repaired_turns(inspected, repair.plan_repairs(inspected)).orderBy("key", "place", "nth").collect()
    assert GRAMMAR.fullmatch("".join(r["role"][0] for r in out)) and {r["key"] for r in out} == {1}
    assert queries.repaired_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
