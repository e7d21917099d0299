"""Chat logs: folding of events and reversible formatting. All turns are made up for the tests."""

import pytest
from hypothesis import given, strategies as st

from product_signals.llm import chat

SCHEMA = "conv_id long, seq long, message_id long, kind string, role string, text string"
SIGNS = st.lists(st.sampled_from(["<", "|", "\\", "<|", "im_end", "|>", "\n", "a", chat.START, chat.END]), max_size=12).map("".join)


@given(st.lists(st.tuples(SIGNS, SIGNS), max_size=5))
def test_format_is_reversible(turns):
    formatted, spans = chat.render(turns, "a")
    assert chat.parse(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [t for r, t in turns if r == "a"]


def test_fold(spark):
    log = [(1, 1, 1, "message", "user", "hi"), (1, 2, 2, "message", "assistant", ""), (1, 3, 2, "delta", None, "wro"), (1, 4, 2, "delta", None, "ng"),
           (1, 5, 2, "restart", None, "ignored"), (1, 6, 2, "delta", None, "ri"), (1, 8, 1, "edit", None, "hello"), (1, 7, 2, "delta", None, "ght"),
           (1, 9, 3, "message", "user", "bye"), (1, 10, 3, "delete", None, None), (2, 1, 1, "delta", "user", "only "), (2, 2, 1, "delta", None, "pieces"),
           (3, 1, 1, "message", None, None), (None, 1, 1, "message", "user", "no id")]
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in chat.fold_events(spark.createDataFrame(log, SCHEMA).repartition(3)).collect()}
    assert got == {1: [("user", "hello"), ("assistant", "right")], 2: [("user", "only pieces")], 3: [("", "")], None: [("user", "no id")]}


def test_rendered_table(spark):
    log = spark.createDataFrame([(1, 1, 1, "message", "assistant", "é<|im_end|>")], SCHEMA)
    row = chat.format_conversations(log).first()
    (span,) = row["loss_spans"]
    assert chat.unescape(row["formatted"][span["first"]:span["end"]]) == "é<|im_end|>"
    assert chat.format_conversations(log.limit(0)).count() == 0
    with pytest.raises(Exception, match="unknown kind"):
        chat.fold_events(spark.createDataFrame([(1, 1, 1, "typo", "user", "x")], SCHEMA)).collect()
