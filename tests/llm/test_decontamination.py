"""Benchmark passages: against a plain search, and on rows made up for the test."""

import re

import pytest

from product_signals.llm import decontamination, queries
from product_signals.llm.words import words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_overlap(text, items, window=10):
    w, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        iw = plain_words(item_text)
        for a in range(max(1, len(iw) - window + 1) if iw else 0):
            p = iw[a:a + window]
            for i in range(len(w) - len(p) + 1):
                if w[i] == p[0] and w[i:i + len(p)] == p:
                    hit.update(range(i, i + len(p)))
                    found.add(item)
    return len(w), len(hit), sorted(found)


def test_words():
    assert words("Ab-c Ä9\x00_É's x") == [s.encode() for s in ("ab", "c", "Ä9", "É", "s x")]
    assert words(None) == words("") == words("*** \n") == []


ITEMS = [("1", "one two three four five six seven eight nine ten eleven twelve"), ("2", "short item"), ("3", "Solo"),
         ("4", None), ("5", "..."), ("6", "a a a a a a a a a a a a"), ("1", "another text of the same item here")]
TEXTS = ["x two three four five six seven eight nine ten eleven y", "one two three four five six seven eight nine", None, "",
         "a " * 15, "a " * 9, "SHORT, item! short item solo", "short short item", "zero " * 500 + "short item " + "zero " * 500,
         "one two three four five six seven eight nine ten eleven twelve " * 2, "another text of the same item here"]


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_small_cases(spark, block_bytes):
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "again", 2)],
                                 "doc_id long, text string, key string, spans int")
    bench = spark.createDataFrame(ITEMS, "item_id string, text string")
    got = decontamination.benchmark_overlap(docs, bench, block_bytes=block_bytes).collect()
    assert len(got) == len(TEXTS) + 1
    for r in got:
        hit = sum(s["end"] - s["first"] for s in r["spans"])
        assert (r["n_words"], hit, list(r["items"])) == plain_overlap(TEXTS[r["doc_id"]], ITEMS), r["doc_id"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_overlap(docs, bench).first()["items"] == []
    assert decontamination.benchmark_overlap(docs.limit(0), bench).count() == 0


def test_corpus_against_plain_search(spark, sf0001):
    items = [(str(r["item_id"]), r["text"]) for r in queries.table(spark, sf0001, "benchmark").collect()]
    texts = {r["doc_id"]: r["text"] for r in queries.table(spark, sf0001, "documents").collect()}
    got = queries.benchmark_contamination(spark, sf0001).collect()
    assert len(got) == len(texts) and any(r["contaminated"] for r in got)
    for r in got:
        assert (r["n_words"], r["n_hit"], r["n_items"]) == (lambda n, h, i: (n, h, len(i)))(*plain_overlap(texts[r["doc_id"]], items))
