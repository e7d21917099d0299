"""Benchmark passages inside documents, found with Wu-Manber search over words.

Each benchmark text gives its windows of ten consecutive words (a shorter text is one window).
All windows of one length are searched together: a table of two-word blocks says how far the
search may skip, the last words of the position it stops at pick the windows to test, and a
direct comparison confirms them.

The windows are sent to the executors in blocks of bounded size, and every document is searched
for every block.

Defined cases: NULL and empty texts have no words and are never contaminated; a benchmark text
without words has no window; items repeated under one id count once; an empty benchmark leaves
every document clean; identical repeated documents are all returned.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import words

WINDOW = 10
BLOCK_BYTES = 32 << 20  # benchmark text held by an executor's worker at once

Phrase = tuple[bytes, ...]


class PhraseSearch:
    """Finds all phrases of one length in a list of words."""

    def __init__(self, phrases: Iterable[Phrase], length: int):
        self.length = length
        self.block = min(2, length)
        self.reach = length - self.block + 1  # a block in no phrase cannot lie inside an occurrence
        self.tail = min(4, length)
        self.shift: dict[Phrase, int] = {}
        self.tests: dict[Phrase, list[Phrase]] = defaultdict(list)
        for phrase in phrases:
            self.tests[phrase[-self.tail:]].append(phrase)
            for end in range(self.block, length + 1):
                block = phrase[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.reach), length - end)

    def occurrences(self, text: list[bytes]) -> Iterator[tuple[int, Phrase]]:
        """(first word, phrase) of every occurrence, overlapping ones included."""
        shift, reach, block = self.shift, self.reach, self.block
        end, n = self.length, len(text)
        while end <= n:
            skip = shift.get(tuple(text[end - block:end]), reach)
            if skip:
                end += skip
                continue
            for phrase in self.tests.get(tuple(text[end - self.tail:end]), ()):
                if tuple(text[end - self.length:end]) == phrase:
                    yield end - self.length, phrase
            end += 1


class PassageIndex:
    """The windows of a set of benchmark items, by length."""

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int = WINDOW):
        self.owners: dict[Phrase, set[str]] = defaultdict(set)
        for item, text in items:
            w = tuple(words(text))
            for i in range(max(1, len(w) - window + 1) if w else 0):
                self.owners[w[i:i + window]].add(item)
        lengths = sorted({len(p) for p in self.owners})
        self.searches = [PhraseSearch([p for p in self.owners if len(p) == n], n) for n in lengths]

    def overlap(self, text: str | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Number of words, merged spans of benchmark words (end exclusive), and the items found."""
        w = words(text)
        found: list[tuple[int, int]] = []
        items: set[str] = set()
        for search in self.searches:
            for start, phrase in search.occurrences(w):
                found.append((start, start + search.length))
                items |= self.owners[phrase]
        return len(w), merged(found), sorted(items)


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text",
                      item: str = "item_id", item_text: str = "text", window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``key``, n_words, spans (words inside benchmark passages) and items (ids as strings)."""
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, text_id long, n_words long, spans array<struct<first:int,end:int>>, items array<string>"

    def search(block: int) -> DataFrame:
        held = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()  # at most about block_bytes
        sent = spark.sparkContext.broadcast([(r["item"], r["text"]) for r in held])

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = PassageIndex(sent.value, window)
            for batch in batches:
                found = [index.overlap(t) for t in batch["text"]]
                yield pd.DataFrame({"key": batch["key"], "text_id": batch["text_id"], "n_words": [f[0] for f in found],
                                    "spans": [[{"first": a, "end": b} for a, b in f[1]] for f in found],
                                    "items": [f[2] for f in found]})
        return rows.withColumn("text_id", F.xxhash64("text")).mapInPandas(run, schema)

    found = search(0)
    if blocks > 1:
        for block in range(1, blocks):
            found = found.union(search(block))
        found = _joined_blocks(found, blocks)
    return found.select(F.col("key").alias(key), "n_words", "spans", "items")


def _joined_blocks(found: DataFrame, blocks: int) -> DataFrame:
    """What each block found in a document, as one row; rows repeated in the input are restored."""
    spans = F.array_sort(F.flatten(F.collect_list("spans")))
    grown = F.aggregate("spans", F.array().cast("array<struct<first:int,end:int>>"), lambda out, s: F.when(
        (F.size(out) > 0) & (F.element_at(out, -1)["end"] >= s["first"]),
        F.concat(F.slice(out, 1, F.size(out) - 1), F.array(F.struct(
            F.element_at(out, -1)["first"].alias("first"), F.greatest(F.element_at(out, -1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(out, F.array(s))))
    return (found.groupBy("key", "text_id", "n_words")
            .agg(spans.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
                 (F.count("*") / blocks).cast("int").alias("repeats"))
            .withColumn("spans", F.when(F.size("spans") > 0, grown).otherwise(F.col("spans")))
            .withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col("repeats")))))
