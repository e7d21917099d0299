"""Collocations: phrases that stand out from what their parts alone would give.

Every phrase is counted exactly, though most phrases of a corpus are too rare to matter and too many to
count at once. A first pass finds those that can reach the wanted frequency. Every task reduces its
phrases, as 64-bit hashes dealt into hash partitions, to one Misra-Gries summary per partition;
summaries of a partition merge, and with more counters than the partition's mass divided by the
frequency none can lose a phrase that reaches it. This goes by length: only pairs of frequent words are
looked at, and only longer phrases made of frequent pairs. What survives is sent to every task as a
bitmap of fixed size, which may let a few others through. A second pass over the texts counts the
phrases that the bitmap knows by their own words, so hashes decide nothing.

Phrases are scored by frequency against that of their two halves (``scored``), and those that only occur
inside a longer one are left out (``without_fragments``).

Defined cases: NULL texts have no words, texts without a language count as ``und``; repeated rows
count as often as they stand there; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from . import text_parts
from .near_duplicates import _shuffle_files_removed_after_use

LEAST = 100  # occurrences of a phrase
LONGEST = 5  # words
UNKNOWN = "und"
FILTER_BITS = 1 << 28  # 32 MB, whatever the corpus
HELD = 2_000_000  # phrases that a task holds before it passes a summary on
BLOCK_BYTES = 2 << 20  # of text looked at together

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_KIND = np.zeros(256, np.uint8)  # 1: white space, 2: end of a piece
_KIND[[9, 32]] = 1
_KIND[[10, 11, 12, 13, *b".,;:!?"]] = 2
_MIX = [np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15)]


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes in order."""
    x = a * _MIX[2] + b
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts[:0]


class Summary:
    """A Misra-Gries summary: a key's true count is at least its counter and at most ``missed`` above it."""

    def __init__(self, capacity: int):
        self.capacity, self.missed = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._n_waiting = 0

    def merge(self, keys: np.ndarray, counts: np.ndarray, missed: int = 0) -> None:
        """Take in another summary; several small ones are merged at once."""
        self._waiting.append((keys, counts))
        self._n_waiting += len(keys)
        self.missed += missed
        if self._n_waiting > max(self.capacity, len(self.keys)):
            self.settle()

    def settle(self) -> None:
        """Merge what waits, and lower all counters by the first one that has no room."""
        parts = [(self.keys, self.counts), *self._waiting]
        self.keys, self.counts = _added(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))
        self._waiting, self._n_waiting = [], 0
        if len(self.keys) > self.capacity:
            least = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            kept = self.counts > least
            self.keys, self.counts, self.missed = self.keys[kept], self.counts[kept] - least, self.missed + least

    def can_reach(self, least: int) -> np.ndarray:
        """The keys that may occur ``least`` times."""
        self.settle()
        return self.keys[self.counts + self.missed >= least]


class Words:
    """The words of some texts of one language: the number of each word, its hash, and the words left in its piece."""

    def __init__(self, language: str, texts: pa.Array):
        data = b"\n".join([(t or "").encode("utf-8", "replace") for t in texts.to_pylist()]).translate(_LOWER)
        kind = _KIND[np.frombuffer(data, np.uint8)]
        inside = np.concatenate([[False], kind == 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, end = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(end - first)]).astype(np.int64)
        letters = np.frombuffer(data, np.uint8)[kind == 0].tobytes()
        found = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
        self.language, self.known = language, found.dictionary.to_pylist()
        self.number = found.indices.to_numpy().astype(np.int64)
        seed = xxhash.xxh3_64_intdigest(language)
        hashes = np.array([xxhash.xxh3_64_intdigest(w, seed=seed) for w in self.known], np.uint64)
        self.hash = hashes[self.number] if len(first) else hashes
        piece = np.searchsorted(np.flatnonzero(kind == 2), first)
        self.left = np.searchsorted(piece, piece, side="right") - np.arange(len(piece))


def phrases(words: Words, longest: int, seen: np.ndarray | None, sieved: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, places and hashes of the phrases up to ``longest`` words. Phrases of up to ``sieved`` words must be
    known to the bitmap ``seen``; longer ones are given where the phrases a word shorter at both ends were."""
    at, hashes = np.arange(len(words.hash)), words.hash
    for length in range(1, longest + 1):
        if length > 1:
            follows = np.zeros(len(words.hash) + 1, bool)
            follows[at] = True
            kept = (words.left[at] >= length) & follows[at + 1]
            at = at[kept]
            hashes = _joined(hashes[kept], words.hash[at + length - 1])
        if length <= sieved:
            place = hashes % np.uint64(len(seen) * 8)
            kept = seen[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0
            at, hashes = at[kept], hashes[kept]
        yield length, at, hashes


def _words(batches: Iterable[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for block in text_parts.blocks(batch["text"].filter(pc.equal(batch["lang"], language)), BLOCK_BYTES):
                yield Words(language, block)


def _survivors(docs: DataFrame, lengths: tuple[int, ...], least: int, seen: Broadcast | None, partitions: int, held: int) -> DataFrame:
    """``hash`` of every phrase of ``lengths`` that may occur ``least`` times, a few others included."""
    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def dealt() -> pa.RecordBatch:
            bounds = np.searchsorted(keys, np.array([(i << 64) // partitions for i in range(partitions)], np.uint64)).tolist() + [len(keys)]
            some = [(i, a, b) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b]
            parts, nothing = [i for i, _, _ in some], [None] * len(some)
            return pa.RecordBatch.from_pydict({  # the masses, then the summaries
                "part": pa.array(parts * 2, pa.int32()), "mass": pa.array([int(counts[a:b].sum()) for _, a, b in some] + nothing, pa.int64()),
                "keys": pa.array(nothing + [keys[a:b].tobytes() for _, a, b in some], pa.binary()),
                "counts": pa.array(nothing + [counts[a:b].tobytes() for _, a, b in some], pa.binary())})
        new, n_new = [], 0
        for words in _words(batches):
            new += [h for n, _, h in phrases(words, max(lengths), seen.value if seen else None, min(lengths) - 1) if n in lengths]
            n_new = sum(map(len, new))
            if n_new > held // 2:
                keys, counts = _added(np.concatenate([keys, *new]), np.concatenate([counts, np.ones(n_new, np.int64)]))
                new, n_new = [], 0
            if len(keys) > held:
                yield dealt()
                keys, counts = keys[:0], counts[:0]
        keys, counts = _added(np.concatenate([keys, *new]), np.concatenate([counts, np.ones(n_new, np.int64)]))
        yield dealt()

    def merge(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, mass, summary = None, 0, None
        for batch in batches:
            for row in batch.itertuples():
                if row.part != part:
                    if summary is not None:
                        yield pd.DataFrame({"hash": summary.can_reach(least).view(np.int64)})
                    part, mass, summary = row.part, 0, None
                if row.keys is None:
                    mass += int(row.mass)
                    continue
                summary = summary or Summary(mass // least + 1)
                summary.merge(np.frombuffer(row.keys, np.uint64), np.frombuffer(row.counts, np.int64))
        if summary is not None:
            yield pd.DataFrame({"hash": summary.can_reach(least).view(np.int64)})

    # A partition's whole mass is read before its first summary, as it decides how many counters are needed.
    return (docs.mapInArrow(summarise, "part int, mass long, keys binary, counts binary")
            .repartition(partitions, "part").sortWithinPartitions("part", F.col("keys").isNotNull()).mapInPandas(merge, "hash long"))


def _bitmap(hashes: DataFrame, bits: int) -> np.ndarray:
    """A bit for every hash; the rows that come to the driver hold ``bits`` bits together at most."""
    pages = (hashes.select(F.col("hash").bitwiseAND(F.lit(bits - 1)).alias("bit"))
             .groupBy(F.shiftright("bit", 15).alias("page")).agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND(F.lit((1 << 15) - 1))).alias("set")))
    bitmap = np.zeros(bits // 8, np.uint8)
    for page, found in pages.collect():
        bitmap[page << 12:(page + 1) << 12] = np.frombuffer(found, np.uint8)
    return bitmap


def count_phrases(docs: DataFrame, *, text: str = "text", language: str = "lang", least: int = LEAST, longest: int = LONGEST,
                  bits: int = FILTER_BITS, held: int = HELD) -> DataFrame:
    """lang, phrase, words and n: how often each phrase of one to ``longest`` words occurs, if ``least`` times or more.

    The row with 0 words of each language has the number of all its words. ``bits`` is a power of two, 32768 or more.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(language), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bitmap, sent = np.zeros(bits // 8, np.uint8), None
    with _shuffle_files_removed_after_use(spark):  # a bitmap is all that stays of a length
        for lengths in ((1,), (2,), tuple(range(3, longest + 1))):
            if lengths and lengths[0] <= longest:
                bitmap |= _bitmap(_survivors(docs, lengths, least, sent, partitions, held), bits)
                sent = spark.sparkContext.broadcast(bitmap)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of the known phrases, a row for each hash partition."""
        totals: Counter[tuple[str, str]] = Counter()

        def dealt() -> pa.RecordBatch:
            parts: dict[int, list[tuple[str, str, int]]] = {}
            for (lang, phrase), n in totals.items():
                parts.setdefault(xxhash.xxh3_64_intdigest(f"{lang} {phrase}") % partitions, []).append((lang, phrase, n))
            columns = [list(zip(*rows)) for rows in parts.values()]
            return pa.RecordBatch.from_pydict({
                "part": pa.array(list(parts), pa.int32()), "langs": pa.array([c[0] for c in columns], pa.list_(pa.string())),
                "phrases": pa.array([c[1] for c in columns], pa.list_(pa.string())), "counts": pa.array([c[2] for c in columns], pa.list_(pa.int64()))})
        for words in _words(batches):
            totals[words.language, ""] += len(words.number)
            same = np.zeros(len(words.number), np.int64)  # equal for equal phrases that begin at two places
            for length, at, _ in phrases(words, longest, sent.value, longest):
                made = same[at] * len(words.known) + words.number[at + length - 1]
                _, first, same[at], n = np.unique(made, return_index=True, return_inverse=True, return_counts=True)
                numbers = words.number[at[first][:, None] + np.arange(length)].tolist()
                for phrase, k in zip(numbers, n.tolist()):
                    totals[words.language, " ".join([words.known[i] for i in phrase])] += k
            if len(totals) > held // 5:
                yield dealt()
                totals.clear()
        yield dealt()

    def add(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, totals = None, Counter()

        def frequent() -> pd.DataFrame:
            rows = [(lang, phrase, phrase.count(" ") + 1 if phrase else 0, n) for (lang, phrase), n in totals.items() if n >= least or not phrase]
            return pd.DataFrame(rows, columns=["lang", "phrase", "words", "n"])
        for batch in batches:
            for row in batch.itertuples():
                if row.part != part:
                    yield frequent()
                    part, totals = row.part, Counter()
                for lang, phrase, n in zip(row.langs, row.phrases, row.counts.tolist()):
                    totals[lang, phrase] += n
        yield frequent()
    return (docs.mapInArrow(count, "part int, langs array<string>, phrases array<string>, counts array<long>")
            .repartition(partitions, "part").sortWithinPartitions("part").mapInPandas(add, "lang string, phrase string, words int, n long"))


def scored(counts: DataFrame) -> DataFrame:
    """Every phrase of two words and more with a, l, r, n and score: 1000 * a * n / (l * r) rounded down, where a, l and r
    count the phrase and its two parts. The cut with the lowest score decides, of equal ones the first."""
    totals = counts.where("words = 0").select("lang", F.col("n").alias("n"))
    cuts = (counts.where("words >= 2").select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)")))
    parts = counts.where("words > 0")
    known = (cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
             .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]).join(totals, "lang"))
    wide = {c: f"cast({c} as decimal(17, 0))" for c in "alrn"}  # their products stay exact
    score = F.expr(f"(1000BD * {wide['a']} * {wide['n']}) div ({wide['l']} * {wide['r']})")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return (known.groupBy("lang", "phrase", "words", "a", "n").agg(lowest)
            .select("lang", "phrase", "words", "a", "cut.l", "cut.r", "n", "cut.score"))


def without_fragments(found: DataFrame, counts: DataFrame, share: int = 100) -> DataFrame:
    """``found`` without the phrases inside a longer one that occurs at least ``share`` percent as often."""
    lengths = [r[0] for r in counts.where("words >= 3").select("words").distinct().collect()]
    inside = F.array(*[F.struct(F.lit(n).alias("words"), F.lit(at).alias("at"), F.lit(size).alias("size"))
                       for n in lengths for size in range(2, n) for at in range(1, n - size + 2)])
    if not lengths:
        return found
    longer = (counts.where("words >= 3").select("lang", "n", F.split("phrase", " ").alias("all"), F.explode(F.filter(inside, lambda i: i["words"] == F.col("words"))).alias("i"))
              .select("lang", "n", F.array_join(F.slice("all", F.col("i.at"), F.col("i.size")), " ").alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    return (found.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * share)).drop("longer"))


def collocations(docs: DataFrame, *, most: int = 2000, share: int = 100, **settings) -> DataFrame:
    """The ``most`` best phrases of each language, ranked by score, frequency and text."""
    counts = count_phrases(docs, **settings).checkpoint()
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (without_fragments(scored(counts), counts, share).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
