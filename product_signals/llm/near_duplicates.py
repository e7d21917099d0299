"""Near-duplicate classes by BagMinHash.

Texts are compared as multisets of five-word shingles; two are near duplicates when their
weighted Jaccard similarity is 0.8 or more, and a class is what such links connect.

1. Every shingle runs Poisson processes over its count, cut into the ranges 0-1, 1-2, 2-4, 4-8
   and so on. A point falls on one signature position, and counts when it lies within the
   shingle's count in this text. Each position keeps its earliest point, so two signatures agree
   at a position with a probability equal to the weighted Jaccard similarity.
2. Texts equal in all words are folded into one. The signatures of the rest are cut into bands,
   and texts that share a band meet in a bucket.
3. In each bucket, everyone is compared with the member that shares the most buckets with others,
   by exact multiset overlap of whole texts. That takes as many comparisons as members, however
   large the bucket.
4. Links are joined into classes, each named by its smallest document id.
5. Members of a large bucket may be near duplicates of each other and not of its central member.
   Texts whose buckets hold several classes therefore meet again wherever they share one of their
   rarest shingles, which no two near duplicates fail to do, and every such pair of different
   classes is compared.

A text whose only near duplicate is at 0.8 shares a band with it with probability 0.9999.

Defined cases: texts of one to four words are one shingle; texts without words are near
duplicates of nothing; repeated rows are copies of each other; rows without an id come out
without a class of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import words

SHINGLE = 5
SIMILARITY = 0.8
POSITIONS = 128
BANDS, ROWS = 25, 5  # of the first 125 positions
COUNTERS = 1 << 22  # for the frequency of shingles; several may share one

_MIX = [np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15)]


def _mixed(x: np.ndarray) -> np.ndarray:
    """The finalizer of SplitMix64."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text as sorted 64-bit hashes, and how often each occurs."""
    return _shingles(words(text), size)


def _shingles(w: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.fromiter(map(zlib.crc32, w), np.uint64, len(w))
    size = min(size, len(w))
    if not size:
        return hashes, np.zeros(0, np.int64)
    rolled = np.zeros(len(w) - size + 1, np.uint64)
    for k in range(size):
        rolled = rolled * _MIX[0] + hashes[k:k + len(rolled)]
    return np.unique(_mixed(rolled), return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets of shingles."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][at_a], b[1][at_b]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared)) if len(a[0]) and len(b[0]) else 0.0


def bag_signatures(bags: list[tuple[np.ndarray, np.ndarray]], positions: int = POSITIONS) -> np.ndarray:
    """A row per non-empty bag: for each position the time of the earliest point of all its processes.

    ``positions`` is a power of two. The bags are worked on together, a point of each process at a time.
    """
    items, counts = (np.concatenate(x) for x in zip(*bags))
    bag = np.repeat(np.arange(len(bags)), [len(b[0]) for b in bags])
    processes, low, rate = [], 0, 1
    while len(items):
        # A range of counts has a process of its own, whose rate is the width of the range.
        processes.append((_mixed(items + np.uint64(rate)), np.full(len(items), float(rate)), (counts - low).astype(np.float64), bag))
        low, rate = low + rate, low + rate
        more = counts > low
        items, counts, bag = items[more], counts[more], bag[more]
    seeds, rates, room, bag = (np.concatenate(x) for x in zip(*processes))
    # By this time nearly always every position has a point; the few bags where one has none get longer.
    until = positions * (math.log(positions) + 3) / np.bincount(bag, rates, len(bags))
    first = np.full((len(bags), positions), np.inf)
    todo = np.ones(len(bags), bool)
    while todo.any():
        here = todo[bag]
        _add_points(first, seeds[here], rates[here], room[here], bag[here], until)
        todo = np.isinf(first).any(axis=1)
        until[todo] *= 2
    return first


def _add_points(first: np.ndarray, seeds: np.ndarray, rates: np.ndarray, room: np.ndarray, bag: np.ndarray, until: np.ndarray) -> None:
    """Lower ``first`` to the earliest points of the processes up to the time of each bag."""
    positions, flat = first.shape[1], first.reshape(-1)
    time, step = np.zeros(len(seeds)), 1
    while len(seeds):
        ahead = min(64, max(1, 4096 // len(seeds)))
        at = _mixed(seeds + np.arange(step, step + ahead, dtype=np.uint64)[:, None] * _MIX[2])
        gaps = np.log(((at >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / rates
        times = time - (np.cumsum(gaps, axis=0) if ahead > 1 else gaps)
        soon = times < until[bag]
        process = np.nonzero(soon)[1]
        marks = _mixed(at[soon] ^ _MIX[1])
        # The point's place in the range of counts: it counts for bags that hold the item that often.
        within = (marks >> np.uint64(16)).astype(np.float64) * 2.0 ** -48 * rates[process] < room[process]
        place = bag[process] * positions + (marks & np.uint64(positions - 1)).astype(np.int64)
        np.minimum.at(flat, place[within], times[soon][within])
        going = soon[-1]
        seeds, rates, room, bag, time, step = seeds[going], rates[going], room[going], bag[going], times[-1][going], step + ahead


def band_keys(signatures: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """A row of band keys for each signature."""
    parts = np.ascontiguousarray(signatures[:, :bands * rows]).view(np.uint64).reshape(len(signatures), bands, rows)
    keys = np.arange(1, bands + 1, dtype=np.uint64) * _MIX[2] + np.zeros((len(signatures), 1), np.uint64)
    for k in range(rows):
        keys = _mixed(keys + parts[:, :, k])
    return keys.view(np.int64)


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """id, content (a hash of all words), n (shingles) and bands of id and text, a few hundred thousand shingles at a time."""
    for batch in batches:
        rows, bags, held = [], [], 0
        for at, (key, text) in enumerate(zip(batch["id"], batch["text"]), 1):
            w = words(text)
            if w:
                bags.append(_shingles(w, SHINGLE))
                held += len(w)
            rows.append((key, xxhash.xxh3_128_digest(b" ".join(w)) if w else None, max(len(w) - SHINGLE + 1, min(len(w), 1))))
            if held > 300_000 or at == len(batch):
                bands = iter(band_keys(bag_signatures(bags)) if bags else ())
                out = pd.DataFrame(rows, columns=["id", "content", "n"])
                yield out.assign(bands=[next(bands) if c is not None else [] for _, c, _ in rows])
                rows, bags, held = [], [], 0


def shared_buckets(texts: DataFrame) -> DataFrame:
    """id, n, band and the bucket's members, for every bucket in which several ``texts`` (id, n, bands) meet."""
    members = texts.select("id", "n", F.explode("bands").alias("band"))
    # Written before joining, so that the join deals both sides out anew and can split a large bucket.
    buckets = members.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").checkpoint()
    return members.join(buckets, "band").checkpoint()


def candidate_pairs(meeting: DataFrame) -> DataFrame:
    """id and partner, the pairs to compare in ``meeting`` (shared buckets), each text at most once per band."""
    # Who meets the most others is the nearest to the middle of its group.
    central = meeting.groupBy("id").agg(F.sum("members").alias("central")).checkpoint()
    leaders = (meeting.join(central, "id").groupBy("band")
               .agg(F.max("central").alias("central"), F.max_by(F.struct("id", "n"), F.struct("central", "id")).alias("leader"))
               .select("band", "leader.id", "leader.n").toDF("band", "partner", "partner_n").checkpoint())
    return (meeting.join(leaders, "band").where("id <> partner")
            .where(F.least("n", "partner_n") >= SIMILARITY * F.greatest("n", "partner_n"))
            .select("id", "partner").distinct())


def pairs_between_classes(meeting: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """id and partner: every pair of ``texts`` (id, text) that can be near duplicates though ``classes`` (id, class_id) keep them apart.

    Only texts with a bucket in ``meeting`` (shared buckets) that holds several classes can have such a partner.
    """
    members = meeting.join(classes, "id", "left").select("id", "n", "band", F.coalesce("class_id", "id").alias("class_id")).checkpoint()
    several = members.groupBy("band").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low <> high").select("band")
    apart = members.join(several, "band", "left_semi").select("id", "class_id").distinct()
    rare = rarest_shingles(texts.join(apart, "id").checkpoint()).checkpoint()
    # Of two classes one is not the largest that has the shingle: its texts look for partners among all others.
    largest = (rare.groupBy("shingle", "class_id").agg(F.count("*").alias("texts")).groupBy("shingle")
               .agg(F.count("*").alias("classes"), F.max_by("class_id", F.struct("texts", "class_id")).alias("largest"))
               .where("classes > 1").select("shingle", "largest"))
    shared = rare.join(largest, "shingle").checkpoint()
    others = shared.select("shingle", *[F.col(c).alias(f"partner_{c}") for c in ("id", "class_id", "n", "rest")])
    least_shared = SIMILARITY / (1 + SIMILARITY) * (F.col("n") + F.col("partner_n")) - 1e-6
    return (shared.where("class_id <> largest").join(others, "shingle").where("class_id <> partner_class_id")
            .where(F.least("rest", "partner_rest") >= least_shared)
            .select(F.least("id", "partner_id").alias("id"), F.greatest("id", "partner_id").alias("partner")).distinct())


def rarest_shingles(texts: DataFrame) -> DataFrame:
    """id, class_id, n, shingle and rest (n without the rarer shingles) for the rarest shingles of ``texts`` (id, text, class_id).

    Near duplicates have at least SIMILARITY of either text in common. With all shingles in one order, the
    first ones that make up more than the remainder of each text therefore have one in common too. Any
    order will do; from rare to frequent it brings the fewest texts together.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(seen, (shingles(text)[0] % np.uint64(COUNTERS)).astype(np.int64), 1)
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"counter": at, "texts": seen[at]})
    counted = texts.mapInPandas(count, "counter long, texts long").groupBy("counter").agg(F.sum("texts").alias("texts")).toArrow()
    frequency = np.zeros(COUNTERS, np.int32)
    frequency[counted["counter"].to_numpy()] = np.minimum(counted["texts"].to_numpy(), 2**31 - 1)
    frequency = texts.sparkSession.sparkContext.broadcast(frequency)

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, class_id, text in zip(batch["id"], batch["class_id"], batch["text"]):
                items, counts = shingles(text)
                order = np.lexsort((items, frequency.value[(items % np.uint64(COUNTERS)).astype(np.int64)]))
                n, before = counts.sum(), np.cumsum(counts[order]) - counts[order]
                first = before <= (1 - SIMILARITY) * n + 1e-6
                yield pd.DataFrame({"id": key, "class_id": class_id, "n": n, "shingle": items[order][first].view(np.int64), "rest": n - before[first]})
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(choose, f"id {id_type}, class_id {id_type}, n long, shingle long, rest long")


def verified(pairs: DataFrame, texts: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The ``pairs`` (id, partner) whose ``texts`` (id, text) are at least this similar."""
    id_type = pairs.schema["id"].dataType.simpleString()
    needed = pairs.select("id").union(pairs.select("partner")).distinct()
    texts = texts.join(needed, "id", "left_semi").checkpoint()
    both = (pairs.join(texts, "id")
            .join(texts.select(F.col("id").alias("partner"), F.col("text").alias("partner_text")), "partner"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, last_shingles = None, None
        for batch in batches:
            keep = []
            for partner, text, partner_text in zip(batch["partner"], batch["text"], batch["partner_text"]):
                if partner != last:  # rows arrive grouped by partner
                    last, last_shingles = partner, shingles(partner_text)
                keep.append(similarity(shingles(text), last_shingles) >= least)
            yield batch.loc[keep, ["id", "partner"]]
    return both.mapInPandas(compare, f"id {id_type}, partner {id_type}")


def connected(links: DataFrame) -> DataFrame:
    """id and class_id (the smallest id that links lead to) of every id in ``links`` (id, partner).

    Every id takes the smallest class among its neighbours, then the class of that class, until
    nothing changes; the second step halves the way to the smallest id each time.
    """
    edges = links.union(links.select("partner", "id")).distinct().checkpoint()
    classes = edges.groupBy("id").agg(F.min(F.least("id", "partner")).alias("class_id")).checkpoint()
    while True:
        near = (edges.join(classes.select(F.col("id").alias("partner"), "class_id"), "partner")
                .groupBy("id").agg(F.min("class_id").alias("near")))
        step = classes.join(near, "id").select("id", F.least("class_id", "near").alias("next"), F.col("class_id").alias("before")).checkpoint()
        ends = step.select(F.col("id").alias("next"), F.col("next").alias("end"))
        classes = step.join(ends, "next").select("id", F.col("end").alias("class_id"), "before").checkpoint()
        if classes.where("class_id <> before").isEmpty():
            return classes.select("id", "class_id")
        classes = classes.select("id", "class_id")


@contextmanager
def _shuffle_files_removed_after_use(spark: SparkSession) -> Iterator[None]:
    """Shuffle files go as soon as a query ends. Every step here is checkpointed, so none is needed again."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def near_duplicate_classes(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` and class_id, the smallest id of its near duplicates (its own if it has none)."""
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    with _shuffle_files_removed_after_use(docs.sparkSession):
        signed = rows.mapInPandas(_signed, f"id {id_type}, content binary, n long, bands array<long>").checkpoint()
        contents = (signed.where("content IS NOT NULL").groupBy("content")
                    .agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("bands").alias("bands")).checkpoint())
        meeting = shared_buckets(contents.where("id IS NOT NULL"))
        texts = rows.join(meeting.select("id").distinct(), "id", "left_semi").checkpoint()
        links = verified(candidate_pairs(meeting).checkpoint(), texts).checkpoint()
        joined = connected(links)
        more = verified(pairs_between_classes(meeting, joined, texts).checkpoint(), texts).checkpoint()
        if not more.isEmpty():
            joined = connected(links.union(more))
        classes = (contents.select("content", "id").join(joined, "id", "left")
                   .select("content", F.coalesce("class_id", "id").alias("class_id")).checkpoint())
    return (signed.select("id", "content").join(classes, "content", "left")
            .select(F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id")))
