"""Shards of equal bytes and mixes to target weights: their laws, on the corpus and on made-up rows."""

import re
import zlib
from collections import defaultdict

import pytest

from product_signals.llm import mixing, queries, sharding


def check_shards(rows, texts, shards):
    by_shard = defaultdict(list)
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 8 and r["text_crc32"] == zlib.crc32((texts[r["doc_id"]] or "").encode())
        by_shard[r["shard"]].append(r)
    share, largest = sum(r["size"] for r in rows) / shards, max(r["size"] for r in rows)
    for own in by_shard.values():
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - share) <= largest + 1
    in_order = sorted(rows, key=lambda r: (r["shard"], r["slot"]))
    assert [r["doc_id"] for r in in_order] == sorted(texts)


def test_corpus_shards(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        docs = queries.table(spark, folder, "documents")
        rows = queries.balanced_shards(spark, folder).collect()
        assert {r["shard"] for r in rows} == set(range(24))
        check_shards(rows, {r["doc_id"]: r["text"] for r in docs.collect()}, 24)


def test_small_shards(spark):
    texts = {i: "x" * (i % 7) for i in range(50)} | {50: None, 51: "y" * 3000, 52: "é"}
    docs = spark.createDataFrame([(k, v, "a", 3) for k, v in texts.items()], "doc_id long, text string, part string, shard int").repartition(5)
    check_shards(sharding.place_in_shards(docs, 4).collect(), texts, 4)
    placed = {r["doc_id"]: r["shard"] for r in sharding.place_in_shards(docs, 4).collect()}
    assert {r["doc_id"]: r["shard"] for r in sharding.assign_shards(docs, 4).collect()} == placed
    assert sharding.place_in_shards(docs.limit(0)).count() == sharding.assign_shards(docs.limit(0)).count() == 0


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Give by weight, cut at the limit, give again what is over."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, over = dict.fromkeys(order, 0.0), share * sum(sizes.values())
    while over > 1e-6:
        free = [s for s in order if target[s] < most * sizes[s] - 1e-9]
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += over * weight[s] / total
        over = sum(max(0.0, target[s] - most * sizes[s]) for s in order)
        target = {s: min(target[s], most * sizes[s]) for s in order}
    return target


def check_mix(rows, docs):
    size = {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, (t, _) in docs.items()}
    sources, taken = defaultdict(int), defaultdict(int)
    for k, (_, s) in docs.items():
        sources[s] += size[k]
    want = plain_targets(sources)
    for r in rows:
        s = docs[r["doc_id"]][1]
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], sources[s]) and 0 <= r["taken"] <= 2 * r["size"]
        assert r["target"] == pytest.approx(want[s])
        assert sum(p["taken"] for p in r["parts"]) == r["taken"]
        taken[s] += r["taken"]
    total, in_shard = sum(taken.values()), defaultdict(int)
    for r in rows:
        for p in r["parts"]:
            in_shard[p["shard"]] += p["taken"]
    assert all(abs(n - total / mixing.SHARDS) <= len(sources) + 0.002 * total for n in in_shard.values())
    for s in sources:
        assert abs(taken[s] - want[s]) <= 1 + 0.002 * sum(want.values()) / len(want)


def test_corpus_mix(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        docs = {r["doc_id"]: (r["text"], r["source"]) for r in queries.table(spark, folder, "documents").collect()}
        rows = queries.weighted_mix(spark, folder).collect()
        assert len(rows) == len(docs)
        check_mix(rows, docs)
        assert {str(r) for r in rows} == {str(r) for r in queries.weighted_mix(spark, folder).collect()}


def test_small_mix(spark):
    docs = {0: ("a b c " * 400, "big"), 1: ("a b c", "Small"), 2: (None, "none"), 3: (" \n", "blank"), 4: ("x y z w", None), 5: ("q " * 90, "é")}
    table = spark.createDataFrame([(k, t, s, 1) for k, (t, s) in docs.items()], "doc_id long, text string, source string, size int")
    check_mix(mixing.mix_documents(table).collect(), docs)
    whole = [r["doc_id"] for r in mixing.take_mix(table).collect()]
    assert set(whole) <= {0, 1, 4, 5} and max(map(whole.count, whole)) <= 2 and mixing.take_mix(table).columns == table.columns
    assert mixing.mix_documents(table.limit(0)).count() == 0


def test_quotas_follow_highest_quotients(spark):
    targets = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.0}
    rows = mixing.block_quotas(spark.createDataFrame([(k, 0, v) for k, v in targets.items()], "source_key string, source_size long, target double"), 7)
    seats = dict.fromkeys(targets, 0)
    for _ in range(7):
        seats[max(targets, key=lambda s: targets[s] / (2 * seats[s] + 1))] += 1
    assert {r["source_key"]: r["quota"] for r in rows.collect()} == seats


def test_quotas_of_shards(spark):
    targets = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.0}
    table = spark.createDataFrame([(k, 0, v) for k, v in targets.items()], "source_key string, source_size long, target double")
    rows = {r["source_key"]: r for r in mixing.shard_quotas(table, 50, 4).collect()}
    seats, ends = dict.fromkeys(targets, 0), [12, 25, 37, 50]
    for n in range(1, 51):
        seats[max(targets, key=lambda s: targets[s] / (2 * seats[s] + 1))] += 1
        if n in ends:
            assert {s: r["filled"][ends.index(n)] for s, r in rows.items()} == seats
    assert {s: r["quota"] for s, r in rows.items()} == seats and {r["blocks"] for r in rows.values()} == {50}


def test_many_small_sources_beside_a_large_one(spark):
    targets = {"hot": 100.0} | {f"s{i}": 1.0 for i in range(300)}
    rows = mixing.block_quotas(spark.createDataFrame([(k, 0, v) for k, v in targets.items()], "source_key string, source_size long, target double"), 100)
    got = {r["source_key"]: r["quota"] for r in rows.collect()}
    assert sum(got.values()) == 100 and got["hot"] == 50  # its 50th quotient is 100 / 99, its 51st 100 / 101
    docs = {0: ("a " * 200_000, "large"), 1: ("b c d", "small"), 2: ("e", "tiny")}
    table = spark.createDataFrame([(k, t, s) for k, (t, s) in docs.items()], "doc_id long, text string, source string")
    assert {r["doc_id"]: r["taken"] for r in mixing.mix_documents(table).where("doc_id > 0").collect()} == {1: 6, 2: 2}
