"""Near-duplicate classes: the signature's estimate, and classes against all pairs."""

import numpy as np

from product_signals.llm import near_duplicates, queries
from product_signals.llm.near_duplicates import shingles, similarity


def all_pairs(texts):
    """The smallest id that links of 0.8 and more lead to, from every pair."""
    bags = {i: shingles(t) for i, t in texts.items()}
    found = {i: i for i in texts}

    def root(i):
        while found[i] != i:
            i = found[i]
        return i
    ids = sorted(texts)
    for a in ids:
        for b in ids:
            if b < a and min(len(bags[a][0]), len(bags[b][0])) * 2 >= max(len(bags[a][0]), len(bags[b][0])) and similarity(bags[a], bags[b]) >= 0.8:
                low, high = sorted((root(a), root(b)))
                found[high] = low
    return {i: root(i) for i in ids}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    for most in (1, 3, 40):
        items, counts = np.unique(rng.integers(0, 2**63, 200).astype(np.uint64)), rng.integers(1, most + 1, 200)
        other = counts.copy()
        other[40:90] += most // 2
        a, b = (items[:180], counts[:180]), (items[20:], other[20:])
        alike = [np.equal(*near_duplicates.bag_signatures([(x ^ np.uint64(s * 977), c) for x, c in (a, b)])).mean() for s in range(60)]
        assert abs(np.mean(alike) - similarity(a, b)) < 0.025


def test_corpus(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        texts = {r["doc_id"]: r["text"] for r in queries.table(spark, folder, "documents").collect()}
        got = {r["doc_id"]: r["class_id"] for r in queries.near_duplicate_documents(spark, folder).collect()}
        assert got == all_pairs(texts)


def test_large_groups_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    base = [f"w{i}" for i in rng.integers(0, 10_000, 120)]
    texts = {}
    for i in range(250):  # a group whose members are near the first text more often than near each other
        w = list(base)
        for at in rng.integers(0, 120, i % 5):
            w[at] = f"x{i}"
        texts[i] = " ".join(w)
    texts |= {300: "One two", 301: "one, TWO!", 302: "one three", 303: None, 304: "", 305: "***", 306: "***", 307: "long word " * 30_000,
              308: "long word " * 29_000, 309: "solo"}
    rows = [(i, t, "x", 1) for i, t in texts.items()]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, id string, class_id int").repartition(6)
    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(got) == len(rows) + 3 and {r["doc_id"]: r["class_id"] for r in got} == all_pairs(texts)
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_pairs_within_a_template_of_many_texts(spark):
    rng = np.random.default_rng(6)
    base, texts = [f"w{i}" for i in range(300)], {}
    for pair in range(300):  # two texts at about 0.82, and at about 0.7 to all others
        both = list(base)
        for at in rng.integers(0, 300, 2):
            both[at] = f"p{pair}"
        for i in (2 * pair, 2 * pair + 1):
            own = list(both)
            for at in rng.integers(0, 300, 3):
                own[at] = f"x{i}"
            texts[i] = " ".join(own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()} == all_pairs(texts)
