"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from product_signals.llm import phrases, queries


def plain_collocations(rows, least, most=2000):
    counts, totals = Counter(), Counter()
    for language, text in rows:
        language = "und" if language is None else language
        folded = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[language] += len(words)
            counts.update((language, *words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    fragments = {(p[0], *p[i:j]) for p, a in found.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    best = {}
    for p, a in found.items():
        if p not in fragments:
            n = totals[p[0]]
            score, _, left, right = min((1000 * a * n // (counts[p[:k + 1]] * counts[(p[0], *p[k + 1:])]), k, counts[p[:k + 1]], counts[(p[0], *p[k + 1:])]) for k in range(1, len(p) - 1))
            best.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right, n))
    return sorted((language, i + 1, p.decode(), -a, left, right, n, -score) for language, ps in best.items()
                  for i, (score, a, p, left, right, n) in enumerate(sorted(ps)[:most]))


def test_made_up_texts(spark):
    rng = random.Random(5)
    words = ["the", "The", "new", "old", "york", "city", "é", "É", "a", "b-c", "\x00", "　x"]
    signs = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\u0085"]
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words) + rng.choice(signs) for _ in range(rng.randrange(60)))) for _ in range(400)]
    rows += [("en", None), ("en", ""), (None, "new york " * 5000), ("fr", "a a a a a a a")] + [("en", "new york city is old")] * 30
    docs = spark.createDataFrame([(t, lang, 1) for lang, t in rows], "text string, lang string, n int").repartition(5)
    want = plain_collocations(rows, 4, 50)
    for bits, held in ((1 << 20, 100), (1 << 15, 10**6)):  # a full bitmap and small summaries change nothing
        got = phrases.collocations(docs, least=4, most=50, bits=bits, held=held)
        assert sorted(tuple(r) for r in got.collect()) == want
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_documents(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        rows = [tuple(r) for r in queries.table(spark, folder, "documents").select("lang", "text").collect()]
        assert sorted(tuple(r) for r in queries.phrase_collocations(spark, folder).collect()) == plain_collocations(rows, 100)


@pytest.mark.parametrize("seed", range(5))
def test_summaries_lose_no_frequent_key(seed):
    rng = np.random.default_rng(seed)
    keys = rng.zipf(1.3, 20_000).astype(np.uint64)
    summary = phrases.Summary(len(keys) // 50 + 1)
    for some in np.array_split(keys, 40):
        summary.merge(*np.unique(some, return_counts=True))
    frequent = {k for k, n in Counter(keys.tolist()).items() if n >= 50}
    assert frequent <= set(summary.can_reach(50).tolist()) and summary.missed < 50 and len(summary.keys) <= summary.capacity
