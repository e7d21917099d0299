"""Toxicity: held-out accuracy, and interactions that single weights cannot express."""

import random

from product_signals.llm import queries, toxicity


def area_under_curve(pairs):
    ranked = sorted(pairs)
    positive = [i for i, (_, y) in enumerate(ranked, 1) if y]
    return (sum(positive) - len(positive) * (len(positive) + 1) / 2) / (len(positive) * (len(ranked) - len(positive)))


def test_held_out_accuracy(spark, sf001):
    labels = {r["doc_id"]: r["toxic"] for r in queries.table(spark, sf001, "labels").collect()}
    rows = queries.toxic_documents(spark, sf001).collect()
    held = [(r["score"], labels[r["doc_id"]]) for r in rows if r["held_out"] and labels.get(r["doc_id"]) is not None]
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    assert area_under_curve(held) > 0.9


def test_pairs_count_beyond_their_parts(spark):
    rng = random.Random(5)
    rows = []  # made up for the test: only the two words together are labelled
    for i in range(1200):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        words = [f"filler{rng.randrange(300)}" for _ in range(12)] + ["zorp"] * a + ["group"] * b
        rng.shuffle(words)
        rows.append((" ".join(words), int(a and b)))
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    score = model.scorer()
    assert score("some zorp for the group") > 0.5 > max(score("some zorp here"), score("the group"), score("nothing"), score(None), score(""))
    at = {t: i for i, t in enumerate(model.terms)}
    zorp, group = (at[toxicity.terms_of_word(w)[0]] for w in (b"zorp", b"group"))
    assert model.factors[zorp] @ model.factors[group] > 0


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 0)], "doc_id long, toxic int")
    for some in (labels, labels.limit(0)):
        model = toxicity.train(toxicity.labelled_texts(docs, some))
        assert [r[0] < 0.5 for r in docs.select(model.score("text")).collect()] == [True, True]
