"""Personal data: against the plain forms read off one by one. All addresses and numbers are made up for the tests."""

import math
import random
import re

from pyspark.sql import functions as F

from product_signals.llm import privacy, queries

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [("email", EMAIL, lambda s: True), ("ip", IP, lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", CARD, lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))), ("phone", PHONE, lambda s: 9 <= len(digits(s)) <= 15)]
    return [(k, m.start(), m.end()) for k, r, ok in rules for m in r.finditer(text or "") if ok(m[0])]


def spans(rows, kinds=privacy.KINDS):
    return {r[0]: [(s["kind"], s["first"], s["end"]) for s in r["spans"] if s["kind"] in kinds] for r in rows}


def test_made_up_texts(spark):
    rng = random.Random(1)
    signs = ["a@b.c", "a@b", "%d@e.f", "x.y+z@mail-1.example.com", "@", ".", "-", " ", "+1 (456) 555-2186", "+", "1.2.3.4", ".5.6.7.8", "256.1.1.1",
             "007.0000.1.255", "4111 1111 1111 1111", "4111-1111-1111-1111", "4524132264652876", "00000000000000", "12", "é", "😀", "\n", "(", ")", "+49 30 1234567"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(12))) for _ in range(600)] + [None, "", "7" * 30_000, "1-" * 20_000, "a." * 20_000 + "@b.c", "x@" + "y." * 20_000 + "z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert spans(privacy.mark_personal_data(docs).collect()) == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_corpus(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        texts = {r["doc_id"]: r["text"] for r in queries.table(spark, folder, "documents").collect()}
        rows = queries.personal_data(spark, folder).collect()
        assert len(rows) == len(texts)
        for r in rows:
            want = [f"{k}:{a}:{b}" for k, a, b in plain_spans(texts[r["doc_id"]])]
            assert [s for s in r["spans"].split(",") if s and not s.startswith("term:")] == want


def test_words_that_give_someone_away(spark):
    texts = [f"Write to Quillon or {w} at q@host.example about {w}{i}" for i, w in enumerate(["rain", "snow", "wind", "fog"])]
    texts += [f"the weather at {w} is about {i}" for i, w in enumerate(["rain", "snow", "wind", "fog"] * 20)] + ["QUILLON was here, quillons not", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = privacy.mark_personal_data(docs).withColumn("clean", privacy.sanitised(F.col("text"), F.col("spans"))).collect()
    clean = {r["doc_id"]: r["clean"] for r in rows}
    assert "Quillon" not in clean[0] and "q@host" not in clean[0] and clean[0].endswith("about rain0")
    assert clean[len(texts) - 2] == "[term] was here, quillons not" and clean[len(texts) - 1] == "" and clean[10] == texts[10]
    copies = spark.createDataFrame([(i, texts[0]) for i in range(9)] + [(9, "other")], "doc_id long, text string")
    assert all(not s for s in spans(privacy.mark_personal_data(copies).collect(), ("term",)).values())
    assert privacy.mark_personal_data(copies.limit(0)).count() == 0


def test_words_at_the_edges_of_a_text(spark):
    seasons = ["rain", "snow", "wind", "fog"]
    texts = [f"Quillon: q@host.example {w} again" for w in seasons] + [f"{w} again z@host.example Zebulon" for w in seasons]
    texts += [f"{w} again {i}" for i, w in enumerate(seasons * 20)]
    found = privacy.mark_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    terms = {r["doc_id"]: [s["value"] for s in r["spans"] if s["kind"] == "term"] for r in found}
    assert terms[0] == ["Quillon"] and terms[4] == ["Zebulon"] and terms[8] == []


def test_capitals_beyond_ascii(spark):
    seasons, names = ["rain", "snow", "wind", "fog"], ["Émile", "Özil", "Иван", "Ωμέγα"]
    texts = [f"{w} again {name} n{i}@host.example {w} again" for i, name in enumerate(names) for w in seasons]
    texts += [f"{w} again {i}" for i, w in enumerate(seasons * 20)]
    found = privacy.mark_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    terms = {r["doc_id"]: [s["value"] for s in r["spans"] if s["kind"] == "term"] for r in found}
    assert [terms[4 * i] for i in range(4)] == [[name] for name in names]


def test_disclosure_against_plain_counts(spark):
    rng = random.Random(4)
    names, common = [f"name{i}" for i in range(12)], [f"w{i}" for i in range(25)]
    texts = []
    for _ in range(400):  # short texts, so that every word is near the address
        person = rng.randrange(12)
        words = rng.choices(common, k=6) + ([names[person]] if rng.random() < 0.6 else []) + ([f"p{person}@host.example"] if rng.random() < 0.4 else [])
        texts.append(" ".join(rng.sample(words, len(words))))
    held = [set(re.findall("[a-z0-9]+", t)) for t in texts]
    near, values = {}, {}
    for i, text in enumerate(texts):
        for value in EMAIL.finditer(text):
            values.setdefault(value[0], set()).add(i)
            around = f"{text[:value.start()]} {text[value.end():]}"
            for term in set(around.split()):
                near.setdefault((value[0], term), []).append((i, around))
    telling = set()
    for (value, term), found in near.items():
        n_term, n_value, n = sum(term in h for h in held), len(values[value]), len(texts)
        if len({a for _, a in found}) >= 3 and math.log(len(found) * n / (n_term * n_value)) >= 0.5 * math.log(n / n_value):
            telling.add(term)
    rows = privacy.mark_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), disclosed=0.5).collect()
    assert {s["value"] for r in rows for s in r["spans"] if s["kind"] == "term"} == telling and {"name0"} <= telling < set(names) | set(common)
