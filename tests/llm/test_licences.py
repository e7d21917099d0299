"""Licence notices: planted lines, near wordings and odd rows."""

import random

from product_signals.llm import licences, queries


def test_scan():
    index = licences.LicenceIndex(licences.standard_templates())
    assert list(index.scan("words here\nRELEASED under the MIT license\nmore words")) == ["MIT"]
    assert list(index.scan("Licensed under CC BY-NC 4.0.")) == ["CC-BY-NC-4.0"]
    for name, text in licences.standard_templates():
        assert index.scan("Some heading\n\n" + text.replace(" ", "\n", 9) + "\n\n" + "tail " * 3000)[name] == 1.0
    assert index.scan("we wrote about the license of a driver") == index.scan(None) == index.scan("") == index.scan("MIT") == {}


def test_bounds_lose_nothing():
    templates = licences.standard_templates()
    index = licences.LicenceIndex(templates)
    for _, text in templates:
        w = licences.words(text)
        for cut in range(2, len(w) + 1, 3):
            own = licences.bigrams(w[:cut])
            best = max(2 * (own & licences.bigrams(licences.words(t))).total() / (cut - 1 + len(licences.words(t)) - 1) for _, t in templates)
            assert (index.best(w[:cut]) or (0,))[0] == (best if best >= index.least else 0)


def test_notices_among_other_words():
    index = licences.LicenceIndex(licences.standard_templates())
    full = dict(licences.standard_templates()[:5])  # of several texts of one name, the last
    assert index.scan("Copyright 2020 Foo. Released under the MIT License.") == {"MIT": 1.0}
    commented = "import os\n" + "".join(f"# {full['MIT'][i:i + 60]}\n" for i in range(0, len(full["MIT"]), 60)) + "x = 1\n" * 50
    assert index.scan(commented).keys() == {"MIT"}
    assert index.scan("All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted "
                      "provided that the following conditions are met: 1. Redistributions of source code").keys() == {"BSD"}
    assert index.scan("so this work is licensed under the GNU General Public License, version 2 and no other").keys() == {"GPL-2.0"}


def test_windows_equal_brute_force():
    templates = licences.standard_templates()
    index, rng = licences.LicenceIndex(templates), random.Random(3)
    for _ in range(150):
        w = []
        for _, text in rng.sample(templates, 3):
            own = licences.words(text)
            for _ in range(rng.randrange(1 + len(own) // 9)):  # made-up slips: words lost, repeated or replaced
                at = rng.randrange(len(own))
                own[at:at + 1] = rng.choice([[], [own[at]] * 2, [b"slip"]])
            w += [b"word", b"the", b"software"][:rng.randrange(4)] + own
        want = set()
        for place, (name, text) in enumerate(templates):
            grams, size = licences.bigrams(licences.words(text)), len(licences.words(text))
            for start in range(len(w) - size + 1):
                score = (grams & licences.bigrams(w[start:start + size])).total() / (size - 1)
                if score >= index.least:
                    want.add((score, place, name, start, start + size))
        got = list(index.windows(w))
        assert len(got) == len(set(got)) and set(got) == want


def test_corpus(spark, sf001, odd_dir):
    planted = {"Apache-2.0": "Licensed under the Apache License, Version 2.0.", "MIT": "Released under the MIT License.",
               "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.", "GPL-3.0": "This work is licensed under the GNU General Public License, version 3."}
    for folder in (sf001, odd_dir):
        texts = {r["doc_id"]: r["text"] or "" for r in queries.table(spark, folder, "documents").collect()}
        got = {r["doc_id"]: set(filter(None, r["licences"].split(","))) for r in queries.licence_notices(spark, folder).collect()}
        assert got == {k: {n for n, line in planted.items() if line in t.split("\n")} for k, t in texts.items()}
