"""Licence notices in documents, by Dice similarity of word bigrams.

Texts are normalised to lower-case words. Lines, paragraphs and the whole text are compared as
they are: two texts with a and b bigrams can only reach a similarity s when the smaller count is
at least s / (2 - s) of the larger, so each passage meets just the templates within these bounds.
A notice with other words beside it is found by windows of each template's size. A window that is
similar enough lacks only so many of the template's bigrams, so it holds at least one of the
rarest few; windows are compared only around those.

Of passages that overlap, the most similar counts, then the longest, then the template listed first.

Defined cases: NULL and empty texts have no notice; a passage of one word has no bigram and
matches nothing; repeated rows are scanned alike; an empty table gives an empty result.
"""

from __future__ import annotations

import bisect
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import words

SIMILARITY = 0.85


def standard_templates() -> list[tuple[str, str]]:
    """(licence, text) of the notices that come with the library."""
    paragraphs = re.split(r"\n\s*\n", Path(__file__).with_name("licences.txt").read_text(encoding="utf-8"))
    return [tuple(p.strip().split(": ", 1)) for p in paragraphs if not p.startswith("#")]


def bigrams(w: list[bytes]) -> Counter:
    return Counter(zip(w, w[1:]))


class LicenceIndex:
    """Templates in order of size, and the rare bigrams by which their windows are found."""

    def __init__(self, templates: Iterable[tuple[str, str]], least: float = SIMILARITY):
        self.least, self.bound = least, least / (2 - least)
        sized = [(len(w) - 1, place, name, bigrams(w)) for place, (name, text) in enumerate(templates) if len(w := words(text)) > 1]
        self.templates = sorted(sized, key=lambda t: t[:2])
        self.sizes = [t[0] for t in self.templates]
        self.longest = max(self.sizes, default=0) / self.bound
        self.marks: dict[tuple[bytes, bytes], list[int]] = defaultdict(list)
        shared = Counter(b for *_, grams in sized for b in grams)
        for at, (size, _, _, grams) in enumerate(self.templates):
            may_lack = int((1 - least) * size + 1e-9)
            # Bigrams of few templates and of long words are rare in other texts, too.
            for b in sorted(grams, key=lambda b: (-len(b[0] + b[1]), shared[b], b)):
                self.marks[b].append(at)
                may_lack -= grams[b]
                if may_lack < 0:
                    break

    def best(self, w: list[bytes]) -> tuple[float, int, str] | None:
        """Similarity, place and licence of the template most similar to a whole passage, if that is high enough."""
        n = len(w) - 1
        low, high = bisect.bisect_left(self.sizes, n * self.bound), bisect.bisect_right(self.sizes, n / self.bound)
        if n < 1 or low == high:
            return None
        own = bigrams(w)
        score, place, name = max((2 * sum(min(c, own[b]) for b, c in grams.items() if b in own) / (n + size), -place, name)
                                 for size, place, name, grams in self.templates[low:high])
        return (score, -place, name) if score >= self.least else None

    def windows(self, w: list[bytes]) -> Iterator[tuple[float, int, str, int, int]]:
        """Similarity, place, licence, first word and end of each window of a template's size that is similar to it."""
        if self.marks.keys().isdisjoint(zip(w, w[1:])):
            return
        pairs = list(zip(w, w[1:]))
        starts: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by template: ranges of starts, end exclusive
        for i, pair in enumerate(pairs):
            for at in self.marks.get(pair, ()):
                size = self.templates[at][0]
                first, end = max(0, i - size + 1), min(i, len(pairs) - size) + 1
                ranges = starts[at]
                if ranges and first <= ranges[-1][1]:
                    ranges[-1] = (ranges[-1][0], max(end, ranges[-1][1]))
                elif first < end:
                    ranges.append((first, end))
        for at, ranges in starts.items():
            size, place, name, grams = self.templates[at]
            for first, end in ranges:
                held = Counter(p for p in pairs[first:first + size] if p in grams)
                common = sum(min(c, grams[p]) for p, c in held.items())
                for start in range(first, end):
                    if start > first:
                        old, new = pairs[start - 1], pairs[start + size - 1]
                        if old in grams:
                            common -= held[old] <= grams[old]
                            held[old] -= 1
                        if new in grams:
                            held[new] += 1
                            common += held[new] <= grams[new]
                    if common / size >= self.least:
                        yield common / size, place, name, start, start + size + 1

    def scan(self, text: str | None) -> dict[str, float]:
        """The licences named in a text, with the similarity of the clearest passage."""
        hits: list[tuple[float, int, str, int, int]] = []
        whole: list[bytes] = []

        def look(first: int) -> None:
            if len(whole) - first - 1 <= self.longest and (hit := self.best(whole[first:])):
                hits.append((*hit, first, len(whole)))
        n_paragraphs = 0
        for paragraph in re.split(r"\n[^\S\n]*\n", text or ""):
            first, n_lines = len(whole), 0
            for line in paragraph.split("\n"):
                if w := words(line):
                    n_lines += 1
                    whole += w
                    look(len(whole) - len(w))
            if n_lines > 1:
                look(first)
            n_paragraphs += n_lines > 0
        if n_paragraphs > 1:
            look(0)
        hits += self.windows(whole)
        found: dict[str, float] = {}
        taken: list[tuple[int, int]] = []  # spans apart from each other, in order
        for score, _, name, first, end in sorted(hits, key=lambda h: (-h[0], h[3] - h[4], h[1], h[3])):
            at = bisect.bisect_left(taken, (first, end))
            if (at == 0 or taken[at - 1][1] <= first) and (at == len(taken) or taken[at][0] >= end):
                taken.insert(at, (first, end))
                found.setdefault(name, score)
        return found


def scan_licences(docs: DataFrame, templates: Iterable[tuple[str, str]] | None = None, *, key: str = "doc_id",
                  text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """``key`` and licences (array of licence and similarity, most similar first) of every document."""
    templates = list(templates) if templates is not None else standard_templates()
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = LicenceIndex(templates, least)
        for batch in batches:
            found = [sorted(index.scan(t).items(), key=lambda x: (-x[1], x[0])) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "licences": [[{"licence": k, "similarity": s} for k, s in f] for f in found]})
    key_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(run, f"id {key_type}, licences array<struct<licence:string,similarity:double>>").withColumnRenamed("id", key)
