"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct words and their first letters (so that inflected forms share
evidence), each hashed to 64 bits. Terms that tell the classes apart in the training texts are
kept; the factorization machine then learns a weight for each and, through a short vector per
term, for every pair of terms that meet in a text, so that an insult next to a group's name can
count for more than the two alone.

Defined cases: NULL and empty texts have no terms and get the score of a text without evidence;
rows with a NULL label are not learned from; without labels of both classes every text gets the
share of toxic labels (0 without any label); repeated rows are scored alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import words

TRAINING_ROWS = 20_000  # labelled texts to learn from, at most
TERMS = 4096  # terms in the model, at most
EVIDENCE = 30.0  # least chi-square of a term against the labels
PREFIXES = (4, 5, 6)  # bytes


def terms_of_word(word: bytes) -> list[int]:
    return [xxhash.xxh3_64_intdigest(word)] + [xxhash.xxh3_64_intdigest(word[:n], seed=n) for n in PREFIXES if len(word) > n]


def terms(text: str | None) -> set[int]:
    return {t for w in set(words(text)) for t in terms_of_word(w)}


@dataclass
class FactorizationMachine:
    """score = sigmoid(intercept + sum of weights + sum over pairs of terms of the product of their factors)."""

    intercept: float
    terms: list[int] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    factors: np.ndarray = field(default_factory=lambda: np.zeros((0, 1)))

    def scorer(self):
        """A function from texts to scores that remembers which words carry no term of the model."""
        place = {t: i for i, t in enumerate(self.terms)}
        known: dict[bytes, tuple[int, ...]] = {}

        def score(text: str | None) -> float:
            found: set[int] = set()
            for w in set(words(text)):
                at = known.get(w)
                if at is None:
                    if len(known) >= 500_000:
                        known.clear()
                    at = known[w] = tuple(place[t] for t in terms_of_word(w) if t in place)
                if at:
                    found.update(at)
            raw = self.intercept
            if found:
                at = sorted(found)
                v = self.factors[at]
                raw += self.weights[at].sum() + 0.5 * ((v.sum(axis=0) ** 2).sum() - (v ** 2).sum())
            return float(1.0 / (1.0 + np.exp(-np.clip(raw, -500, 500))))
        return score

    def score(self, text: str | Column) -> Column:
        """The score of each text, 0 to 1."""
        model = self

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            score = model.scorer()
            for texts in batches:
                yield pd.Series([score(t) for t in texts], dtype="float64")
        return scored(text)


def labelled_texts(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic",
                   rows: int = TRAINING_ROWS) -> DataFrame:
    """text and toxic (0 or 1) of at most ``rows`` labelled documents, chosen by a hash of their id."""
    chosen = (labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("key"), "key").limit(rows))
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), "key").select("text", "toxic"))


def telling_terms(texts: DataFrame, most: int = TERMS, evidence: float = EVIDENCE) -> list[int]:
    """The terms with the highest chi-square against the labels, from ``evidence`` up."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                found = terms(text)
                every.update(found)
                if label:
                    toxic.update(found)
        yield pd.DataFrame({"term": np.array(list(every), np.uint64).astype(np.int64), "n": list(every.values()),
                            "n_toxic": [toxic[t] for t in every]})

    total, toxic = texts.agg(F.count("*"), F.sum("toxic")).first()
    counted = texts.mapInPandas(count, "term long, n long, n_toxic long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    a, n = F.col("n_toxic").cast("double"), F.col("n").cast("double")
    difference = a * total - n * toxic
    chi = difference * difference * total / (n * (total - n) * float(toxic) * float(total - toxic))
    best = (counted.where("n_toxic > 1 AND n < " + str(total)).withColumn("chi", chi).where(F.col("chi") >= evidence)
            .orderBy(F.desc("chi"), "term").limit(most).collect())
    return [r["term"] % (1 << 64) for r in best]


def train(texts: DataFrame, *, most_terms: int = TERMS, factors: int = 4, iterations: int = 100, step: float = 0.1,
          decay: float = 1e-4, seed: int = 7) -> FactorizationMachine:
    """Learn from ``texts`` (text, toxic)."""
    texts = texts.checkpoint()
    total, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = toxic / total if total else 0.0
    constant = FactorizationMachine(float(np.log(max(share, 1e-9) / max(1 - share, 1e-9))))
    kept = telling_terms(texts, most_terms) if 0 < toxic < total else []
    if not kept:
        return constant

    @F.pandas_udf("array<string>")
    def kept_terms(column: pd.Series) -> pd.Series:
        wanted = set(kept)
        return pd.Series([[str(t) for t in terms(text) & wanted] for text in column])

    vectors = CountVectorizerModel.from_vocabulary([str(t) for t in kept], "terms", "features").setBinary(True)
    rows = vectors.transform(texts.select(kept_terms("text").alias("terms"), F.col("toxic").cast("double").alias("label")))
    rows = rows.select("features", "label").checkpoint()
    fitted = FMClassifier(factorSize=factors, maxIter=iterations, stepSize=step, regParam=decay, seed=seed).fit(rows)
    return FactorizationMachine(fitted.intercept, kept, fitted.linear.toArray(), fitted.factors.toArray())
