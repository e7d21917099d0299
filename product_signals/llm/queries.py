"""The operators applied to the corpus tables with production settings.

Every function takes the session and the folder of the tables (``<table>.parquet``) and covers
its whole table.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from product_signals.session import checkpoint_dir, new_work_dir

from . import (
    chat,
    decontamination,
    licences,
    mixing,
    near_duplicates,
    phrases,
    privacy,
    repair,
    sharding,
    token_counts,
    token_store,
    toxicity,
    vector_search,
)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    checkpoint_dir(spark)  # the operators cut lineage in the shared folder
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages and in which items."""
    found = decontamination.benchmark_overlap(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as token ids and report every document as read back from the store."""
    store = new_work_dir(spark, "tokens")
    token_store.write_tokens(table(spark, base_dir, "documents"), store, token_store.default_tokenizer())
    return token_store.read_documents(spark, store)


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is never learned from, to measure the scores on."""
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(toxicity.labelled_texts(docs, labels.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector against all others."""
    vectors = vector_search.integer_vectors(table(spark, base_dir, "embeddings"))
    return vector_search.top_k(vectors, vectors.where(F.col("key") % 100 == 0))


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 contiguous shards of near-equal bytes."""
    placed = sharding.place_in_shards(table(spark, base_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def weighted_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document goes into a mix with half as many tokens again as the corpus."""
    return mixing.mix_documents(table(spark, base_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "quota", "parts")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(table(spark, base_dir, "documents"))


def formatted_conversations(events: DataFrame) -> DataFrame:
    """Format every conversation of an event log and describe it as read back from the formatted text."""
    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read_back(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, learned in zip(formatted, spans):
            turns = chat.parse(text)
            loss = "".join(chat.unescape(text[s["first"]:s["end"]]) for s in learned)
            out.append((len(turns), _sha256("".join(f"{role}\n{said}\n" for role, said in turns)), len(loss), _sha256(loss), len(text)))
        return pd.DataFrame(out, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return (chat.format_conversations(events).withColumn("out", read_back("formatted", "loss_spans")).select("conv_id", "out.*"))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that each document names, and the clearest of them."""
    found = licences.scan_licences(table(spark, base_dir, "documents"))
    return found.select("doc_id", F.size("licences").alias("n_licences"), F.get("licences", F.lit(0))["licence"].alias("licence"),
                        F.get("licences", F.lit(0))["similarity"].alias("similarity"), F.array_join("licences.licence", ",").alias("licences"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind and all spans, with the words that give it away."""
    found = privacy.mark_personal_data(table(spark, base_dir, "documents"))
    by_form = F.filter("spans", lambda s: s["kind"] != privacy.TERM)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in privacy.KINDS], F.sha2(listed(by_form), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


TOKEN_LIMIT = 2048  # tokens in a training window


def token_counts_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training window."""
    n_tokens = token_counts.count_tokens("text", token_store.default_tokenizer())
    return (table(spark, base_dir, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return phrases.collocations(table(spark, base_dir, "documents"))


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text of every conversation in ``turns``."""
    checkpoint_dir(turns.sparkSession)
    inspected = repair.inspect(turns).checkpoint()
    plans = repair.plan_repairs(inspected).checkpoint()
    counts = inspected.groupBy("key").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    turns_out = repair.repaired_turns(inspected, plans)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Conversations come one after another, each read turn by turn however long it is."""
        key, text = None, None
        for batch in batches:
            done = []
            for row in batch.itertuples():
                if text is None or row.key != key and not (pd.isna(row.key) and pd.isna(key)):
                    if text is not None:
                        done.append((key, text.hexdigest()))
                    key, text = row.key, hashlib.sha256()
                else:
                    text.update(b"\n")
                text.update(f"{row.role}:{row.text}".encode())
            yield pd.DataFrame(done, columns=["key", "repaired_sha256"])
        if text is not None:
            yield pd.DataFrame({"key": [key], "repaired_sha256": [text.hexdigest()]})
    digests = (turns_out.repartition("key").sortWithinPartitions("key", "place", "nth")
               .mapInPandas(digest, f"key {turns_out.schema['key'].dataType.simpleString()}, repaired_sha256 string"))
    return (plans.alias("p").join(counts.alias("c"), F.col("p.key").eqNullSafe(F.col("c.key"))).join(digests.alias("d"), F.col("p.key").eqNullSafe(F.col("d.key")), "left")
            .select(F.col("p.key").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
