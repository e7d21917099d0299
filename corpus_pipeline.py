"""The corpus pipeline: from raw documents to sharded training texts.

Toxic documents go, one document of each near-duplicate class stays, documents with benchmark
passages go, the rest is mixed to the target weights of its sources, and the mix is cut into
shards of equal bytes. Each stage reads what the one before has written.

Defined cases, for every stage: NULL and empty texts are clean and, as they hold no words, neither
near-duplicates nor toxic; the mix, which is counted in words, leaves them out. Rows are judged by
their text, so a missing or repeated doc_id changes nothing for another row. Of repeated rows with words one
stays. Columns beyond those of the documents are kept. Empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from product_signals.llm import decontamination, mixing, near_duplicates, queries, sharding, toxicity
from product_signals.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity, by a model of the labelled ones."""
    model = toxicity.train(toxicity.labelled_texts(docs, queries.table(spark, sf_dir, "labels")))
    return docs.where(model.score("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate class, that with the smallest id; ids may repeat."""
    columns, path = docs.columns, new_work_dir(spark, "rows")
    # Written once, as the numbers of rows can differ when they are made again.
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    docs = spark.read.parquet(path)
    classes = near_duplicates.near_duplicate_classes(docs, key="_row")
    several = classes.where("_row <> class_id")
    members = several.union(several.select("class_id", "class_id").distinct())
    ids = docs.select("_row", "doc_id").join(members, "_row")
    first = ids.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("first"))
    copies = members.join(first, "class_id").where("_row <> first").select("_row")
    return docs.join(copies, "_row", "left_anti").select(*columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark; ids may be missing or repeat."""
    docs = docs.withColumn("_text", F.sha2("text", 256))
    found = decontamination.benchmark_overlap(docs, queries.table(spark, sf_dir, "benchmark"), key="_text")
    return docs.join(found.where(F.size("spans") > 0).select("_text"), "_text", "left_anti").drop("_text")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.take_mix(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard."""
    return sharding.assign_shards(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read again."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
