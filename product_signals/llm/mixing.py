"""Mixing sources to target weights.

A mix is made of equal-token blocks, small enough that the source with the smallest target still
fills several. Blocks go to the sources by Sainte-Lague apportionment over the whole mix: the next
block goes to the source with the highest quotient ``target / (2 * blocks so far + 1)``. The mix is
dealt to shards in that order, so every shard has its own whole-number quotas, and the first shards
together are always a mix to the same targets. A source's documents are put in a seeded random order
and laid end to end; its quotas are taken from the front, shard after shard, starting over when the
source is used up. All of it is built-in functions.

Defined cases: a NULL or blank text has no tokens and is never taken; documents without a source
form a source of their own that comes last; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
BLOCKS = 8192  # of a mix, at least
BLOCKS_OF_SMALLEST = 16  # that the smallest target is worth, at least
SHARDS = 24
SEED = 20_240_601
TOKEN = r"[^\x20\x09-\x0D]+"  # a run without white space

_BUCKETS = 4096  # parts of a source's random order; a part of the largest source still fits one task


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Tokens wanted from each source. ``sizes``: one row per source with ``source_key``, source_size.

    Sources in order of their key take the weights in turn and divide ``share`` of all tokens.
    No source gives more than ``max_repeats`` times what it has; what is over goes to the others
    by weight. The common rate of the sources below their limit is found from sources ordered by
    the rate at which they reach it.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(Window.orderBy("source_key")) - 1) % len(weights) + 1)
    by_rate = Window.orderBy("full_rate", "source_key")
    everyone = Window.partitionBy()
    return (sizes.withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * float(max_repeats))
            .withColumn("full_rate", F.col("limit") / F.col("weight"))
            .withColumn("given", F.coalesce(F.sum("limit").over(by_rate.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("weight_left", F.sum("weight").over(by_rate.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("rate", (share * F.sum("source_size").over(everyone) - F.col("given")) / F.col("weight_left"))
            .withColumn("common_rate", F.min(F.when(F.col("rate") <= F.col("full_rate"), F.struct("full_rate", "source_key", "rate"))).over(everyone)["rate"])
            .withColumn("target", F.least("limit", F.coalesce(F.col("common_rate") * F.col("weight"), F.col("limit"))))
            .select("source_key", "source_size", "target"))


def blocks_of_mix(least: int = BLOCKS) -> Column:
    """How many blocks a mix needs so that each source's quota is near its target, from all rows with ``target``."""
    everyone = Window.partitionBy()
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everyone)
    return F.greatest(F.lit(least).cast("long"), F.ceil(BLOCKS_OF_SMALLEST * F.sum("target").over(everyone) / smallest))


def block_quotas(targets: DataFrame, blocks: int | Column = BLOCKS, within: tuple[str, ...] = ()) -> DataFrame:
    """``targets`` with ``blocks`` and ``quota``, the blocks that each source fills (they add up to ``blocks``).
    Rows that agree in the columns ``within`` are one apportionment.

    With n sources, all seats with a quotient above total / (blocks - n / 2) win and none below
    total / (blocks + n / 2) does. Only the seats between are ranked, a few for each source.
    """
    everyone = Window.partitionBy(*within)
    targets = targets.withColumn("blocks", blocks if isinstance(blocks, Column) else F.lit(blocks).cast("long"))
    share, half = F.col("target") / F.col("total"), F.col("sources") / 2
    bounds = (targets.where("target > 0").withColumn("total", F.sum("target").over(everyone)).withColumn("sources", F.count("*").over(everyone))
              .withColumn("sure", F.greatest(F.lit(0).cast("long"), F.floor(share * (F.col("blocks") - half) + 0.5) - 1))
              .withColumn("possible", F.floor(share * (F.col("blocks") + half) + 0.5) + 1)
              .withColumn("open", F.col("blocks") - F.sum("sure").over(everyone)))
    seats = (bounds.withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.col("possible"))))
             .withColumn("quotient", F.col("target") / (2 * F.col("seat") - 1)))
    won = (seats.withColumn("place", F.row_number().over(everyone.orderBy(F.desc("quotient"), "source_key", "seat")))
           .groupBy(*within, "source_key").agg((F.first("sure") + F.count_if(F.col("place") <= F.col("open"))).alias("quota")))
    return targets.join(won, [*within, "source_key"], "left").fillna(0, ["quota"])


def shard_quotas(targets: DataFrame, blocks: int | Column = BLOCKS, shards: int = SHARDS) -> DataFrame:
    """One row per source with ``blocks`` of the mix, ``quota`` and ``filled``: the blocks that the source
    has filled when the first, second, ... of ``shards`` equal shards is full. A shard's own quota is the step
    from the one before; the steps add up to ``quota``."""
    spread = (targets.withColumn("mix_blocks", blocks if isinstance(blocks, Column) else F.lit(blocks).cast("long"))
              .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards)))))
    filled = F.array_sort(F.collect_list(F.struct("shard", "quota")))
    return (block_quotas(spread, F.expr(f"mix_blocks * shard DIV {shards}"), ("shard",))
            .groupBy("source_key").agg(*[F.first(c).alias(c) for c in targets.columns if c != "source_key"],
                                       F.first("mix_blocks").alias("blocks"), filled["quota"].alias("filled"))
            .withColumn("quota", F.element_at("filled", -1)))


def mix_documents(docs: DataFrame, *, key: str = "doc_id", text: str = "text", source: str = "source",
                  weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS,
                  blocks: int = BLOCKS, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """One row per document: ``key``, source, size, source_size, target, quota, taken and parts.

    ``taken`` counts the tokens that the mix takes from the document, repeats included; ``parts`` says
    how many of them each shard takes (shard from 0, taken). Only a document at the end of a source's
    quota, in the mix or in a shard, can be taken in part.
    """
    # Sorts by code point with NULL last, and is never NULL itself.
    source_key: Column = F.when(F.col(source).isNull(), F.lit("2")).otherwise(F.concat(F.lit("1"), F.col(source).cast("string")))
    rank = F.xxhash64(F.lit(seed), F.col(key), F.length(text))
    rows = (docs.select(F.col(key).alias("key"), F.col(source).alias("source"), source_key.alias("source_key"),
                        F.coalesce(F.regexp_count(F.col(text), F.lit(TOKEN)), F.lit(0)).cast("long").alias("size"), rank.alias("rank"))
            .withColumn("bucket", F.pmod(F.shiftright("rank", 32), F.lit(_BUCKETS)).cast("int")).checkpoint())

    buckets = rows.groupBy("source_key", "bucket").agg(F.sum("size").alias("bucket_size")).checkpoint()
    quotas = shard_quotas(source_targets(buckets.groupBy("source_key").agg(F.sum("bucket_size").alias("source_size")),
                                         weights, share, max_repeats), blocks_of_mix(blocks), shards)
    block = F.sum("target").over(Window.partitionBy()) / F.col("blocks")  # tokens of one block
    wanted = F.least(F.round(F.col("quota") * F.col("block")).cast("long"), F.col("source_size") * max_repeats)
    ends = F.transform("filled", lambda n: F.least(F.round(n * F.col("block")).cast("long"), F.col("wanted")))  # of shards, in tokens
    before = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (buckets.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)))
              .join(quotas.withColumn("block", block).withColumn("wanted", wanted).withColumn("ends", ends), "source_key")
              .drop("bucket_size", "filled"))
    in_bucket = Window.partitionBy("source_key", "bucket").orderBy("rank", "key", "size")
    start = F.col("bucket_start") + F.sum("size").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")

    def taken(end: Column) -> Column:
        """Tokens of the document among the first ``end`` that are taken from its source."""
        rounds = F.when(F.col("source_size") > 0, F.floor(end / F.col("source_size"))).otherwise(0).cast("long")
        return rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), end - rounds * F.col("source_size") - F.col("start")))

    parts = F.transform("ends", lambda end, i: F.struct(
        i.alias("shard"), (taken(end) - F.when(i > 0, taken(F.get("ends", i - 1))).otherwise(0)).alias("taken")))
    return (rows.join(starts, ["source_key", "bucket"]).withColumn("start", start)
            .select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", "quota",
                    taken(F.col("wanted")).alias("taken"), F.filter(parts, lambda p: p["taken"] > 0).alias("parts")))


def take_mix(docs: DataFrame, *, key: str = "doc_id", **options) -> DataFrame:
    """The mix as whole documents: each row of ``docs`` as often as the mix takes it, rounded to whole copies.

    Documents are matched by ``key``; rows repeated under one key are taken alike.
    """
    copies = (mix_documents(docs, key=key, **options).where("size > 0")
              .groupBy(F.col(key).alias("_key"))
              .agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("_copies")).where("_copies > 0"))
    return (docs.join(copies, F.col(key).eqNullSafe(F.col("_key")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_key", "_copies", "_copy"))
