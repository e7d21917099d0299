"""Contiguous shards of near-equal byte size.

Rows are ordered by id and laid end to end. Range partitions give each row its place within its
partition, the partitions' totals give the place of the partition, and the shards are cut at
equal distances along the whole length. Only ids, sizes and checksums move; texts are never
shuffled. All of it is built-in functions.

Defined cases: a NULL text has no bytes and still takes the fixed overhead; NULL ids come first;
rows that repeat in id and text stay next to each other; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHARDS = 24
ROW_OVERHEAD = 8  # bytes that each row takes beside its text


def place_in_shards(docs: DataFrame, shards: int = SHARDS, *, key: str = "doc_id", text: str = "text",
                    overhead: int = ROW_OVERHEAD) -> DataFrame:
    """One row per input row: ``key``, size, text_crc32, shard (0 .. shards-1) and its slot in the shard.

    A row belongs to the shard in which its middle byte lies, so a shard misses the equal share
    by at most half a row at either end.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), (F.octet_length(content) + F.lit(overhead)).cast("long").alias("size"),
                       F.crc32(content).alias("text_crc32"))
    # The order within a range and the range borders must hold for every later read, so they are written once.
    ranged = (rows.repartitionByRange("key", "text_crc32", "size")
              .withColumn("part", F.spark_partition_id()).checkpoint())

    every_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranged.groupBy("part").agg(F.sum("size").alias("part_size"), F.count("*").alias("part_rows"))
             .select("part", F.coalesce(F.sum("part_size").over(every_part), F.lit(0)).alias("bytes_before"),
                     F.coalesce(F.sum("part_rows").over(every_part), F.lit(0)).alias("rows_before"),
                     F.sum("part_size").over(Window.partitionBy()).alias("total")))
    in_part = Window.partitionBy("part").orderBy("key", "text_crc32", "size")
    # One row per partition: small enough to send everywhere whatever the input.
    placed = (ranged
              .withColumn("bytes_in_part", F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("row_in_part", F.row_number().over(in_part))
              .join(F.broadcast(parts), "part")
              .withColumn("twice_middle", 2 * (F.col("bytes_before") + F.col("bytes_in_part")) - F.col("size"))
              .withColumn("shard", F.expr(f"CAST(twice_middle * {int(shards)} DIV (2 * total) AS INT)"))
              .withColumn("row", F.col("rows_before") + F.col("row_in_part") - 1))
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))  # at most one row per shard
    return (placed.join(F.broadcast(first), "shard")
            .select(F.col("key").alias(key), "size", "text_crc32", "shard",
                    (F.col("row") - F.col("first_row")).alias("slot")))


def assign_shards(docs: DataFrame, shards: int = SHARDS, *, key: str = "doc_id", text: str = "text",
                  column: str = "shard") -> DataFrame:
    """``docs`` with its shard number in ``column`` (replaced if there already).

    Rows are looked up by the first key of each shard, so they stay where they are. Rows equal
    in id and text go to one shard.
    """
    borders = (place_in_shards(docs, shards, key=key, text=text)
               .groupBy("shard").agg(F.min(F.struct(F.col(key).alias("key"), "text_crc32")).alias("first"))
               .orderBy("shard").collect())  # at most one row per shard
    place = F.struct(F.col(key).alias("key"), F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"))
    key_type = docs.schema[key].dataType
    shard = F.lit(None).cast("int")
    for border in borders:
        first = F.struct(F.lit(border["first"]["key"]).cast(key_type).alias("key"),
                         F.lit(border["first"]["text_crc32"]).cast("long").alias("text_crc32"))
        shard = F.when(place >= first, F.lit(border["shard"])).otherwise(shard)
    return docs.withColumn(column, shard)
