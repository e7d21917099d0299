"""Exact rank statistics of groups too large for one task.

Both operators first learn where a group's values lie, split the group by value, and then order
only pieces of it, so a group may hold any share of the rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000  # an approximate percentile is off by one in so many ranks at most


def _match(left: str, right: str, keys: Sequence[str]):
    return [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys]


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median", accuracy: int = ACCURACY) -> DataFrame:
    """The exact median per key (the middle two averaged); no row for keys without a value.

    Two approximate percentiles enclose the middle. The values below them are only counted; of those
    between them, about four in ``accuracy``, the distinct ones are ordered. NULL keys are a group.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    around = [max(0.0, 0.5 - 2 / accuracy), min(1.0, 0.5 + 2 / accuracy)]
    bounds = rows.groupBy(*keys).agg(F.percentile_approx("_v", around, accuracy).alias("_b"), F.min("_v").alias("_min"), F.max("_v").alias("_max"), F.count("*").alias("_n"))
    # Of few values the middle two may lie outside two equal percentiles.
    small = F.col("_n") <= accuracy
    bounds = bounds.select(*keys, "_n", F.when(small, F.col("_min")).otherwise(F.col("_b")[0]).alias("_low"), F.when(small, F.col("_max")).otherwise(F.col("_b")[1]).alias("_high"))
    placed = (rows.alias("r").join(bounds.alias("b"), _match("r", "b", keys))
              .select(*[F.col(f"r.{k}").alias(k) for k in keys], "_n", F.when(F.col("_v") >= F.col("_low"), F.col("_v")).alias("_v"), "_high")
              .where("_v IS NULL OR _v <= _high"))
    counts = placed.groupBy(*keys, "_n", "_v").agg(F.count("*").alias("_c"))  # NULL: all values below the middle
    last = F.sum("_c").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_v")))
    first_rank, second_rank = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1

    def at(rank):
        return F.max(F.when((F.col("_last") - F.col("_c") < rank) & (rank <= F.col("_last")), F.col("_v")))
    return counts.withColumn("_last", last).groupBy(*keys).agg(((at(first_rank) + at(second_rank)) / 2).alias(name))


def area_under_curve(df: DataFrame, keys: Sequence[str], score: str, positive: str, name: str = "auc", ranges: int = 1024) -> DataFrame:
    """The chance that a positive row of a key has a higher score than a negative one, equal scores counting half.

    A positive row wins against all negatives in lower value ranges, which are only counted, and against the lower
    ones in its own. NULL where a key lacks either kind; rows with a NULL or NaN score or kind don't count.
    ``ranges`` is the number of value ranges between 0 and 1.
    """
    rows = df.where(F.col(score).isNotNull() & ~F.isnan(score) & F.col(positive).isNotNull())
    values = (rows.groupBy(*keys, F.floor(F.col(score) * ranges).alias("_range"), F.col(score).alias("_s"))
              .agg(F.count_if(positive).alias("_pos"), F.count_if(~F.col(positive)).alias("_neg")))

    def before(part: Sequence[str], order: str, c: str):
        return F.coalesce(F.sum(c).over(Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    by_range = values.groupBy(*keys, "_range").agg(F.sum("_neg").alias("_all")).withColumn("_lower", before(keys, "_range", "_all"))
    own = values.withColumn("_own", before([*keys, "_range"], "_s", "_neg"))
    joined = own.alias("v").join(by_range.alias("r"), _match("v", "r", [*keys, "_range"])).select("v.*", "_lower")
    wins = F.sum(F.col("_pos") * ((F.col("_lower") + F.col("_own")) * 2 + F.col("_neg")).cast("decimal(19,0)"))  # in halves
    pairs = F.sum("_pos").cast("double") * F.sum("_neg").cast("double") * 2
    return joined.groupBy(*keys).agg(F.when(pairs > 0, wins.cast("double") / pairs).alias(name))
