"""Writing tables: full replacement, append by column name, per-date replacement and keyed
merge for folder-based Parquet tables, and appends to named tables of the catalog.

Write errors propagate; nothing is swallowed. Tables written here are partitioned by their date
column, so replacing one date rewrites only that partition and readers prune partitions.

A merged table is a folder of batches, ``batch=<number>-<kind>-<attempt>``. A batch counts once
Spark has marked it complete (its ``_SUCCESS`` file), and nothing is ever changed in place, so a job
stopped at any point leaves the table as it was before the batch. One job at a time writes to a table.
"""

from __future__ import annotations

import os
import uuid
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"
FOLD_AFTER = 20  # batches; then a whole copy of the table is written, and reads start from it


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Replace the table at ``path`` entirely."""
    w = _grouped(df, partition_by).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def _grouped(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows of one partition value together, a large one in several tasks: few files for each value.

    The batches of a stream run without adaptive execution, which the rebalancing needs; there, a value's rows
    go to one task. Otherwise every task would write a file for every value."""
    if not partition_by:
        return df
    adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return df.hint("rebalance", *partition_by) if adaptive else df.repartition(*partition_by)


def stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names of the table at ``path``; none where there is no table or no row was ever written."""
    if not exists(spark, path):
        return []
    try:
        return spark.read.parquet(path).columns
    except AnalysisException as e:
        if e.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return []
        raise


def _aligned(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """Columns of ``df`` matched by name to an existing table's columns (missing ones fail)."""
    target = stored_columns(spark, path)
    if not target:
        return df
    missing = [c for c in target if c not in df.columns]
    extra = [c for c in df.columns if c not in target]
    if missing or extra:
        raise ValueError(f"columns do not match the table at {path}: missing {missing}, unexpected {extra}")
    return df.select(*target)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ("date",)) -> str:
    """Append rows, matching columns by name (never by position)."""
    spark = df.sparkSession
    _grouped(_aligned(df, spark, path), partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str] = ("date",)) -> str:
    """Replace exactly the partitions present in ``df`` and leave all others untouched.

    Idempotent: writing the same rows again gives the same table.
    """
    spark = df.sparkSession
    (_grouped(_aligned(df, spark, path), partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))
    return path


def add_to_table(df: DataFrame, table: str) -> None:
    """Add rows to a named table of the session's catalog, matching columns by name; the table is made if absent."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        stored = spark.table(table).columns
        if set(stored) != set(df.columns):
            raise ValueError(f"columns do not match table {table}: {sorted(set(stored) ^ set(df.columns))}")
        df = df.select(*stored)
    df.write.mode("append").saveAsTable(table)


def add_new_rows(df: DataFrame, table: str) -> None:
    """Add the distinct rows that a named table doesn't hold yet, so that adding them again changes nothing."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        df = df.subtract(spark.table(table).select(*df.columns))
    add_to_table(df.distinct(), table)


def _batches(spark: SparkSession, path: str) -> dict[int, str]:
    """Number and folder of the batches that make up a merged table: its newest whole copy and what came after."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[str, dict[int, str]] = {"changes": {}, "whole": {}}
    for status in fs.listStatus(root) if fs.exists(root) else ():
        name = status.getPath().getName()
        if name.startswith(f"{BATCH}=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            number, kind, _ = name.removeprefix(f"{BATCH}=").split("-")
            found[kind][int(number)] = name
    start = max(found["whole"], default=-1)
    return {n: f for n, f in found["whole"].items() if n == start} | {n: f for n, f in found["changes"].items() if n > start}


def _write_batch(rows: DataFrame, path: str, number: int, kind: str, partition_by: Sequence[str]) -> None:
    folder = os.path.join(path, f"{BATCH}={number:012d}-{kind}-{uuid.uuid4().hex}")
    _grouped(rows, partition_by).write.partitionBy(*partition_by).parquet(folder)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every stored row of the merged table at ``path`` with the batch it came in, replaced rows among them."""
    folders = [os.path.join(path, f) for f in _batches(spark, path).values()]
    stored = T.StructType([*schema.fields, T.StructField(BATCH, T.StringType())])
    return spark.read.schema(stored).option("basePath", path).parquet(*folders) if folders else spark.createDataFrame([], stored)


def read_merged(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                precedence: Sequence[str] = (BATCH,)) -> DataFrame:
    """The merged table at ``path``, one row per key; no rows where nothing was merged yet."""
    rows = read_batches(spark, path, schema)
    rest = [c for c in schema.names if c not in (*keys, *precedence)]
    return (rows.groupBy(*keys).agg(F.max(F.struct(*precedence, *rest)).alias("_b"))
                .select(*[F.col(c) if c in keys else F.col(f"_b.{c}").alias(c) for c in schema.names]))


def merge_latest(spark: SparkSession, path: str, increment: DataFrame, keys: Sequence[str],
                 precedence: Sequence[str] = (BATCH,), partition_by: Sequence[str] = ("date",),
                 number: int | None = None) -> DataFrame:
    """Upsert ``increment`` into the merged table at ``path`` and return the table.

    Per key, the row with the greatest ``precedence`` values (NULL lowest, then the remaining
    columns) wins; by default the one merged last. Merging the same increment twice leaves the
    table unchanged. A batch ``number`` that the table already holds is not written again, so a
    stream can repeat its last batch after a restart.
    """
    held = _batches(spark, path)
    last = max(held, default=-1)
    number = last + 1 if number is None else number
    if number > last:
        _write_batch(increment, path, number, "changes", partition_by)
        if len(held) >= FOLD_AFTER:
            _write_batch(read_merged(spark, path, increment.schema, keys, precedence), path, number, "whole", partition_by)
    return read_merged(spark, path, increment.schema, keys, precedence)
