"""Published snapshots: the current snapshot and the history of all dates, which change together.

A publication is one folder, ``publication=<number>-<kind>-<attempt>/date=<date>``. It counts once Spark has
marked it complete (its ``_SUCCESS`` file), and nothing is changed in place: a job stopped at any step
leaves the current snapshot and the history as they were, and readers keep the files they have found.

Kinds:

* ``snapshot`` replaces the rows of its dates and becomes the current snapshot;
* ``addition`` adds rows to its dates and becomes the current snapshot;
* ``history`` replaces the rows of its dates, the current snapshot stays;
* ``products`` replaces the rows of single products on single dates; one marked as removed has none any more.

One job at a time publishes to a folder.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PUBLICATION, REMOVED = "publication", "removed"
CURRENT = ("snapshot", "addition")
REPLACING = ("snapshot", "history")
KINDS = (*REPLACING, "addition", "products")


@dataclass(frozen=True)
class Publication:
    name: str
    number: int
    kind: str
    dates: frozenset[str]


def publications(spark: SparkSession, path: str) -> list[Publication]:
    """The complete publications under ``path``, oldest first: a listing of folders, one for each publication."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for folder in fs.listStatus(root) if fs.exists(root) else ():
        name = folder.getPath().getName()
        inside = [f.getPath().getName() for f in fs.listStatus(folder.getPath())] if name.startswith(f"{PUBLICATION}=") else []
        if "_SUCCESS" in inside:
            number, kind, _ = name.removeprefix(f"{PUBLICATION}=").split("-")
            found.append(Publication(name, int(number), kind, frozenset(f.removeprefix("date=") for f in inside if f.startswith("date="))))
    return sorted(found, key=lambda p: p.number)


def publish(rows: DataFrame, path: str, kind: str = "snapshot") -> str:
    """Write ``rows`` (with a ``date``) as one publication and return its folder."""
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}, not {kind!r}")
    spark = rows.sparkSession
    number = max((p.number for p in publications(spark, path)), default=-1) + 1
    folder = os.path.join(path, f"{PUBLICATION}={number:012d}-{kind}-{uuid.uuid4().hex}")
    rows.hint("rebalance", "date").write.partitionBy("date").parquet(folder)
    return folder


def _read(spark: SparkSession, path: str, schema: T.StructType, parts: list[Publication]) -> DataFrame:
    """The rows of ``parts`` as they stand after the updates of single products among them."""
    if not any(p.dates for p in parts):
        return spark.createDataFrame([], schema)
    folders = [os.path.join(path, p.name, f"date={d}") for p in parts for d in sorted(p.dates)]
    stored = T.StructType([*schema.fields, T.StructField(REMOVED, T.BooleanType()), T.StructField(PUBLICATION, T.StringType())])
    rows = spark.read.schema(stored).option("basePath", path).parquet(*folders)
    updates = [p.name.removeprefix(f"{PUBLICATION}=") for p in parts if p.kind == "products"]
    if updates:
        newest = (rows.where(F.col(PUBLICATION).isin(updates)).groupBy("product_id", "date").agg(F.max(PUBLICATION).alias("newest")))
        rows = (rows.join(newest, ["product_id", "date"], "left")
                .where((F.col("newest").isNull() | (F.col(PUBLICATION) >= F.col("newest"))) & ~F.coalesce(REMOVED, F.lit(False))))
    return rows.select(*schema.names)


def _standing(found: list[Publication]) -> list[Publication]:
    """What of each publication no later one has replaced."""
    replaced: set[str] = set()
    standing = []
    for p in reversed(found):
        standing.append(Publication(p.name, p.number, p.kind, p.dates - replaced))
        if p.kind in REPLACING:
            replaced |= p.dates
    return standing[::-1]


def read_history(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All published dates; no rows where nothing was published yet."""
    return _read(spark, path, schema, _standing(publications(spark, path)))


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The snapshot published last, with later updates of its products."""
    found = publications(spark, path)
    last = next((p for p in reversed(found) if p.kind in CURRENT), None)
    if last is None:
        return spark.createDataFrame([], schema)
    later = [Publication(p.name, p.number, p.kind, p.dates & last.dates) for p in found if p.number > last.number]
    return _read(spark, path, schema, [p for p in _standing([last, *later]) if p.dates])
