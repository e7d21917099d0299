"""Structured Streaming jobs over landing folders of raw feed files.

Each feed lands as Parquet files in ``<landing_dir>/<table>/``, oldest delivery first. Streams
read them with the declared schema; a restart resumes from the checkpoint folder, so no file is
processed twice or skipped. Sinks are either Spark's exactly-once file sink or ``foreachBatch``
upserts that replace rows by key (re-running a batch after a failure rewrites the same rows).

Late rows are never dropped: aggregations keep their state without a watermark, and every
update re-emits the full current value of the keys it touched. State is keyed by product and
day, so it grows with the size of the daily roll-up, not with raw rows; at large scale use the
RocksDB state store.
"""

from __future__ import annotations

import datetime as dt
import os
from bisect import bisect_left
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.cutoff import latest_date, resolve_cutoff
from ..plans import backfill, economics, search, snapshot
from ..sources import conform, published, sinks
from ..sources.schemas import FEATURE_NAMES, FEATURE_SCHEMA, HISTORY_TABLES, SOCIAL, TABLES
from ..sources.tables import MissingColumnError, Tables

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


BYTES_PER_BATCH = 512 * 1024 ** 2


def read_feed(spark: SparkSession, landing_dir: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH,
              allow_missing: tuple[str, ...] = ()) -> DataFrame:
    """A file stream of one feed with its declared schema, oldest files first.

    A declared column that the landed files lack is an error, unless ``allow_missing`` names it.
    The columns are those of one landed file. Batches are measured in bytes, so that many small files don't
    make many batches: each batch costs a round of the state store and of the sink."""
    spec, path = TABLES[name], os.path.join(landing_dir, name)
    stored = sinks.stored_columns(spark, path)
    absent = [c for c in spec.column_names if c not in (*stored, *allow_missing, *dict(spec.defaults))]
    if stored and absent:
        raise MissingColumnError(f"{name}: declared column(s) absent from {path}: {absent}")
    return spark.readStream.schema(spec.struct).option("maxBytesPerTrigger", bytes_per_batch).parquet(path)


def _run(writer, checkpoint: str):
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def _with_state_store(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def search_daily_rollup(spark: SparkSession, landing_dir: str, out_dir: str, on_batch=None) -> DataFrame:
    """Maintain daily search totals per product as search rows arrive.

    A stateful aggregation keyed by product and day emits the new totals of every day a batch
    touches; each batch replaces those rows in ``<out_dir>/daily_search`` (partitioned by date).
    ``on_batch(daily, out_dir)`` runs after each batch with the table as it then is. Returns the
    maintained table.
    """
    _with_state_store(spark)
    path, keys = os.path.join(out_dir, "daily_search"), ["product_id", "date"]
    totals = search.daily_search(read_feed(spark, landing_dir, "search_trend_history"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        daily = sinks.merge_latest(batch.sparkSession, path, batch, keys, number=batch_id)
        if on_batch is not None:
            on_batch(daily, out_dir)

    _run(totals.writeStream.outputMode("update").foreachBatch(upsert), os.path.join(out_dir, "_checkpoints", "daily_search"))
    return sinks.read_merged(spark, path, totals.schema, keys).select("product_id", "date", "daily_volume", "keyword_rows")


def refresh_trend_sums(daily: DataFrame, out_dir: str) -> None:
    """Recompute trailing search sums at the latest day seen from the maintained daily totals.

    The latest day comes from the stored batches as they are, since merging them never removes a day. Only the
    partitions of the longest window are merged (partition pruning on ``date``)."""
    cutoff = latest_date(sinks.read_batches(daily.sparkSession, os.path.join(out_dir, "daily_search"), daily.schema))
    if cutoff is not None:
        sinks.overwrite(search.trend_sums(daily, cutoff, value=F.col("daily_volume")), os.path.join(out_dir, "trend_sums"))


def trend_sums(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Keep trailing 30, 7 and 3 day search sums current as search rows arrive."""
    search_daily_rollup(spark, landing_dir, out_dir, on_batch=refresh_trend_sums)
    return spark.read.parquet(os.path.join(out_dir, "trend_sums"))


def latest_costs(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Maintain each product's current cost row as cost changes stream in.

    The state per product is the greatest row by (date, loaded_at, remaining columns), so a
    back-dated or late row replaces the current one only if it is newer by date."""
    _with_state_store(spark)
    path = os.path.join(out_dir, "latest_costs")
    stream = read_feed(spark, landing_dir, "costs")
    fields = economics.STATE_ORDER + [c for c in stream.columns if c not in ("product_id", *economics.STATE_ORDER)]
    best = (stream.groupBy("product_id").agg(F.max(F.struct(*fields)).alias("_b"))
                  .select("product_id", *[F.col(f"_b.{c}").alias(c) for c in fields]))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sinks.merge_latest(batch.sparkSession, path, batch, ["product_id"], partition_by=(), number=batch_id)

    _run(best.writeStream.outputMode("update").foreachBatch(upsert), os.path.join(out_dir, "_checkpoints", "latest_costs"))
    return sinks.read_merged(spark, path, best.schema, ["product_id"]).select(*stream.columns)


def history_ingest(spark: SparkSession, landing_dir: str, out_dir: str, specs=HISTORY_TABLES) -> DataFrame:
    """Validate the daily history feeds continuously: one exactly-once file sink per feed,
    partitioned by status (``valid`` rows curated, ``rejected`` rows with their reasons).
    Returns per-table counts over everything ingested so far."""
    for spec in specs:
        flagged = conform.flag(read_feed(spark, landing_dir, spec.name), spec)
        status = F.when(F.size(F.col(conform.REASONS)) == 0, F.lit("valid")).otherwise(F.lit("rejected"))
        target = os.path.join(out_dir, "ingested", spec.name)
        out = flagged.select(*conform.output_columns(spec), conform.REASONS, status.alias("status"))
        _run(out.writeStream.format("parquet").partitionBy("status").option("path", target),
             os.path.join(out_dir, "_checkpoints", "ingest", spec.name))
    counts = None
    for spec in specs:
        written = spark.read.parquet(os.path.join(out_dir, "ingested", spec.name))
        c = written.agg(F.lit(spec.name).alias("table_name"), F.count(F.lit(1)).alias("rows_read"),
                        F.sum(F.when(F.col("status") == "valid", 1).otherwise(0)).cast("bigint").alias("rows_valid"),
                        F.sum(F.when(F.col("status") == "rejected", 1).otherwise(0)).cast("bigint").alias("rows_rejected"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def land_raw(spark: SparkSession, landing_dir: str, out_dir: str, specs=HISTORY_TABLES) -> str:
    """Copy every history feed, exactly once, from the landing folder into ``<out_dir>/raw``
    (one file-sink stream per feed). Returns the folder holding the landed tables."""
    raw = os.path.join(out_dir, "raw")
    for spec in specs:
        # Engagement may be missing from its feed; its features are then NULL.
        _run(read_feed(spark, landing_dir, spec.name, allow_missing=("engagement_rate",)).writeStream.format("parquet")
             .option("path", os.path.join(raw, f"{spec.name}.parquet")),
             os.path.join(out_dir, "_checkpoints", "raw", spec.name))
    return raw


def rows_behind(t: Tables, dates: list[dt.date]) -> DataFrame:
    """product_id, date and rows: how many history rows of each product are dated up to each of ``dates``
    (distinct, in order).

    Rows are counted by the first of ``dates`` that they lie behind, before they meet: what is shuffled grows
    with products and ``dates``, not with the days of the histories."""
    days = reduce(DataFrame.union, [t.read(spec.name, ("engagement_rate",) if spec is SOCIAL else ()).select("product_id", "date") for spec in HISTORY_TABLES])
    first = dates[0]
    place_of_day = F.lit([bisect_left(dates, first + dt.timedelta(n)) for n in range((dates[-1] - first).days + 1)])
    place = F.get(place_of_day, F.greatest(F.datediff("date", F.lit(first)), F.lit(0)))
    counts = (days.where(F.col("date") <= F.lit(dates[-1])).select("product_id", place.alias("place"))
              .groupBy("product_id", "place").agg(F.count("*").alias("n")))
    in_order = Window.partitionBy("product_id").orderBy("place")
    upto = F.coalesce(F.lead("place").over(in_order), F.lit(len(dates)))
    # A count holds until the next date that has more rows behind it.
    held = counts.select("product_id", "place", upto.alias("upto"), F.sum("n").over(in_order).alias("rows"))
    return held.select("product_id", F.explode(F.slice(F.lit(dates), F.col("place") + 1, F.col("upto") - F.col("place"))).alias("date"), "rows")


def refresh_products(t: Tables, features: str, stale: DataFrame) -> None:
    """Publish the rows of ``stale`` (product_id and date) again, and no others.

    ``t`` holds the histories of these products at least. One date needs a single snapshot, not a pass over a range of days."""
    first, last = stale.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return
    built = (snapshot.product_features(t, first) if first == last
             else backfill.product_features_daily(t, first, last, days=stale.select("date").distinct()))
    # A product that no longer has a row on a date is published as removed from it.
    rows = stale.select("product_id", "date").join(built.withColumn("built", F.lit(True)), ["product_id", "date"], "left")
    published.publish(rows.select(*FEATURE_NAMES, F.col("built").isNull().alias(published.REMOVED)), features, "products")


def feature_refresh(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Keep the published feature snapshots current as history rows arrive.

    New files of all nine feeds are landed exactly once. A product that has more rows behind a published
    date now than when it was published is built again for that date; then the snapshot at the latest search
    date is published if it is new. The row counts are recorded after the features, so a job stopped in between
    builds those products again. Returns the current snapshot."""
    t = Tables(spark, land_raw(spark, landing_dir, out_dir))
    features, record = os.path.join(out_dir, "features"), os.path.join(out_dir, "published_products")
    cutoff = resolve_cutoff(t.search)
    known = sorted({dt.date.fromisoformat(d) for p in published.publications(spark, features) for d in p.dates})
    rows = rows_behind(t, sorted({*known, cutoff})).checkpoint()
    keys = ["product_id", "date"]
    then = sinks.read_merged(spark, record, rows.schema, keys).withColumnRenamed("rows", "rows_then")
    stale = (rows.where(F.col("date").isin(known)) if known else rows.limit(0)).join(then, keys, "left").where("rows_then IS NULL OR rows > rows_then").drop("rows_then").checkpoint()
    some, every = (df.select("product_id").distinct().count() for df in (stale, rows))
    # Picking out products shuffles the raw histories; that pays only if it leaves most of them out.
    refresh_products(t.of_products(stale) if 2 * some < every else t, features, stale)
    if cutoff not in known:
        published.publish(snapshot.product_features(t, cutoff), features)
        stale = stale.union(rows.where(F.col("date") == F.lit(cutoff)).select(*stale.columns))
    sinks.merge_latest(spark, record, stale, keys)
    return published.read_current(spark, features, FEATURE_SCHEMA)
