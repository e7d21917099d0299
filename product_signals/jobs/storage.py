"""Validation, ingest and curated-table jobs. Each takes ``(spark, base_dir)``; jobs that write
put their tables in a fresh folder under the session's checkpoint folder unless ``out_dir`` is
given."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources import conform, sinks
from ..sources.schemas import MODEL_RUNS, PREDICTIONS, RAW_TABLES, SEARCH_FEED, TableSpec
from ..sources.tables import read_table, read_text


def conform_table(spark: SparkSession, base_dir: str, name: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid rows of one raw table; its rejects (with reasons) are written to quarantine."""
    result = conform.read_conformed(spark, base_dir, name)
    target = quarantine_dir or new_work_dir(spark, "quarantine")
    sinks.overwrite(result.rejects, os.path.join(target, name))
    return result.valid


def conform_search_trend_history(spark, base_dir, **kw):
    return conform_table(spark, base_dir, "search_trend_history", **kw)


def conform_review_history(spark, base_dir, **kw):
    return conform_table(spark, base_dir, "review_history", **kw)


def conform_social_mention_history(spark, base_dir, **kw):
    return conform_table(spark, base_dir, "social_mention_history", **kw)


def conform_marketplace_pricing(spark, base_dir, **kw):
    return conform_table(spark, base_dir, "marketplace_pricing", **kw)


def conform_costs(spark, base_dir, **kw):
    return conform_table(spark, base_dir, "costs", **kw)


def conform_fulfilment_fees(spark, base_dir, **kw):
    return conform_table(spark, base_dir, "fulfilment_fees", **kw)


def conform_ppc_estimates(spark, base_dir, **kw):
    return conform_table(spark, base_dir, "ppc_estimates", **kw)


def conform_retail_readiness_scores(spark, base_dir, **kw):
    return conform_table(spark, base_dir, "retail_readiness_scores", **kw)


def conform_keyword_competition_stats(spark, base_dir, **kw):
    return conform_table(spark, base_dir, "keyword_competition_stats", **kw)


def conform_products(spark, base_dir, **kw):
    return conform_table(spark, base_dir, "products", **kw)


def conform_profit_labels(spark, base_dir, **kw):
    return conform_table(spark, base_dir, "profit_labels", **kw)


def conform_stress_test_configs(spark, base_dir, **kw):
    return conform_table(spark, base_dir, "stress_test_configs", **kw)


def schema_reject_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows failing validation per table and required column."""
    return conform.reject_report(spark, base_dir, RAW_TABLES)


def raw_history_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every raw table: valid rows curated, rejects quarantined; counts per table."""
    return conform.ingest(spark, base_dir, out_dir or new_work_dir(spark, "ingest"), RAW_TABLES)


def text_feed_ingest(spark: SparkSession, feed: str, spec: TableSpec = SEARCH_FEED, out_dir: str | None = None) -> DataFrame:
    """Load a feed of text files (CSV with headers) into ``<out_dir>/<name>/status=valid``; rows with a value that
    doesn't fit its type (``misfit``) or a missing one go to their own status, with the reasons.

    Returns every row as stored: the typed columns and the status.
    """
    rows = read_text(spark, feed, spec)
    # The test for misfits needs the text, so it is made before the columns get their types.
    marked = conform.flag(rows.withColumn("misfit", conform.misfit(rows, spec)), spec)
    status = F.when(F.col("misfit"), "misfit").when(F.size(conform.REASONS) > 0, "missing").otherwise("valid")
    stored = marked.select(*spec.column_names, conform.REASONS, status.alias("status"))
    target = os.path.join(out_dir or new_work_dir(spark, "feed"), spec.name)
    sinks.overwrite(stored, target, ["status"])
    return spark.read.schema(stored.schema).parquet(target).select(*spec.column_names, "status")


def model_record_ingest(spark: SparkSession, base_dir: str, database: str | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """Load recorded model runs and their predictions into the tables ``model_runs`` and ``predictions`` of ``database``
    (default: a new one in the shared folder). Returns the predictions table.

    Predictions count only if their run is recorded. Repeated rows are stored once, so that records can be loaded
    again; rejects go to quarantine with their reasons.
    """
    if database is None:
        folder = new_work_dir(spark, "records")
        database = os.path.basename(folder).replace("-", "_")
        spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
    quarantine = quarantine_dir or new_work_dir(spark, "quarantine")
    runs, predictions = (conform.read_conformed(spark, base_dir, n) for n in ("model_runs", "predictions"))
    sinks.add_new_rows(runs.valid.select(*MODEL_RUNS.column_names), f"{database}.model_runs")
    known = spark.table(f"{database}.model_runs").select("run_id").distinct()
    valid = predictions.valid.select(*PREDICTIONS.column_names)
    unknown = valid.join(known, "run_id", "left_anti").withColumn(conform.REASONS, F.array(F.lit("run_id: no such run")))
    sinks.append(runs.rejects, os.path.join(quarantine, "model_runs"), ())
    sinks.append(predictions.rejects.unionByName(unknown), os.path.join(quarantine, "predictions"), ())
    sinks.add_new_rows(valid.join(known, "run_id", "left_semi").select(*PREDICTIONS.column_names), f"{database}.predictions")
    return spark.table(f"{database}.predictions")


MODEL_RECORDS_SQL = """
SELECT DISTINCT run_id, product_id, date, p_profit, net_profit_p50, net_profit_p90, shap_top5_json, decision FROM predictions
WHERE product_id IS NOT NULL AND date IS NOT NULL AND p_profit IS NOT NULL AND run_id IN (
  SELECT run_id FROM model_runs WHERE run_id IS NOT NULL AND run_ts IS NOT NULL AND data_cutoff_date IS NOT NULL AND model_version IS NOT NULL)
"""


SEARCH_KEY = ["product_id", "keyword", "date"]
# A restated search row replaces the one it corrects: latest delivery wins, then the greater volume.
SEARCH_PRECEDENCE = ["loaded_at", "search_volume"]


def curate_search(rows: DataFrame) -> DataFrame:
    """One row per product, keyword and date (exact strings): the latest-loaded restatement."""
    cols = rows.columns
    return (rows.groupBy(*SEARCH_KEY).agg(F.max(F.struct(*SEARCH_PRECEDENCE)).alias("_b"))
                .select(*SEARCH_KEY, *[F.col(f"_b.{c}").alias(c) for c in SEARCH_PRECEDENCE]).select(*cols))


def merge_search_history_increment(spark: SparkSession, base_dir: str, split_at=None, out_dir: str | None = None,
                                   batches: int = 1) -> DataFrame:
    """Build the curated search history from rows delivered before ``split_at`` (default
    2024-07-01 00:00 UTC), then merge the later deliveries into it in ``batches`` increments.

    The result equals the curated form of the whole table whatever the split, and merging an
    increment again changes nothing.
    """
    split_at = split_at or dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    path = os.path.join(out_dir or new_work_dir(spark, "curated"), "search_trend_history")
    raw = read_table(spark, base_dir, "search_trend_history")
    ts = F.lit(split_at).cast("timestamp")
    earlier = raw.where(F.col("loaded_at").isNull() | (F.col("loaded_at") < ts))
    later = raw.where(F.col("loaded_at") >= ts)
    if batches <= 1:
        increments = [later]
    else:
        # Consecutive delivery periods of equal length between the split and the last delivery.
        micros = F.unix_micros("loaded_at")
        first = int((split_at if split_at.tzinfo else split_at.replace(tzinfo=dt.timezone.utc)).timestamp() * 1e6)
        last = later.agg(F.max(micros)).first()[0] or first
        edges = [first + (last - first) * i // batches for i in range(1, batches)]
        bounds = [None, *edges, None]
        increments = []
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            part = later
            if lo is not None:
                part = part.where(micros >= F.lit(lo))
            if hi is not None:
                part = part.where(micros < F.lit(hi))
            increments.append(part)
    result = None
    for rows in (earlier, *increments):
        result = sinks.merge_latest(spark, path, curate_search(rows), SEARCH_KEY, SEARCH_PRECEDENCE)
    return result


MERGE_SEARCH_HISTORY_SQL = """
SELECT product_id, keyword, date, search_volume, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, keyword, date
                               ORDER BY loaded_at DESC, search_volume DESC NULLS LAST) AS rn
  FROM search_trend_history) WHERE rn = 1
"""
