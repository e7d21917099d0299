"""Publishing jobs: the current snapshot, its dated history, reruns and backfills.

Snapshots are published under ``out_dir`` (default: a fresh folder under the session's checkpoint
folder). One write changes the current snapshot and the history together (``sources.published``).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from ..operators.cutoff import as_date, resolve_cutoff
from ..plans import backfill, snapshot
from ..session import new_work_dir
from ..sources import published
from ..sources.schemas import FEATURE_NAMES, FEATURE_SCHEMA
from ..sources.tables import Tables


log = logging.getLogger(__name__)


def publish(features: DataFrame, out_dir: str, history_mode: str = "replace") -> tuple[str, int]:
    """Make ``features`` the current snapshot and record it in the history; returns (folder, rows written).

    ``history_mode`` is ``"replace"`` (the snapshot's dates replace earlier rows for those dates,
    idempotent) or ``"append"`` (rows added, matched by column name).
    """
    if history_mode not in ("replace", "append"):
        raise ValueError(f"history_mode must be 'replace' or 'append', not {history_mode!r}")
    folder = published.publish(features, out_dir, "snapshot" if history_mode == "replace" else "addition")
    rows = read_publication(features.sparkSession, folder).count()
    log.info("published %d rows to %s", rows, folder)
    return folder, rows


def read_publication(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of one publication, which later ones leave as they are."""
    return spark.read.schema(FEATURE_SCHEMA).parquet(folder).select(*FEATURE_NAMES)


def read_history(spark: SparkSession, out_dir: str) -> DataFrame:
    return published.read_history(spark, out_dir, FEATURE_SCHEMA)


def read_current(spark: SparkSession, out_dir: str) -> DataFrame:
    return published.read_current(spark, out_dir, FEATURE_SCHEMA)


def publish_feature_snapshot(spark: SparkSession, base_dir: str, cutoff=None, out_dir: str | None = None) -> DataFrame:
    """Build the snapshot at the cutoff, publish it, and return the rows written."""
    out_dir = out_dir or new_work_dir(spark, "features")
    folder, _ = publish(snapshot.product_features(Tables(spark, base_dir), cutoff), out_dir)
    return read_publication(spark, folder)


def feature_history_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the snapshots of the last three search dates to an empty history, then publish the
    middle one again in replace-this-date mode; the history keeps one row per product and date."""
    out_dir = out_dir or new_work_dir(spark, "features")
    t = Tables(spark, base_dir)
    end = resolve_cutoff(t.search)
    for back in (2, 1, 0):
        publish(snapshot.product_features(t, end - dt.timedelta(days=back)), out_dir, history_mode="append")
    publish(snapshot.product_features(t, end - dt.timedelta(days=1)), out_dir, history_mode="replace")
    return read_history(spark, out_dir)


def snapshot_preview(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Command-line view: publish the snapshot at the latest search date, then return its first
    five products with the total row count."""
    published = publish_feature_snapshot(spark, base_dir, out_dir=out_dir)
    return snapshot.snapshot_preview(published)


def feature_history_backfill(spark: SparkSession, base_dir: str, start=None, end=None,
                             out_dir: str | None = None) -> DataFrame:
    """The snapshot at every day from ``start`` to ``end`` (default: the 90 days ending at the
    latest search date), computed in one pass and written to the history partitioned by date."""
    t = Tables(spark, base_dir)
    end = as_date(end) or resolve_cutoff(t.search)
    start = as_date(start) or end - dt.timedelta(days=89)
    out_dir = out_dir or new_work_dir(spark, "features")
    published.publish(backfill.product_features_daily(t, start, end), out_dir, "history")
    return read_history(spark, out_dir)
