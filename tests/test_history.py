"""Backfill, publishing, reruns and merges."""

import datetime as dt
import os

from pyspark.sql import functions as F

from product_signals.jobs import publish, storage
from product_signals.plans import backfill, snapshot
from product_signals.sources import sinks
from product_signals.sources.schemas import FEATURE_NAMES
from product_signals.sources.tables import Tables
import helpers


def _rows(df):
    return sorted(tuple(r) for r in df.select(*FEATURE_NAMES).collect())


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for name, u, v in zip(FEATURE_NAMES, x, y):
            assert helpers._close(u, v, 1e-7, 1e-9), (name, x[0], x[-1], u, v)


def test_backfill_equals_snapshot_per_day(spark, sf001):
    t = Tables(spark, sf001)
    end = dt.date(2024, 12, 31)
    daily = backfill.product_features_daily(t, end - dt.timedelta(days=10), end).cache()
    for back in (0, 4, 10):
        day = end - dt.timedelta(days=back)
        _same(_rows(snapshot.product_features(t, day)), _rows(daily.where(F.col("date") == F.lit(day))))


def test_backfill_over_chosen_days(spark, sf0001):
    t = Tables(spark, sf0001)
    days = spark.createDataFrame([(dt.date(2024, 6, 2),), (dt.date(2024, 9, 29),)], "date date")
    got = backfill.product_features_daily(t, dt.date(2024, 6, 2), dt.date(2024, 9, 29), days=days)
    assert {r["date"] for r in got.select("date").distinct().collect()} <= {dt.date(2024, 6, 2), dt.date(2024, 9, 29)}
    _same(_rows(got.where("date = DATE'2024-09-29'")), _rows(snapshot.product_features(t, dt.date(2024, 9, 29))))


def test_publish_rerun_replaces_only_its_date(spark, sf0001, tmp_path):
    out = str(tmp_path)
    t = Tables(spark, sf0001)
    first = publish.publish_feature_snapshot(spark, sf0001, cutoff="2024-12-30", out_dir=out).count()
    publish.publish_feature_snapshot(spark, sf0001, cutoff="2024-12-31", out_dir=out)
    again = publish.publish_feature_snapshot(spark, sf0001, cutoff="2024-12-31", out_dir=out).count()
    hist = publish.read_history(spark, out)
    assert hist.count() == first + again
    assert hist.groupBy("product_id", "date").count().where("count > 1").count() == 0
    _same(_rows(hist.where("date = DATE'2024-12-30'")), _rows(snapshot.product_features(t, dt.date(2024, 12, 30))))


def test_upsert_history_has_one_row_per_product_and_date(spark, sf0001, tmp_path):
    hist = publish.feature_history_upsert(spark, sf0001, out_dir=str(tmp_path))
    assert hist.groupBy("product_id", "date").count().where("count > 1").count() == 0
    assert hist.select("date").distinct().count() == 3


def test_append_matches_columns_by_name(spark, tmp_path):
    path = str(tmp_path / "t")
    a = spark.createDataFrame([(1, "x", dt.date(2024, 1, 1))], "n int, s string, date date")
    sinks.append(a, path)
    sinks.append(a.select("s", "date", "n"), path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("n", "s").collect()) == [(1, "x"), (1, "x")]


def test_merge_is_idempotent_and_split_independent(spark, sf0001, tmp_path):
    one = storage.merge_search_history_increment(spark, sf0001, out_dir=str(tmp_path / "a"))
    split = storage.merge_search_history_increment(
        spark, sf0001, split_at=dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), out_dir=str(tmp_path / "b"),
        batches=3)
    one = sorted(map(tuple, one.collect()))
    assert one == sorted(map(tuple, split.collect()))
    path = os.path.join(str(tmp_path / "a"), "search_trend_history")
    inc = Tables(spark, sf0001).search.where("loaded_at >= TIMESTAMP'2024-07-01 00:00:00'")
    again = sinks.merge_latest(spark, path, inc, storage.SEARCH_KEY, storage.SEARCH_PRECEDENCE)
    assert sorted(map(tuple, again.collect())) == one
