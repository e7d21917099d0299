"""Merged tables and streams across stops, restarts and late rows."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

import helpers
from product_signals.jobs import publish
from product_signals.operators.cutoff import latest_date
from product_signals.plans import search, snapshot
from product_signals.sources import sinks
from product_signals.sources.schemas import FEATURE_NAMES, HISTORY_TABLES, TABLES
from product_signals.sources.tables import MissingColumnError, Tables
from product_signals.streaming import jobs

ROW = "k int, v string, date date"
DAY = dt.date(2024, 1, 1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_stopped_merge_leaves_the_table_as_it_was(spark, tmp_path):
    path = str(tmp_path / "t")
    first = spark.createDataFrame([(1, "a", DAY), (2, "a", DAY), (3, "a", None)], ROW)
    second = spark.createDataFrame([(1, "b", DAY), (4, "b", DAY)], ROW)
    sinks.merge_latest(spark, path, first, ["k"], number=0)
    # A batch whose writer was lost: its files are there, the mark of completion is not.
    sinks.merge_latest(spark, path, second, ["k"], number=1)
    (written,) = [f for f in os.listdir(path) if f.startswith("batch=000000000001")]
    os.remove(os.path.join(path, written, "_SUCCESS"))
    assert _rows(sinks.read_merged(spark, path, first.schema, ["k"])) == _rows(first)
    want = [(1, "b", DAY), (2, "a", DAY), (3, "a", None), (4, "b", DAY)]
    for _ in range(2):  # the restarted stream repeats the batch, then repeats it although it is complete
        assert _rows(sinks.merge_latest(spark, path, second, ["k"], number=1)) == want


def test_many_batches_fold_into_a_whole_copy(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "FOLD_AFTER", 2)
    path = str(tmp_path / "t")
    for n in range(6):
        got = sinks.merge_latest(spark, path, spark.createDataFrame([(0, str(n), DAY), (n + 1, "x", DAY)], ROW), ["k"])
    assert _rows(got) == [(0, "5", DAY), *[(n + 1, "x", DAY) for n in range(6)]]
    assert len(sinks._batches(spark, path)) <= 3


def test_merging_nothing(spark, tmp_path):
    empty = spark.createDataFrame([], ROW)
    assert sinks.read_merged(spark, str(tmp_path / "none"), empty.schema, ["k"]).count() == 0
    assert sinks.merge_latest(spark, str(tmp_path / "t"), empty, ["k"]).count() == 0


def _land(spark, base, landing, names, condition):
    for name in names:
        spark.read.parquet(f"{base}/{name}.parquet").where(condition).write.mode("append").parquet(f"{landing}/{name}")


def test_daily_totals_after_a_restart(spark, sf0001, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for condition in ("loaded_at < '2024-06-01'", "loaded_at >= '2024-06-01'"):
        _land(spark, sf0001, landing, ["search_trend_history"], condition)
        got = jobs.search_daily_rollup(spark, landing, out)
    want = search.daily_search(Tables(spark, sf0001).search).select(*got.columns)
    assert _rows(got) == _rows(want)


def test_a_batch_has_one_file_for_each_date(spark, sf0001, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, sf0001, landing, ["search_trend_history"], "date >= '2024-11-01'")
    jobs.search_daily_rollup(spark, landing, out)
    (batch,) = [f for f in os.listdir(os.path.join(out, "daily_search")) if f.startswith("batch=")]
    dates = [d for d in os.listdir(os.path.join(out, "daily_search", batch)) if d.startswith("date=")]
    assert len(dates) > 30
    for day in dates:
        assert len([f for f in os.listdir(os.path.join(out, "daily_search", batch, day)) if f.endswith(".parquet")]) == 1


def test_many_small_files_make_one_batch(spark, sf0001, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    spark.read.parquet(f"{sf0001}/search_trend_history.parquet").repartition(12).write.parquet(f"{landing}/search_trend_history")
    got = jobs.trend_sums(spark, landing, out)
    assert _rows(got) == _rows(search.trend_sums(Tables(spark, sf0001).search, latest_date(Tables(spark, sf0001).search)).select(*got.columns))
    assert len([f for f in os.listdir(os.path.join(out, "daily_search")) if f.startswith("batch=")]) == 1


def test_the_latest_day_is_found_without_merging_the_totals(spark, sf0001, tmp_path, monkeypatch):
    plans = []

    def latest(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return latest_date(df)
    monkeypatch.setattr(jobs, "latest_date", latest)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, sf0001, landing, ["search_trend_history"], "date >= '2024-11-01'")
    jobs.trend_sums(spark, landing, out)
    assert plans and not any("Exchange" in plan for plan in plans)


def test_a_feed_without_a_declared_column_fails(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/costs.parquet")
    rows.drop("cogs").write.parquet(str(tmp_path / "landing" / "costs"))
    with pytest.raises(MissingColumnError, match="cogs"):
        jobs.history_ingest(spark, str(tmp_path / "landing"), str(tmp_path / "out"), specs=[TABLES["costs"]])


def test_rows_behind_dates(spark, tmp_path):
    days = {"a": ["2024-01-01", "2024-01-03", "2024-01-03", "2024-01-09"], "b": ["2024-01-04"], "c": ["2024-01-10"]}
    for spec in HISTORY_TABLES:
        rows = [(p, dt.date.fromisoformat(d)) for p in days for d in days[p]] if spec.name == "costs" else []
        frame = spark.createDataFrame(rows, "product_id string, date date")
        frame.select(*[F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in spec.struct]).write.parquet(str(tmp_path / f"{spec.name}.parquet"))
    got = jobs.rows_behind(Tables(spark, str(tmp_path)), [dt.date(2024, 1, d) for d in (2, 3, 5, 9)])
    assert _rows(got) == [("a", dt.date(2024, 1, 2), 1), ("a", dt.date(2024, 1, 3), 3), ("a", dt.date(2024, 1, 5), 3),
                          ("a", dt.date(2024, 1, 9), 4), ("b", dt.date(2024, 1, 5), 1), ("b", dt.date(2024, 1, 9), 1)]
    # The days of the histories are counted where they are read, not shuffled.
    assert not re.search(r"hashpartitioning\([^)]*date", got._jdf.queryExecution().executedPlan().toString())


def test_late_rows_reach_published_dates(spark, sf0001, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    names = [spec.name for spec in HISTORY_TABLES]
    for condition in ("loaded_at < '2024-10-01'", "loaded_at >= '2024-10-01'"):
        _land(spark, sf0001, landing, names, condition)
        jobs.feature_refresh(spark, landing, out)
    history = publish.read_history(spark, os.path.join(out, "features")).cache()
    dates = [r[0] for r in history.select("date").distinct().orderBy("date").collect()]
    assert len(dates) == 2
    for day in dates:
        got = sorted(map(tuple, history.where(F.col("date") == F.lit(day)).collect()))
        want = sorted(map(tuple, snapshot.product_features(Tables(spark, sf0001), day).select(*FEATURE_NAMES).collect()))
        assert len(got) == len(want)
        for a, b in zip(got, want):
            assert all(helpers._close(x, y, 1e-7, 1e-9) for x, y in zip(a, b)), (day, a, b)
