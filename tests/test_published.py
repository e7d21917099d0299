"""Publishing: one switch for the current snapshot and the history, and updates of single products. Rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from product_signals.sources import published
from product_signals.sources.tables import Tables
from product_signals.streaming import jobs
from test_streaming import _land

SCHEMA = "product_id string, v int, date date"
A, B = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _state(spark, path, schema):
    return tuple(sorted((r["product_id"], r["v"], r["date"].day) for r in read(spark, path, schema).collect()) for read in (published.read_current, published.read_history))


def test_every_step_shows_the_old_state_or_the_new_one(spark, tmp_path):
    path = str(tmp_path)
    schema = spark.createDataFrame([], SCHEMA).schema

    def put(kind, *rows, columns=SCHEMA):
        """Publish, and see that nothing shows before the mark of completion is there."""
        before = _state(spark, path, schema)
        folder = published.publish(spark.createDataFrame(list(rows), columns), path, kind)
        after, mark = _state(spark, path, schema), os.path.join(folder, "_SUCCESS")
        os.rename(mark, mark + "-later")
        assert _state(spark, path, schema) == before
        os.rename(mark + "-later", mark)
        return after

    assert _state(spark, path, schema) == ([], [])
    assert put("snapshot", ("p", 1, A), ("q", 1, A)) == ([("p", 1, 1), ("q", 1, 1)],) * 2
    assert put("snapshot", ("p", 2, B), ("q", 2, B)) == ([("p", 2, 2), ("q", 2, 2)], [("p", 1, 1), ("p", 2, 2), ("q", 1, 1), ("q", 2, 2)])
    assert put("history", ("p", 3, A)) == ([("p", 2, 2), ("q", 2, 2)], [("p", 2, 2), ("p", 3, 1), ("q", 2, 2)])
    update = SCHEMA + ", removed boolean"
    assert put("products", ("p", 4, B, False), ("q", None, B, True), ("r", 4, A, False), columns=update) == ([("p", 4, 2)], [("p", 3, 1), ("p", 4, 2), ("r", 4, 1)])
    assert put("addition", ("q", 5, B)) == ([("q", 5, 2)], [("p", 3, 1), ("p", 4, 2), ("q", 5, 2), ("r", 4, 1)])
    assert put("snapshot", ("p", 6, B)) == ([("p", 6, 2)], [("p", 3, 1), ("p", 6, 2), ("r", 4, 1)])
    with pytest.raises(ValueError):
        published.publish(spark.createDataFrame([], SCHEMA), path, "other")


def test_a_late_row_rebuilds_its_product_only(spark, sf0001, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    names = [s.name for s in jobs.HISTORY_TABLES]
    _land(spark, sf0001, landing, names, "true")
    before = {r["product_id"]: r for r in jobs.feature_refresh(spark, landing, out).collect()}
    late = spark.read.parquet(f"{sf0001}/search_trend_history.parquet").where("search_volume > 0 AND date = '2024-12-20'").orderBy("product_id").limit(1)
    (product,) = [r["product_id"] for r in late.collect()]
    late.withColumn("search_volume", F.lit(1_000_000).cast("long")).write.mode("append").parquet(f"{landing}/search_trend_history")
    after = {r["product_id"]: r for r in jobs.feature_refresh(spark, landing, out).collect()}
    assert {p for p in before if before[p] != after[p]} == {product} and after[product]["trend_sum_30d"] == before[product]["trend_sum_30d"] + 1_000_000
    last = published.publications(spark, f"{out}/features")[-1]
    assert last.kind == "products" and spark.read.parquet(f"{out}/features/{last.name}").count() == 1
    assert jobs.feature_refresh(spark, landing, out).count() == len(after)  # nothing new: nothing is published
    assert published.publications(spark, f"{out}/features")[-1] == last
    assert Tables(spark, sf0001).of_products(late).search.select("product_id").distinct().count() == 1
