"""Text feeds and named tables. All rows are made up for the tests."""

import datetime as dt

import pytest

from product_signals.jobs import storage
from product_signals.sources import sinks
from product_signals.sources.tables import CSV, MissingColumnError


def test_text_feed_keeps_text_and_types_values(spark, tmp_path):
    keywords = [' "quoted", with a comma ', "", "line\nbreak", "cr\r\nlf", "back\\slash\\", '"', "nul\x00", "é ", "#x", None, "a", "b"]
    volumes = ["1", "-1", "007", "12.5", "n/a", "", None, "3", "4", "5", "6", "9" * 30]
    rows = [("p", k, "2024-02-30" if k == "a" else "2024-02-29", v, "extra") for k, v in zip(keywords, volumes)]
    columns = "product_id string, keyword string, date string, search_volume string, note string"
    spark.createDataFrame(rows, columns).select("note", "search_volume", "keyword", "date", "product_id").write.options(**CSV).csv(f"{tmp_path}/feed")
    got = {r["keyword"]: (r["date"], r["search_volume"], r["status"]) for r in storage.text_feed_ingest(spark, f"{tmp_path}/feed", out_dir=f"{tmp_path}/out").collect()}
    day = dt.date(2024, 2, 29)
    assert got == dict(zip(keywords, [(day, 1, "valid"), (day, -1, "valid"), (day, 7, "valid"), (day, None, "misfit"), (day, None, "misfit"), (day, None, "misfit"),
                                      (day, None, "missing"), (day, 3, "valid"), (day, 4, "valid"), (day, 5, "missing"), (None, 6, "misfit"), (day, None, "misfit")]))
    reasons = {r["keyword"]: r["reject_reasons"] for r in spark.read.parquet(f"{tmp_path}/out/search_feed").where("status <> 'valid'").collect()}
    assert reasons["a"] == ["date: 2024-02-30 is no date"] and reasons[None] == ["keyword"]
    spark.createDataFrame([("p", "k")], "product_id string, keyword string").write.options(**CSV).csv(f"{tmp_path}/short")
    with pytest.raises(MissingColumnError):
        storage.text_feed_ingest(spark, f"{tmp_path}/short")


def test_records_load_once(spark, tmp_path):
    at, day = dt.datetime(2024, 1, 1), dt.date(2024, 1, 1)
    runs = [("a", at, day, "v1", None), ("b", at, day, None, None)]
    some = [("a", "p", day, 0.5, None, None, "[]", "Go "), ("a", "p", day, 0.5, None, None, "[]", "Go "), ("a", "p", day, 0.6, None, None, None, None),
            ("b", "p", day, 0.5, None, None, None, None), ("a", "q", day, None, None, None, None, None)]
    spark.createDataFrame(runs, storage.MODEL_RUNS.struct).write.parquet(f"{tmp_path}/in/model_runs.parquet")
    spark.createDataFrame(some, storage.PREDICTIONS.struct).write.parquet(f"{tmp_path}/in/predictions.parquet")
    spark.sql(f"CREATE DATABASE made_up_records LOCATION '{tmp_path}/tables'")
    for _ in range(2):
        stored = storage.model_record_ingest(spark, f"{tmp_path}/in", database="made_up_records", quarantine_dir=f"{tmp_path}/q")
        assert sorted(r["p_profit"] for r in stored.collect()) == [0.5, 0.6]
    assert [r["run_id"] for r in spark.table("made_up_records.model_runs").collect()] == ["a"]
    assert {r["reject_reasons"][0] for r in spark.read.parquet(f"{tmp_path}/q/predictions").collect()} == {"p_profit", "run_id: no such run"}
    turned = spark.createDataFrame([("x", "r")], "notes string, run_id string")
    with pytest.raises(ValueError):
        sinks.add_to_table(turned, "made_up_records.model_runs")
    sinks.add_to_table(turned, "made_up_records.notes")
    sinks.add_to_table(turned.select("run_id", "notes"), "made_up_records.notes")
    assert {tuple(r) for r in spark.table("made_up_records.notes").collect()} == {("x", "r")}
