"""Stored values that don't fit the declared types. All values are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from product_signals.jobs import storage
from product_signals.sources.fit import fitted
from product_signals.sources.schemas import TABLES

DAY, MIDNIGHT = dt.date(2024, 2, 29), dt.datetime(2024, 2, 29)


@pytest.mark.parametrize("stored, declared, values", [
    ("string", "bigint", {"12": 12, "-3": -3, " 7 ": 7, "12.5": None, "12.0": None, "n/a": None, "": None, "9223372036854775808": None, "1e3": None, "٣": None}),
    ("string", "double", {"1.5": 1.5, ".5": 0.5, "1e3": 1000.0, "NaN": None, "Infinity": None, "1e999": None, "1.5d": None, "1,5": None}),
    ("string", "date", {"2024-02-29": DAY, "2024-02-31": None, "2023-02-29": None, "2024": None, "2024-2-9": None, "2024-02-29 10:00": None, "29.02.2024": None}),
    ("string", "timestamp", {"2024-02-29": MIDNIGHT, "2024-02-29T00:00:00Z": MIDNIGHT, "10:00": None, "2024-02-30 10:00": None}),
    ("string", "boolean", {"true": True, "False": False, "yes": None, "1": None}),
    ("double", "bigint", {3.0: 3, 3.5: None, -0.0: 0, 1e19: None, float("nan"): None}),
    ("decimal(10,2)", "bigint", {Decimal("3.00"): 3, Decimal("3.01"): None}),
    ("int", "double", {3: 3.0}), ("int", "bigint", {3: 3}), ("int", "boolean", {1: True, 0: False, 2: None}), ("int", "date", {3: None}), ("boolean", "bigint", {True: None}),
    ("timestamp", "date", {MIDNIGHT: DAY, dt.datetime(2024, 2, 29, 1): None}), ("date", "timestamp", {DAY: MIDNIGHT}), ("bigint", "string", {5: "5"}),
])
def test_values(spark, stored, declared, values):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([*values, None])], f"i int, v {stored}")
    out = fitted(F.col("v"), rows.schema["v"].dataType, T.StructType.fromDDL(f"v {declared}")["v"].dataType)
    got = [r[1] for r in rows.select("i", out.alias("o")).orderBy("i").collect()]
    assert got == [*values.values(), None]


def test_text_and_fractions_in_typed_columns_reject_rows(spark, sf0001, tmp_path):
    for name in TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(20).write.parquet(f"{tmp_path}/in/{name}.parquet")
    good = spark.read.parquet(f"{sf0001}/search_trend_history.parquet").where("search_volume IS NOT NULL").limit(6)
    place = F.row_number().over(Window.orderBy("product_id", "keyword", "date"))
    wrong = F.when(place == 1, "n/a").when(place == 2, "7.5").when(place == 3, F.lit(None)).otherwise(F.col("search_volume").cast("string"))
    good.withColumn("search_volume", wrong).write.mode("overwrite").parquet(f"{tmp_path}/in/search_trend_history.parquet")
    reviews = spark.createDataFrame([("p", DAY, 5.0, 4.0, MIDNIGHT), ("p", DAY, 5.5, 4.0, MIDNIGHT)], "product_id string, date date, total_reviews double, rating_avg double, loaded_at timestamp")
    reviews.write.mode("overwrite").parquet(f"{tmp_path}/in/review_history.parquet")

    valid = storage.conform_search_trend_history(spark, f"{tmp_path}/in", quarantine_dir=f"{tmp_path}/q")
    assert valid.count() == 3 and dict(valid.dtypes)["search_volume"] == "bigint"
    reasons = [r["reject_reasons"] for r in spark.read.parquet(f"{tmp_path}/q/search_trend_history").collect()]
    assert sorted(map(tuple, reasons)) == [("search_volume",), ("search_volume: 7.5 is no bigint",), ("search_volume: n/a is no bigint",)]
    counts = {r["table_name"]: tuple(r)[1:] for r in storage.raw_history_ingest(spark, f"{tmp_path}/in").collect()}
    assert counts["search_trend_history"] == (6, 3, 3) and counts["review_history"] == (2, 1, 1)
    report = {(r["table_name"], r["column_name"]): r["null_rows"] for r in storage.schema_reject_report(spark, f"{tmp_path}/in").collect()}
    assert report["search_trend_history", "search_volume"] == 3 and report["review_history", "total_reviews"] == 1
