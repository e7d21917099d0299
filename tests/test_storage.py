"""Tables at their edges: absent defaults, empty inputs, early and late splits, and many scenarios."""

import datetime as dt

from pyspark.sql import functions as F

from product_signals.jobs import models, publish, storage
from product_signals.plans import economics, search
from product_signals.sources import sinks

SCENARIO = "scenario_name string, cpc_multiplier double, cvr_multiplier double, asp_multiplier double, freight_multiplier double"


def test_absent_multiplier_and_ingest(spark, sf0001, tmp_path):
    rows = [("plain", 2.0, None, 1.0, 1.0), (None, 1.0, 1.0, 1.0, 1.0)]
    for name in storage.RAW_TABLES:
        df = spark.read.parquet(f"{sf0001}/{name.name}.parquet")
        df = spark.createDataFrame(rows, SCENARIO) if name.name == "stress_test_configs" else df.limit(0 if name.name == "costs" else 50)
        df.write.parquet(f"{tmp_path}/in/{name.name}.parquet")
    (row,) = storage.conform_stress_test_configs(spark, f"{tmp_path}/in").collect()
    assert (row["cpc_multiplier"], row["cvr_multiplier"], row["fx_multiplier"]) == (2.0, 1.0, 1.0)
    counts = {r["table_name"]: tuple(r)[1:] for r in storage.raw_history_ingest(spark, f"{tmp_path}/in", out_dir=f"{tmp_path}/out").collect()}
    assert counts["stress_test_configs"] == (2, 1, 1) and counts["costs"] == (0, 0, 0)
    stored = spark.read.parquet(f"{tmp_path}/out/stress_test_configs")
    assert stored.where("status = 'valid' AND fx_multiplier = 1.0").count() == 1
    assert [r[0] for r in stored.where("status = 'rejected'").select("*").select(F.array_join([c for c, t in stored.dtypes if t == "array<string>"][0], ",")).collect()] == ["scenario_name"]


def test_merge_whatever_the_split(spark, sf0001):
    whole = storage.merge_search_history_increment(spark, sf0001)
    for split in (dt.datetime(1990, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2090, 1, 1, tzinfo=dt.timezone.utc)):
        other = storage.merge_search_history_increment(spark, sf0001, split_at=split)
        assert other.exceptAll(whole).count() == whole.exceptAll(other).count() == 0


def test_empty_backfill_and_append_after_nothing(spark, sf0001, tmp_path):
    assert publish.feature_history_backfill(spark, sf0001, start="1999-01-01", end="1999-01-03").count() == 0
    rows = spark.createDataFrame([(1, "a")], "n int, date string")
    sinks.append(rows.limit(0), f"{tmp_path}/t")
    sinks.append(rows, f"{tmp_path}/t")
    assert spark.read.parquet(f"{tmp_path}/t").count() == 1


def test_partitioned_writes_make_few_files(spark, tmp_path):
    sinks.overwrite(spark.range(2000, numPartitions=40).withColumn("date", F.col("id") % 5), f"{tmp_path}/t", ["date"])
    assert spark.read.parquet(f"{tmp_path}/t").select(F.input_file_name()).distinct().count() <= 10


def test_many_scenarios_and_a_hand_worked_case(spark):
    # 20 - (1.1 * 8 + (2 - 1) * 1) and the rest of the unit economics follow from the repriced inputs.
    inputs = spark.createDataFrame([("p", 20.0, 8.0, None, 1.0, 0.5)], "product_id string, asp_7d double, landed double, cogs double, freight double, cpc_p70 double")
    for c in ("fba_fee", "referral_fee_pct", "returns_cost", "promo_drag"):
        inputs = inputs.withColumn(c, F.lit(0.0))
    cases = spark.range(10_500).select(F.concat(F.lit("s"), "id").alias("scenario_name"), F.lit(1.0).alias("cpc_multiplier"), F.lit(1.0).alias("cvr_multiplier"),
                                       F.lit(1.0).alias("asp_multiplier"), F.lit(2.0).alias("freight_multiplier"), F.lit(1.1).alias("fx_multiplier"))
    rows = economics.scenario_stress(inputs, cases)
    assert rows.count() == 10_500 == rows.select("scenario_name").distinct().count()
    assert abs(rows.first()["unit_margin"] - 10.2) < 1e-9


def test_keyword_counts_and_shares(spark):
    rows = spark.createDataFrame([("p", k, dt.date(2024, 1, 2), v) for k, v in (("", 1), ("a", 3), ("b", 4), ("b", None))],
                                 "product_id string, keyword string, date date, search_volume long")
    assert search.distinct_keywords(rows).first()["keyword_count"] == 3
    got = {r["keyword"]: (r["product_volume"], r["share_of_demand"]) for r in search.keyword_share_of_demand(rows, dt.date(2024, 1, 2)).collect()}
    assert got == {"": (8, 0.125), "a": (8, 0.375), "b": (8, 0.5)}


def test_runs_keep_earlier_records(spark, sf0001, tmp_path):
    ids = {models.profit_prediction_run(spark, sf0001, out_dir=str(tmp_path)).first()["run_id"] for _ in range(2)}
    assert {r["run_id"] for r in spark.read.parquet(f"{tmp_path}/model_runs").collect()} == ids and len(ids) == 2


def test_run_history(spark, sf0001):
    rows = models.model_run_history(spark, sf0001).collect()
    assert rows and all(r["predictions"] == r["go_count"] + r["monitor_count"] + r["discard_count"] + r["undecided_count"] for r in rows)
