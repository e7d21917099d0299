"""Physical plan checks: built-in expressions only, no cartesian products, date bounds pushed
into the Parquet scans, and row order or partitioning never changing results."""

import datetime as dt
import re

from product_signals.jobs import features
from product_signals.jobs import models as model_jobs
from product_signals.plans import models, snapshot
from product_signals.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_plan_has_no_python_or_cartesian(spark, sf0001):
    plan = _plan(features.product_features_snapshot(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_window_filters_reach_the_scan(spark, sf0001):
    plan = _plan(features.trend_sums(spark, sf0001))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date" in plan and "LessThanOrEqual(date" in plan
    assert "ReadSchema: struct<product_id:string,date:date,search_volume:bigint>" in plan


def test_result_ignores_partitioning_and_future_rows(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    cut = dt.date(2024, 10, 31)
    base = sorted(tuple(r) for r in snapshot.product_features(t, cut).collect())
    # Same rows, reshuffled into many files and with every row after the cutoff removed.
    root = str(tmp_path)
    for name in ("search_trend_history", "review_history", "social_mention_history", "marketplace_pricing",
                 "costs", "fulfilment_fees", "ppc_estimates", "retail_readiness_scores",
                 "keyword_competition_stats"):
        df = t.read(name)
        if name != "ppc_estimates":
            df = df.where(df["date"] <= cut)
        df.repartition(7).write.parquet(f"{root}/{name}.parquet")
    other = sorted(tuple(r) for r in snapshot.product_features(Tables(spark, root), cut).collect())
    assert len(base) == len(other)
    for a, b in zip(base, other):
        for u, v in zip(a, b):
            assert u == v or (isinstance(u, float) and abs(u - v) <= 1e-9 * max(1.0, abs(u)))


def test_snapshot_has_no_nan_and_nested_windows(spark, sf001):
    snap = features.product_features_snapshot(spark, sf001)
    doubles = [f.name for f in snap.schema.fields if f.dataType.typeName() == "double"]
    nan = snap.selectExpr(*[f"sum(CAST(isnan({c}) OR abs({c}) = double('inf') AS INT)) AS {c}" for c in doubles]).first()
    assert all((v or 0) == 0 for v in nan)
    assert snap.count() == snap.select("product_id").distinct().count()


def _broadcast_by_product(df) -> list[str]:
    return re.findall(r"BroadcastHashJoin \[product_id.*", _plan(df))


def test_rows_of_each_product_and_day_are_not_broadcast(spark, sf0001):
    # Small files, but each product's newest costs, fees and scores are carried to every day.
    assert not _broadcast_by_product(model_jobs.profit_training_set(spark, sf0001))


def test_training_rows_of_the_models_are_not_broadcast(spark, sf0001):
    t = Tables(spark, sf0001)
    assert not _broadcast_by_product(models.labelled_snapshots(t, models.profit_labels(t), None, dt.date(2024, 12, 1)))


def test_models_read_stored_features(spark, sf0001, monkeypatch):
    """The outcome history reads its rows twice; unless they are stored, the plan of all features is held twice too."""
    files = []
    with_label_history = models.with_label_history

    def noted(rows, *args, **kwargs):
        files.append(rows.inputFiles())
        return with_label_history(rows, *args, **kwargs)

    monkeypatch.setattr(models, "with_label_history", noted)
    current = model_jobs._setup(spark, sf0001, None)[-1]
    assert files == [[], []]
    assert all("profit_labels" in f for f in current.inputFiles())
