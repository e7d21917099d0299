"""Report jobs: each takes ``(spark, base_dir)`` plus optional parameters and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_GATES, GateParams
from ..operators.cutoff import as_date, resolve_cutoff
from ..plans import economics, reports, snapshot
from ..session import new_work_dir
from ..sources.tables import Tables, read_table
from . import publish


def keyword_intent_demand(spark: SparkSession, base_dir: str, cutoff=None) -> DataFrame:
    """Search demand and click cost by search intent."""
    t = Tables(spark, base_dir)
    return reports.keyword_intent_demand(t.search, t.ppc, t.keywords, resolve_cutoff(t.search, cutoff))


def category_opportunity_report(spark: SparkSession, base_dir: str, cutoff=None, gates: GateParams = DEFAULT_GATES) -> DataFrame:
    """Where to look for products: categories by demand, momentum, margin and products that pass the gates."""
    t = Tables(spark, base_dir)
    features = snapshot.product_features(t, cutoff).checkpoint()
    passes = economics.threshold_gates(features, gates).select("product_id", "passes_gates")
    return reports.category_opportunities(features.join(passes, "product_id"), t.products)


def feature_drift_report(spark: SparkSession, base_dir: str, before=None, after=None, out_dir: str | None = None) -> DataFrame:
    """Compare the snapshots of two dates as published under ``out_dir``; a date not published yet is published first.
    The default is the latest search date and the one a week earlier."""
    t = Tables(spark, base_dir)
    after = as_date(after) or resolve_cutoff(t.search)
    before = as_date(before) or after - dt.timedelta(days=7)
    out_dir = out_dir or new_work_dir(spark, "features")
    known = {d for p in publish.published.publications(spark, out_dir) for d in p.dates}
    for day in (before, after):
        if day.isoformat() not in known:
            publish.published.publish(snapshot.product_features(t, day), out_dir, "history")
    return reports.feature_drift(publish.read_history(spark, out_dir), before, after)


def prediction_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recorded predictions against the profits that followed."""
    return reports.prediction_backtest(*(read_table(spark, base_dir, n) for n in ("model_runs", "predictions", "profit_labels")))
