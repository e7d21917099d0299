"""Model jobs: profit probability, net-profit quantiles, explanations and decisions at a cutoff.

Each job trains on labels dated on or before ``cutoff - 30`` (their 30-day outcome is known by
the cutoff) joined to the snapshots on the label dates, scores the snapshot at the cutoff, and
records the run (``model_runs``) and its predictions (``predictions``, one declared row per
product and run) under ``out_dir``. Every run has an id of its own, so earlier records stay.
The training set is checkpointed once, since fitting passes over it several times.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.cutoff import resolve_cutoff
from ..plans import models
from ..session import new_work_dir
from ..sources import sinks
from ..sources.tables import Tables, read_table

HORIZON_DAYS = 30


PREDICTIONS = ("run_id string, product_id string, date date, p_profit double, net_profit_p50 double, "
               "net_profit_p90 double, shap_top5_json string, decision string")
MODEL_RUNS = "run_id string, run_ts timestamp, data_cutoff_date date, model_version string, notes string"


def new_run_id(cutoff: dt.date) -> str:
    return f"profit-{cutoff:%Y%m%d}-{models.MODEL_VERSION}-{uuid.uuid4().hex[:12]}"


def _stored(rows: DataFrame) -> DataFrame:
    return rows.checkpoint(eager=True)


def _training(t: Tables, cutoff: dt.date) -> DataFrame:
    """Snapshots on every label date with an outcome known by the cutoff, with both labels;
    stored and shared by every model of the run."""
    labels = models.profit_labels(t)
    return _stored(models.labelled_snapshots(t, labels, None, cutoff - dt.timedelta(days=HORIZON_DAYS), store=_stored))


def _current(t: Tables, cutoff: dt.date) -> DataFrame:
    """The snapshot at the cutoff as model inputs. It is read three times here and again by every model, so it is
    stored first: otherwise each of their plans would hold the snapshot's plan three times."""
    snap = _stored(models.current_rows(t, cutoff))
    labels = models.profit_labels(t).where(F.col("date") <= F.lit(cutoff))
    return (models.with_label_history(models.feature_matrix(snap), labels, HORIZON_DAYS)
            .join(snap.select("product_id", "mos_cpc_ratio", "unit_margin_pre_ads"), "product_id"))


def _record(spark: SparkSession, out_dir: str | None, cutoff: dt.date, scored: DataFrame, notes: str) -> DataFrame:
    """Add the run and its predictions (``scored``: product_id and any prediction columns, the
    rest stays NULL) to the stored tables. Returns the predictions as stored."""
    out_dir, run_id = out_dir or new_work_dir(spark, "models"), new_run_id(cutoff)
    run = spark.createDataFrame([(run_id, dt.datetime.now(dt.timezone.utc), cutoff, models.MODEL_VERSION, notes)], MODEL_RUNS)
    schema = T.StructType.fromDDL(PREDICTIONS)
    known = scored.withColumns({"run_id": F.lit(run_id), "date": F.lit(cutoff)})
    rows = known.select(*[F.col(f.name) if f.name in known.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    stored = os.path.join(out_dir, "predictions")
    sinks.append(rows, stored, ["run_id"])
    sinks.append(run, os.path.join(out_dir, "model_runs"), ["run_id"])
    return spark.read.schema(schema).parquet(stored).where(F.col("run_id") == run_id).select(*schema.names)


def _classified(t: Tables, c: dt.date, train: DataFrame, current: DataFrame):
    model = models.fit_classifier(train)
    return model, models.score_probability(model, current)


def _quantiles(train: DataFrame, current: DataFrame):
    qm = models.fit_quantiles(train)
    scored = qm.predict(current)
    return scored.select("product_id", F.col("q_0").alias("net_profit_p50"),
                         F.greatest("q_0", "q_1").alias("net_profit_p90"))


def _setup(spark, base_dir, cutoff):
    t = Tables(spark, base_dir)
    c = resolve_cutoff(t.search, cutoff)
    return t, c, _training(t, c), _current(t, c)


def profit_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every labelled product and date with its features as they stood on that date."""
    t = Tables(spark, base_dir)
    return models.training_rows(t, models.profit_labels(t).distinct())


def profit_positive_classifier(spark: SparkSession, base_dir: str, cutoff=None, out_dir: str | None = None) -> DataFrame:
    """Probability that each product's next-30-day profit is positive, scored at the cutoff."""
    t, c, train, current = _setup(spark, base_dir, cutoff)
    _, scored = _classified(t, c, train, current)
    stored = _record(spark, out_dir, c, scored.select("product_id", "p_profit"), "profit_positive_classifier")
    return stored.select("run_id", "product_id", "date", "p_profit")


def net_profit_quantiles(spark: SparkSession, base_dir: str, cutoff=None, out_dir: str | None = None) -> DataFrame:
    """Median and 90th percentile of next-30-day net profit per product at the cutoff: linear
    models of the mean and of the error spread, with quantiles of the standardised error."""
    t, c, train, current = _setup(spark, base_dir, cutoff)
    stored = _record(spark, out_dir, c, _quantiles(train, current), "net_profit_quantiles")
    return stored.select("run_id", "product_id", "date", "net_profit_p50", "net_profit_p90")


def prediction_explanations(spark: SparkSession, base_dir: str, cutoff=None, out_dir: str | None = None) -> DataFrame:
    """The five features contributing most to each product's profit probability, as a JSON
    list stored with the prediction."""
    t, c, train, current = _setup(spark, base_dir, cutoff)
    model, scored = _classified(t, c, train, current)
    scored = scored.select("product_id", "p_profit", models.contribution_columns(model).alias("shap_top5_json"))
    stored = _record(spark, out_dir, c, scored, "prediction_explanations")
    return stored.select("run_id", "product_id", "date", "p_profit", "shap_top5_json")


def profit_prediction_run(spark: SparkSession, base_dir: str, cutoff=None, out_dir: str | None = None) -> DataFrame:
    """The whole model run: probability, quantiles, top features and decision of every product.

    Go needs a high profit probability and both screening gates; Monitor a middling probability;
    everything else is Discard."""
    t, c, train, current = _setup(spark, base_dir, cutoff)
    current = _stored(current)
    model, scored = _classified(t, c, train, current)
    rows = (scored.withColumn("shap_top5_json", models.contribution_columns(model)).join(_quantiles(train, current), "product_id", "left")
            .select("product_id", "p_profit", "net_profit_p50", "net_profit_p90", "shap_top5_json", models.decision_column().alias("decision")))
    return _record(spark, out_dir, c, rows, "profit_prediction_run")


def go_monitor_discard_decision(spark: SparkSession, base_dir: str, cutoff=None, out_dir: str | None = None) -> DataFrame:
    """Go, Monitor or Discard per product, with the predictions it rests on."""
    return profit_prediction_run(spark, base_dir, cutoff, out_dir).drop("shap_top5_json")


def model_run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The recorded runs with their number of predictions and mix of decisions. Exactly repeated
    predictions count once; case and outer spaces of a decision don't matter."""
    runs, predictions = (read_table(spark, base_dir, n) for n in ("model_runs", "predictions"))
    decision = F.lower(F.trim("decision"))
    kinds = {"go_count": decision == "go", "monitor_count": decision == "monitor", "discard_count": decision == "discard",
             "undecided_count": ~F.coalesce(decision.isin("go", "monitor", "discard"), F.lit(False))}
    counts = predictions.distinct().groupBy("run_id").agg(F.count("*").alias("predictions"), *[F.count_if(c).alias(n) for n, c in kinds.items()])
    return (runs.select("run_id", "run_ts", "data_cutoff_date", "model_version").join(counts, "run_id", "left")
            .fillna(0, ["predictions", *kinds]))


def out_of_time_quality(spark: SparkSession, base_dir: str, cutoff=None, back_days: int = 120) -> dict:
    """Train as of ``cutoff - back_days`` and evaluate on the labelled snapshots dated after it
    (up to ``cutoff - 30``): classifier AUC and the share of outcomes at or below each quantile."""
    t = Tables(spark, base_dir)
    c = resolve_cutoff(t.search, cutoff)
    c0 = c - dt.timedelta(days=back_days)
    labels = models.profit_labels(t)
    held = labels.where((F.col("date") > F.lit(c0)) & (F.col("date") <= F.lit(c - dt.timedelta(days=HORIZON_DAYS))))
    out = {}
    train = _training(t, c0)
    clf = models.fit_classifier(train)
    last = c - dt.timedelta(days=HORIZON_DAYS)
    test = models.labelled_snapshots(t, held, None, last, history=labels).checkpoint(eager=True)
    test_c = test.where(F.col("profit_positive_30d").isNotNull())
    out["auc"] = models.auc(models.score_probability(clf, test_c), "profit_positive_30d")
    qm = models.fit_quantiles(train)
    test_r = qm.predict(test.where(F.col("net_profit_30d").isNotNull()))
    shares = test_r.agg(F.avg((F.col("net_profit_30d") <= F.col("q_0")).cast("double")),
                        F.avg((F.col("net_profit_30d") <= F.greatest("q_0", "q_1")).cast("double"))).first()
    out["share_le_p50"], out["share_le_p90"] = float(shares[0]), float(shares[1])
    return out
