"""Profit models trained on past snapshots and outcome labels, with Spark ML.

Training pairs are the labels dated on or before ``cutoff - horizon`` joined to the product's
snapshot on the label's date; the snapshots for all label dates come from one backfill pass.
Nothing dated after the cutoff is read. Features are the snapshot's numeric and boolean
columns; missing values are imputed with training means and every feature is standardised, so
the fitted coefficients double as per-feature contributions for the explanations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_FEATURES, FeatureParams
from ..sources import conform
from ..sources.schemas import FEATURE_COLUMNS, FEATURE_NAMES
from ..sources.tables import Tables
from . import backfill, snapshot

MODEL_VERSION = "logit-linear-2"
SNAPSHOT_INPUTS = [n for n, t in FEATURE_COLUMNS if n not in ("product_id", "date")]
# The product's own outcome history known at the row's date (labels at least 30 days older).
HISTORY_INPUTS = ["prior_profit_mean", "prior_positive_rate", "prior_label_count"]
INPUTS = SNAPSHOT_INPUTS + HISTORY_INPUTS
_IMPUTED = [f"_in_{n}" for n in INPUTS]


@dataclass(frozen=True)
class DecisionParams:
    """Go / Monitor / Discard rules over the scored snapshot."""
    go_p_profit: float = 0.6
    go_mos_cpc_ratio: float = 1.15
    go_unit_margin_min: float = 8.0
    monitor_p_profit: float = 0.4


def feature_matrix(features: DataFrame) -> DataFrame:
    """Snapshot columns as doubles (booleans as 0/1; NaN never appears)."""
    return features.select("product_id", "date",
                           *[F.col(n).cast("double").alias(f"_in_{n}") for n in SNAPSHOT_INPUTS])


def with_label_history(rows: DataFrame, labels: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Add each row's product outcome history as of its date: mean profit, share positive and
    number of labels dated at least ``horizon_days`` earlier (outcomes known by then).

    Labels and query rows are merged per product and one range-framed window reads only the
    labels before each row's date minus the horizon; a product's partition holds one row per
    label date plus its query rows.
    """
    known = labels.where(F.col("date").isNotNull()).select(
        "product_id", "date", F.col("net_profit_30d").alias("_p"),
        F.col("profit_positive_30d").cast("double").alias("_pos"), F.lit(False).alias("_q"))
    queries = rows.select("product_id", "date").distinct().select(
        "product_id", "date", F.lit(None).cast("double").alias("_p"), F.lit(None).cast("double").alias("_pos"),
        F.lit(True).alias("_q"))
    w = (Window.partitionBy("product_id").orderBy(F.unix_date(F.col("date")))
         .rangeBetween(Window.unboundedPreceding, -horizon_days))
    hist = (known.unionByName(queries)
                 .select("product_id", "date", "_q", F.avg("_p").over(w).alias("_in_prior_profit_mean"),
                         F.avg("_pos").over(w).alias("_in_prior_positive_rate"),
                         F.count("_p").over(w).cast("double").alias("_in_prior_label_count"))
                 .where(F.col("_q")).drop("_q"))
    return backfill.with_group(rows, hist)


LABELS = ["profit_positive_30d", "net_profit_30d"]


def labelled_snapshots(t: Tables, labels: DataFrame, label_col: str | None, last_label_date: dt.date,
                       params: FeatureParams = DEFAULT_FEATURES, history: DataFrame | None = None,
                       store: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Label rows (date and ``label_col`` present, dated on or before ``last_label_date``) with
    the product's snapshot on the label date; labels without a snapshot row are dropped.
    ``label_col=None`` keeps rows with any label present and both label columns. The outcome
    history features read ``history`` (default: ``labels``).

    The outcome history reads the rows twice. ``store`` keeps them before that (a checkpoint), so that Spark's
    driver doesn't hold the plan of all features twice over."""
    present = (F.col(label_col).isNotNull() if label_col
               else F.col(LABELS[0]).isNotNull() | F.col(LABELS[1]).isNotNull())
    usable = labels.where(F.col("date").isNotNull() & present & (F.col("date") <= F.lit(last_label_date)))
    bounds = usable.agg(F.min("date"), F.max("date")).first()
    if bounds[0] is None:
        raise ValueError("no usable labels on or before the training cutoff")
    label_days = usable.select("date").distinct()
    daily = backfill.product_features_daily(t, bounds[0], bounds[1], params, days=label_days)
    label_cols = [label_col] if label_col else LABELS
    rows = backfill.with_group(feature_matrix(daily), usable.select("product_id", "date", *label_cols), "inner")
    rows = store(rows) if store else rows
    history = labels if history is None else history
    return with_label_history(rows, history.where(F.col("date") <= F.lit(last_label_date)))


def training_rows(t: Tables, labels: DataFrame, params: FeatureParams = DEFAULT_FEATURES) -> DataFrame:
    """Snapshot columns and both outcomes of every label with a date, an outcome and a snapshot row on that date."""
    usable = labels.where(F.col("date").isNotNull() & (F.col(LABELS[0]).isNotNull() | F.col(LABELS[1]).isNotNull()))
    first, last = usable.agg(F.min("date"), F.max("date")).first()
    first, last = first or dt.date.min, last or dt.date.min  # without labels the set is empty
    daily = backfill.product_features_daily(t, first, last, params, days=usable.select("date").distinct())
    return backfill.with_group(daily, usable.select("product_id", "date", *LABELS), "inner").select(*FEATURE_NAMES, "net_profit_30d", "profit_positive_30d")


def _stages(estimator) -> Pipeline:
    # Columns that are NULL on every training row impute to 0 after standardising.
    return Pipeline(stages=[
        Imputer(inputCols=_IMPUTED, outputCols=[c + "_i" for c in _IMPUTED], strategy="mean"),
        VectorAssembler(inputCols=[c + "_i" for c in _IMPUTED], outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        estimator])


def _fill_all_null(train: DataFrame) -> DataFrame:
    """Imputer cannot average a column with no values; give such columns 0 on every row."""
    present = train.agg(*[F.count(c).alias(c) for c in _IMPUTED]).first().asDict()
    empty = [c for c, n in present.items() if n == 0]
    return train.fillna(0.0, subset=empty) if empty else train


def fit_classifier(train: DataFrame, label_col: str = "profit_positive_30d") -> PipelineModel:
    data = _fill_all_null(train.where(F.col(label_col).isNotNull())).withColumn("label", F.col(label_col).cast("double"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    return _stages(lr).fit(data)


def fit_regressor(train: DataFrame, label_col: str = "net_profit_30d") -> PipelineModel:
    data = _fill_all_null(train.where(F.col(label_col).isNotNull())).withColumn("label", F.col(label_col).cast("double"))
    lin = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    return _stages(lin).fit(data)


def score_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn("p_profit", vector_to_array("probability")[1])


def _predict(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` plus the model's prediction as column ``name`` (pipeline columns dropped)."""
    return model.transform(rows).select(*rows.columns, F.col("prediction").alias(name))


@dataclass
class QuantileModel:
    """Conditional quantiles as mean + z * spread: a linear model of the mean, a linear model of
    the absolute error (profit spread grows with its level), and quantiles z of the
    standardised error."""
    mean: PipelineModel
    spread: PipelineModel
    floor: float
    z: list[float]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Adds ``mean_hat``, ``spread_hat`` and one column ``q_<i>`` per quantile level."""
        out = _predict(self.spread, _predict(self.mean, rows, "mean_hat"), "spread_hat")
        s = F.greatest(F.col("spread_hat"), F.lit(self.floor))
        return out.select("*", *[(F.col("mean_hat") + F.lit(z) * s).alias(f"q_{i}") for i, z in enumerate(self.z)])


def _fit_mean_and_spread(train: DataFrame, label_col: str):
    train = train.where(F.col(label_col).isNotNull())
    mean = fit_regressor(train, label_col)
    with_mean = _predict(mean, _fill_all_null(train), "mean_hat")
    err = with_mean.withColumn("_abs_err", F.abs(F.col(label_col) - F.col("mean_hat")))
    spread = fit_regressor(err.drop("mean_hat"), "_abs_err")
    floor = 0.1 * (err.agg(F.avg("_abs_err")).first()[0] or 1.0) or 1.0
    return mean, spread, floor


def fit_quantiles(train: DataFrame, label_col: str = "net_profit_30d", probs=(0.5, 0.9),
                  accuracy: int = 10000) -> QuantileModel:
    """Fit the mean and spread models, then take the quantiles of the standardised training
    errors (error over predicted spread) of all labels; computed distributed with an approximate
    percentile."""
    train = train.where(F.col(label_col).isNotNull())
    mean, spread, floor = _fit_mean_and_spread(train, label_col)
    scored = _predict(spread, _predict(mean, _fill_all_null(train), "mean_hat"), "spread_hat")
    zcol = (F.col(label_col) - F.col("mean_hat")) / F.greatest(F.col("spread_hat"), F.lit(floor))
    z = [float(v) for v in scored.agg(F.percentile_approx(zcol, list(probs), accuracy)).first()[0]]
    return QuantileModel(mean, spread, floor, z)


def auc(scored: DataFrame, label_col: str) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="p_profit", labelCol="_y", metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn("_y", F.col(label_col).cast("double")))


def contribution_columns(model: PipelineModel) -> F.Column:
    """Top five features by absolute contribution (coefficient times standardised value) as a
    JSON list of {feature, contribution}. Coefficients are model parameters (one per feature),
    applied as literals to the standardised vector."""
    coefs = model.stages[-1].coefficients.toArray()
    z = vector_to_array("features")
    parts = F.array(*[F.struct(F.lit(name).alias("feature"), (z[i] * F.lit(float(c))).alias("contribution"))
                      for i, (name, c) in enumerate(zip(INPUTS, coefs)) if name in FEATURE_NAMES])
    ranked = F.array_sort(parts, lambda a, b: F.when(F.abs(a["contribution"]) > F.abs(b["contribution"]), -1)
                          .when(F.abs(a["contribution"]) < F.abs(b["contribution"]), 1)
                          .otherwise(F.when(a["feature"] < b["feature"], -1).otherwise(1)))
    return F.to_json(F.slice(ranked, 1, 5))


def decision_column(p: DecisionParams = DecisionParams()) -> F.Column:
    go = ((F.col("p_profit") >= p.go_p_profit)
          & F.coalesce(F.col("mos_cpc_ratio") >= p.go_mos_cpc_ratio, F.lit(False))
          & F.coalesce(F.col("unit_margin_pre_ads") >= p.go_unit_margin_min, F.lit(False)))
    return (F.when(go, F.lit("Go")).when(F.col("p_profit") >= p.monitor_p_profit, F.lit("Monitor"))
             .otherwise(F.lit("Discard")))


def profit_labels(t: Tables) -> DataFrame:
    return conform.conform(t.profit_labels, "profit_labels").valid


def current_rows(t: Tables, cutoff, params: FeatureParams = DEFAULT_FEATURES) -> DataFrame:
    return snapshot.product_features(t, cutoff, params)
