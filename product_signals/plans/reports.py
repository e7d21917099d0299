"""Reports on demand, categories, feeds and recorded predictions, with reference SQL beside each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import in_window, ratio
from ..operators.ranks import area_under_curve, exact_median
from ..sources.schemas import FEATURE_NAMES
from .snapshot import PRODUCT_FEATURES_SQL, THRESHOLD_GATES_SQL, features_sql_at

FEATURES = [n for n in FEATURE_NAMES if n not in ("product_id", "date")]


def folded(text: Column) -> Column:
    """Text in lower case without outer spaces, a no-break space being a space; NULL when nothing is left."""
    return F.nullif(F.lower(F.trim(F.replace(text, F.lit("\u00a0"), F.lit(" ")))), F.lit(""))


def keyword_intent_demand(search: DataFrame, ppc: DataFrame, keywords: DataFrame, cutoff, days: int = 30) -> DataFrame:
    """Search demand and click cost of each search intent over the ``days`` days ending at ``cutoff``.

    A keyword listed with several intents counts once under each, one without any under intent NULL. Volumes are
    added up per product and keyword before they meet the keyword list.
    """
    def term(c: str) -> Column:
        return F.coalesce(folded(F.col(c)), F.lit(""))
    intents = keywords.select(term("keyword").alias("term"), folded(F.col("intent")).alias("intent")).where("intent IS NOT NULL").distinct()
    demand = (search.where(in_window("date", cutoff, days)).groupBy("product_id", term("keyword").alias("term"))
              .agg(F.sum(F.coalesce("search_volume", F.lit(0))).alias("volume")).join(intents, "term", "left")
              .groupBy("intent").agg(F.sum("volume").alias("search_volume_30d"), F.count_distinct("product_id").alias("product_count"),
                                     F.count_distinct("term").alias("keyword_count")))
    costs = (ppc.where(in_window("date", cutoff, days)).groupBy(term("keyword").alias("term"))
             .agg(F.sum("cpc_p70").alias("total"), F.count("cpc_p70").alias("n")).join(intents, "term", "left")
             .groupBy(F.col("intent").alias("cost_intent")).agg(ratio(F.sum("total"), F.sum("n")).alias("cpc_p70_avg")))
    return demand.join(costs, F.col("intent").eqNullSafe(F.col("cost_intent")), "left").drop("cost_intent")


_FOLDED = "nullif(lower(trim(replace({}, chr(160), ' '))), '')"
KEYWORD_INTENT_SQL = f"""
WITH c AS (SELECT max(date) AS c FROM search_trend_history),
k AS (SELECT DISTINCT coalesce({_FOLDED.format('keyword')}, '') AS term, {_FOLDED.format('intent')} AS intent FROM keywords WHERE {_FOLDED.format('intent')} IS NOT NULL),
s AS (SELECT h.*, coalesce({_FOLDED.format('keyword')}, '') AS term FROM search_trend_history h, c WHERE date BETWEEN c - 29 AND c),
p AS (SELECT h.*, coalesce({_FOLDED.format('keyword')}, '') AS term FROM ppc_estimates h, c WHERE date BETWEEN c - 29 AND c),
pi AS (SELECT intent, avg(cpc_p70) AS cpc_p70_avg FROM p LEFT JOIN k USING (term) GROUP BY intent),
si AS (SELECT intent, CAST(sum(coalesce(search_volume, 0)) AS BIGINT) AS search_volume_30d, count(DISTINCT product_id) AS product_count,
  count(DISTINCT term) AS keyword_count FROM s LEFT JOIN k USING (term) GROUP BY intent)
SELECT si.*, cpc_p70_avg FROM si LEFT JOIN pi ON si.intent IS NOT DISTINCT FROM pi.intent
"""


def category_opportunities(gated: DataFrame, products: DataFrame) -> DataFrame:
    """Demand, momentum, median margin and products that pass the gates, per category. ``gated`` is a snapshot with
    ``passes_gates``. A product listed more than once counts under its first category by name."""
    categories = products.groupBy("product_id").agg(F.min(F.nullif(F.lower(F.trim("category")), F.lit(""))).alias("category"))
    rows = gated.join(categories, "product_id", "left")
    total = {c: F.sum(F.coalesce(c, F.lit(0))) for c in ("trend_sum_30d", "trend_sum_7d")}
    out = rows.groupBy("category").agg(F.count("*").alias("product_count"), total["trend_sum_30d"].alias("trend_sum_30d"),
                                       ratio(total["trend_sum_7d"] / 7, total["trend_sum_30d"] / 30).alias("trend_pct_7_vs_30_norm"),
                                       F.count_if("passes_gates").alias("passing_count"))
    margins = exact_median(rows, ["category"], "unit_margin_pre_ads", "unit_margin_median").withColumnRenamed("category", "of")
    return (out.join(margins, F.col("category").eqNullSafe(F.col("of")), "left")
            .select("category", "product_count", "trend_sum_30d", "trend_pct_7_vs_30_norm", "unit_margin_median", "passing_count"))


CATEGORY_OPPORTUNITY_SQL = f"""
WITH f AS ({PRODUCT_FEATURES_SQL}), g AS ({THRESHOLD_GATES_SQL}),
c AS (SELECT product_id, min(nullif(lower(trim(category)), '')) AS category FROM products GROUP BY product_id)
SELECT category, count(*) AS product_count, CAST(sum(trend_sum_30d) AS BIGINT) AS trend_sum_30d,
  (sum(coalesce(trend_sum_7d, 0)) / 7) / nullif(sum(coalesce(trend_sum_30d, 0)) / 30, 0) AS trend_pct_7_vs_30_norm,
  median(f.unit_margin_pre_ads) AS unit_margin_median, count(*) FILTER (WHERE passes_gates) AS passing_count
FROM f JOIN g USING (product_id) LEFT JOIN c USING (product_id) GROUP BY category
"""


def feature_drift(history: DataFrame, before, after) -> DataFrame:
    """Mean and NULL share of every feature on two published dates, and how they changed.

    The history is read once into one wide row for each of the two dates, which then becomes a row per feature."""
    aggs = [a for n in FEATURES for a in (F.avg(F.col(n).cast("double")).alias(f"m_{n}"), F.avg(F.col(n).isNull().cast("double")).alias(f"s_{n}"))]
    wide = history.where(F.col("date").isin(before, after)).groupBy("date").agg(*aggs)
    long = wide.select("date", F.inline(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"m_{n}").alias("mean"), F.col(f"s_{n}").alias("null_share")) for n in FEATURES])))
    every = history.sparkSession.createDataFrame([(n,) for n in FEATURES], "feature string")

    def on(day, value: str) -> Column:
        return F.max(F.when(F.col("date") == F.lit(day), F.col(value)))
    values = (every.join(long, "feature", "left").groupBy("feature")
              .agg(*[on(day, v).alias(f"{v}_{when}") for v in ("mean", "null_share") for when, day in (("before", before), ("after", after))]))

    def change(v: str) -> Column:
        difference = F.col(f"{v}_after") - F.col(f"{v}_before")
        return F.when(F.abs(difference) < 1e-9, 0.0).otherwise(difference).alias(f"{v}_change")
    return values.select("feature", "mean_before", "mean_after", change("mean"), "null_share_before", "null_share_after", change("null_share"))


def _drift_sql() -> str:
    def side(day: str) -> str:
        return "\nUNION ALL\n".join(f"SELECT '{n}' AS feature, avg(CAST({n} AS DOUBLE)) AS m, avg(CASE WHEN {n} IS NULL THEN 1.0 ELSE 0.0 END) AS s FROM {day}" for n in FEATURES)

    def change(c: str) -> str:
        return f"CASE WHEN abs(b.{c} - a.{c}) < 1e-9 THEN 0.0 ELSE b.{c} - a.{c} END"
    day = "SELECT max(date) - {} FROM search_trend_history"
    return f"""
WITH x AS MATERIALIZED ({features_sql_at(f"({day.format(7)})")}), y AS MATERIALIZED ({features_sql_at(f"({day.format(0)})")}),
a AS ({side('x')}), b AS ({side('y')})
SELECT feature, a.m AS mean_before, b.m AS mean_after, {change('m')} AS mean_change, a.s AS null_share_before, b.s AS null_share_after,
  {change('s')} AS null_share_change FROM a JOIN b USING (feature)
"""


FEATURE_DRIFT_SQL = _drift_sql()


def prediction_backtest(runs: DataFrame, predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """How each recorded run's predictions compare with the outcomes of the same product and date."""
    pairs = predictions.distinct().join(labels.distinct(), ["product_id", "date"])
    hit, p, profit = F.col("profit_positive_30d"), F.col("p_profit"), F.col("net_profit_30d")

    def share_below(c: str) -> Column:
        return F.avg((profit <= F.col(c)).cast("double"))
    measures = pairs.groupBy("run_id").agg(
        F.count(F.when(p.isNotNull() & hit.isNotNull(), 1)).alias("outcomes"), F.avg(F.pow(p - hit.cast("double"), 2)).alias("brier_score"),
        share_below("net_profit_p50").alias("share_below_p50"), share_below("net_profit_p90").alias("share_below_p90"),
        F.avg(F.when(folded(F.col("decision")) == "go", profit)).alias("go_profit_avg"))
    curve = area_under_curve(pairs, ["run_id"], "p_profit", "profit_positive_30d")
    return (runs.select("run_id", "data_cutoff_date", "model_version").join(measures, "run_id", "left").join(curve, "run_id", "left").fillna(0, ["outcomes"])
            .select("run_id", "data_cutoff_date", "model_version", "outcomes", "brier_score", "auc", "share_below_p50", "share_below_p90", "go_profit_avg"))


PREDICTION_BACKTEST_SQL = """
WITH pairs AS (SELECT * FROM (SELECT DISTINCT * FROM predictions) JOIN (SELECT DISTINCT * FROM profit_labels) USING (product_id, date)),
m AS (SELECT run_id, count(*) FILTER (WHERE p_profit IS NOT NULL AND profit_positive_30d IS NOT NULL) AS outcomes,
  avg((p_profit - CAST(profit_positive_30d AS INT)) ** 2) AS brier_score,
  avg(CAST(net_profit_30d <= net_profit_p50 AS INT)) AS share_below_p50, avg(CAST(net_profit_30d <= net_profit_p90 AS INT)) AS share_below_p90,
  avg(net_profit_30d) FILTER (WHERE lower(trim(decision)) = 'go') AS go_profit_avg FROM pairs GROUP BY run_id),
a AS (SELECT x.run_id, avg(CASE WHEN x.p_profit > y.p_profit THEN 1.0 WHEN x.p_profit = y.p_profit THEN 0.5 ELSE 0.0 END) AS auc
  FROM pairs x JOIN pairs y ON x.run_id = y.run_id AND x.profit_positive_30d AND NOT y.profit_positive_30d
  WHERE x.p_profit IS NOT NULL AND y.p_profit IS NOT NULL GROUP BY x.run_id)
SELECT run_id, data_cutoff_date, model_version, coalesce(outcomes, 0) AS outcomes, brier_score, auc, share_below_p50, share_below_p90, go_profit_avg
FROM model_runs LEFT JOIN m USING (run_id) LEFT JOIN a USING (run_id)
"""
