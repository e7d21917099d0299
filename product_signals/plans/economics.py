"""Unit economics and pay-per-click headroom.

Current state comes from the newest row per product on or before the cutoff (costs, fees, click
cost estimates); the selling price is the 7-day mean of all marketplace prices. Formulas are
Column expressions, so they apply to whole tables inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_FEATURES, DEFAULT_GATES, FeatureParams, GateParams
from ..functions import economics as econ_fn
from ..functions.columns import as_date_col, in_window
from ..operators import asof

KEY = ["product_id"]

# Precedence for the newest row of each state table (greatest wins, NULL lowest); the remaining
# columns, in table order, break any tie left.
STATE_ORDER = ["date", "loaded_at"]
PPC_ORDER = ["date", "keyword", "loaded_at"]


def average_selling_price(pricing: DataFrame, cutoff, params: FeatureParams = DEFAULT_FEATURES) -> DataFrame:
    """Unweighted mean price over the trailing 7 days, every marketplace, in stock or not."""
    rows = pricing.where(in_window("date", cutoff, params.price_window))
    return rows.groupBy(*KEY).agg(F.avg("price").alias("asp_7d"))


def latest_costs(costs: DataFrame, cutoff) -> DataFrame:
    return asof.latest_row(costs, KEY, STATE_ORDER, cutoff)


def latest_fees(fees: DataFrame, cutoff) -> DataFrame:
    return asof.latest_row(fees, KEY, STATE_ORDER, cutoff)


def latest_ppc(ppc: DataFrame, cutoff) -> DataFrame:
    """Newest click-cost estimate; on the newest date the greatest keyword (code-point order) wins."""
    return asof.latest_row(ppc, KEY, PPC_ORDER, cutoff)


def economics_inputs(costs: DataFrame, fees: DataFrame, pricing: DataFrame, ppc: DataFrame, cutoff,
                     params: FeatureParams = DEFAULT_FEATURES, ppc_now: DataFrame | None = None) -> DataFrame:
    """Per product with a cost row as of the cutoff: its cost, fee, price and click-cost inputs.

    ``ppc_now`` (product_id, cpc_p70), when the caller already has the newest estimates, saves
    a second pass over the click-cost table."""
    c = latest_costs(costs, cutoff).select(*KEY, "cogs", "freight", "landed", "returns_cost", "promo_drag")
    f = latest_fees(fees, cutoff).select(*KEY, "fba_fee", "referral_fee_pct")
    p = average_selling_price(pricing, cutoff, params)
    k = ppc_now if ppc_now is not None else latest_ppc(ppc, cutoff).select(*KEY, "cpc_p70")
    return c.join(f, KEY, "left").join(p, KEY, "left").join(k, KEY, "left")


def economics_columns(params: FeatureParams = DEFAULT_FEATURES, asp: Column | None = None,
                      unit_cost: Column | None = None, cvr: Column | None = None,
                      p70: Column | None = None) -> dict[str, Column]:
    asp = F.col("asp_7d") if asp is None else asp
    unit_cost = F.coalesce(F.col("landed"), F.col("cogs")) if unit_cost is None else unit_cost
    cvr = F.lit(params.cvr) if cvr is None else cvr
    p70 = F.col("cpc_p70") if p70 is None else p70
    margin = econ_fn.unit_margin(asp, unit_cost, F.col("fba_fee"), F.col("referral_fee_pct"),
                                 F.col("returns_cost"), F.col("promo_drag"))
    breakeven = econ_fn.breakeven_cpc(margin, cvr)
    mos = econ_fn.mos_cpc_ratio(breakeven, p70, params.safety_k)
    return {"unit_margin": margin, "breakeven_cpc": breakeven, "mos_cpc_ratio": mos,
            "p70_within_mos": econ_fn.within_mos(mos, params.mos_flag_threshold)}


def unit_economics(costs: DataFrame, fees: DataFrame, pricing: DataFrame, ppc: DataFrame, cutoff,
                   params: FeatureParams = DEFAULT_FEATURES, ppc_now: DataFrame | None = None) -> DataFrame:
    inputs = economics_inputs(costs, fees, pricing, ppc, cutoff, params, ppc_now)
    cols = economics_columns(params)
    return inputs.select(*KEY, "asp_7d", cols["unit_margin"].alias("unit_margin_pre_ads"),
                         cols["breakeven_cpc"].alias("breakeven_cpc"), "cpc_p70",
                         cols["mos_cpc_ratio"].alias("mos_cpc_ratio"),
                         cols["p70_within_mos"].alias("p70_within_mos"))


def cpc_asof_deltas(ppc: DataFrame, cutoff, params: FeatureParams = DEFAULT_FEATURES) -> DataFrame:
    """cpc_p70 as of the cutoff and each look-back, in one aggregation over all estimates.

    Every product with an estimate appears (rows after the cutoff included in that choice).
    """
    c = as_date_col(cutoff)
    lb7, lb14 = params.cpc_lookbacks
    looks = {"cpc_p70_now": c, "cpc_p70_7d_ago": F.date_sub(c, lb7), "cpc_p70_14d_ago": F.date_sub(c, lb14)}
    vals = asof.values_as_of(ppc, KEY, PPC_ORDER, "cpc_p70", looks)
    return vals.select(*KEY, "cpc_p70_now", "cpc_p70_7d_ago", "cpc_p70_14d_ago",
                       (F.col("cpc_p70_now") - F.col("cpc_p70_7d_ago")).alias("cpc_delta_7d"),
                       (F.col("cpc_p70_now") - F.col("cpc_p70_14d_ago")).alias("cpc_delta_14d"))


def cpc_p70_daily(ppc: DataFrame, start, end) -> DataFrame:
    """Daily as-of cpc_p70 per product, carrying the newest estimate forward between refreshes."""
    carried = asof.latest_row_each_day(ppc.select(*KEY, "date", "keyword", "cpc_p50", "cpc_p70", "cpc_p90",
                                                  "click_share", "loaded_at"),
                                       KEY, PPC_ORDER, start, end)
    return carried.select(*KEY, "date", "cpc_p70", "source_date")


def threshold_gates(snapshot: DataFrame, gates: GateParams = DEFAULT_GATES) -> DataFrame:
    """Screen snapshot rows against the margin-of-safety and unit-margin thresholds."""
    mos_ok = F.coalesce(F.col("mos_cpc_ratio") >= gates.mos_cpc_ratio, F.lit(False))
    margin_ok = F.coalesce(F.col("unit_margin_pre_ads") >= gates.unit_margin_min, F.lit(False))
    return snapshot.select(*KEY, "unit_margin_pre_ads", "mos_cpc_ratio", mos_ok.alias("mos_gate_ok"),
                           margin_ok.alias("margin_gate_ok"), (mos_ok & margin_ok).alias("passes_gates"))


# Scenarios and products meet in groups, so that each task pairs a part of one with a part of the other.
SCENARIO_GROUPS, PRODUCT_GROUPS = 16, 64


def scenario_stress(inputs: DataFrame, scenarios: DataFrame, params: FeatureParams = DEFAULT_FEATURES) -> DataFrame:
    """Reprice every product's economics under every stress scenario.

    ``scenarios`` is a validated scenario table (multipliers filled) of any size. Every scenario
    lies in one of 16 groups and every product in one of 64; a product row is repeated once per
    scenario group and a scenario row once per product group, and the two are joined on both
    groups. Adaptive execution broadcasts the scenarios when they are few.
    """
    names = ["scenario_name", "cpc_multiplier", "cvr_multiplier", "asp_multiplier", "freight_multiplier",
             "fx_multiplier"]
    cases = (scenarios.select(*names, F.pmod(F.xxhash64(*names), F.lit(SCENARIO_GROUPS)).cast("int").alias("_case_group"))
             .withColumn("_product_group", F.explode(F.sequence(F.lit(0), F.lit(PRODUCT_GROUPS - 1)))))
    products = (inputs.withColumn("_product_group", F.pmod(F.xxhash64(*KEY), F.lit(PRODUCT_GROUPS)).cast("int"))
                .withColumn("_case_group", F.explode(F.sequence(F.lit(0), F.lit(SCENARIO_GROUPS - 1)))))
    paired = products.join(cases, ["_product_group", "_case_group"])
    asp = F.col("asp_7d") * F.col("asp_multiplier")
    unit_cost = (F.col("fx_multiplier") * F.coalesce(F.col("landed"), F.col("cogs"))
                 + (F.col("freight_multiplier") - 1.0) * F.coalesce(F.col("freight"), F.lit(0.0)))
    cols = economics_columns(params, asp=asp, unit_cost=unit_cost,
                             cvr=F.lit(params.cvr) * F.col("cvr_multiplier"),
                             p70=F.col("cpc_p70") * F.col("cpc_multiplier"))
    return paired.select(*KEY, "scenario_name", cols["unit_margin"].alias("unit_margin"),
                         cols["breakeven_cpc"].alias("breakeven_cpc"), cols["mos_cpc_ratio"].alias("mos_cpc_ratio"),
                         cols["p70_within_mos"].alias("p70_within_mos"))


def scenario_gates(stressed: DataFrame, gates: GateParams = DEFAULT_GATES) -> DataFrame:
    """Screen every product under every stress scenario against the margin-of-safety and
    unit-margin thresholds, with the share of scenarios each product passes."""
    mos_ok = F.coalesce(F.col("mos_cpc_ratio") >= gates.mos_cpc_ratio, F.lit(False))
    margin_ok = F.coalesce(F.col("unit_margin") >= gates.unit_margin_min, F.lit(False))
    passes = mos_ok & margin_ok
    w = Window.partitionBy(*KEY)
    return stressed.select(
        *KEY, "scenario_name", "unit_margin", "mos_cpc_ratio", mos_ok.alias("mos_gate_ok"),
        margin_ok.alias("margin_gate_ok"), passes.alias("passes_gates"),
        F.avg(passes.cast("double")).over(w).alias("share_of_scenarios_passed"))


_LATEST_TEMPLATE = """
WITH c AS (SELECT max(date) AS c FROM search_trend_history),
o AS (SELECT t.*, row_number() OVER (PARTITION BY product_id ORDER BY {order}) AS rn
      FROM {table} t, c WHERE t.date <= c.c)
SELECT {cols} FROM o WHERE rn = 1
"""


def _latest_sql(table: str, order: list[str], cols: list[str]) -> str:
    return _LATEST_TEMPLATE.format(table=table, order=", ".join(f"{c} DESC NULLS LAST" for c in order),
                                   cols=", ".join(cols))


LATEST_COSTS_SQL = _latest_sql(
    "costs", ["date", "loaded_at", "cogs", "freight", "duties", "returns_cost", "promo_drag", "landed"],
    ["product_id", "date", "cogs", "freight", "duties", "returns_cost", "promo_drag", "landed", "loaded_at"])
LATEST_FEES_SQL = _latest_sql(
    "fulfilment_fees", ["date", "loaded_at", "fba_fee", "referral_fee_pct"],
    ["product_id", "date", "fba_fee", "referral_fee_pct", "loaded_at"])
LATEST_PPC_SQL = _latest_sql(
    "ppc_estimates", ["date", "keyword", "loaded_at", "cpc_p50", "cpc_p70", "cpc_p90", "click_share"],
    ["product_id", "date", "keyword", "cpc_p50", "cpc_p70", "cpc_p90", "click_share", "loaded_at"])

AVERAGE_SELLING_PRICE_SQL = """
WITH c AS (SELECT max(date) AS c FROM search_trend_history)
SELECT product_id, avg(price) AS asp_7d FROM marketplace_pricing, c
WHERE date BETWEEN c - 6 AND c GROUP BY product_id
"""

UNIT_ECONOMICS_SQL = f"""
WITH lc AS ({LATEST_COSTS_SQL}), lf AS ({LATEST_FEES_SQL}), lp AS ({LATEST_PPC_SQL}),
asp AS ({AVERAGE_SELLING_PRICE_SQL}),
m AS (SELECT lc.product_id, asp.asp_7d, lp.cpc_p70,
        asp.asp_7d - (coalesce(lc.landed, lc.cogs) + lf.fba_fee + lf.referral_fee_pct * asp.asp_7d
                      + lc.returns_cost + lc.promo_drag) AS margin
      FROM lc LEFT JOIN lf USING (product_id) LEFT JOIN asp USING (product_id) LEFT JOIN lp USING (product_id)),
r AS (SELECT *, margin * 0.05::DOUBLE AS be,
        CASE WHEN cpc_p70 > 0 THEN 0.8::DOUBLE * (margin * 0.05::DOUBLE) / cpc_p70 END AS mos FROM m)
SELECT product_id, asp_7d, margin AS unit_margin_pre_ads, be AS breakeven_cpc, cpc_p70, mos AS mos_cpc_ratio,
  coalesce(mos >= 1.0, false) AS p70_within_mos FROM r
"""

CPC_ASOF_DELTAS_SQL = """
WITH c AS (SELECT max(date) AS c FROM search_trend_history),
p AS (SELECT DISTINCT product_id FROM ppc_estimates),
look AS (SELECT p.product_id, k.k, (SELECT c FROM c) - k.k AS d FROM p, (VALUES (0), (7), (14)) k(k)),
o AS (SELECT look.product_id, look.k, e.cpc_p70,
        row_number() OVER (PARTITION BY look.product_id, look.k ORDER BY e.date DESC, e.keyword DESC, e.loaded_at DESC,
          e.cpc_p50 DESC NULLS LAST, e.cpc_p70 DESC NULLS LAST, e.cpc_p90 DESC NULLS LAST,
          e.click_share DESC NULLS LAST) AS rn
      FROM look JOIN ppc_estimates e ON e.product_id = look.product_id AND e.date <= look.d),
v AS (SELECT p.product_id,
        max(CASE WHEN k = 0 THEN cpc_p70 END) AS n0, max(CASE WHEN k = 7 THEN cpc_p70 END) AS n7,
        max(CASE WHEN k = 14 THEN cpc_p70 END) AS n14
      FROM p LEFT JOIN (SELECT * FROM o WHERE rn = 1) o ON o.product_id = p.product_id GROUP BY p.product_id)
SELECT product_id, n0 AS cpc_p70_now, n7 AS cpc_p70_7d_ago, n14 AS cpc_p70_14d_ago,
  n0 - n7 AS cpc_delta_7d, n0 - n14 AS cpc_delta_14d FROM v
"""

DISTINCT_PRODUCTS_SQL = """
SELECT DISTINCT product_id FROM ppc_estimates
"""

SCENARIO_STRESS_SQL = f"""
WITH c AS (SELECT max(date) AS c FROM search_trend_history),
lc AS ({LATEST_COSTS_SQL}), lf AS ({LATEST_FEES_SQL}), lp AS ({LATEST_PPC_SQL}), asp AS ({AVERAGE_SELLING_PRICE_SQL}),
i AS (SELECT lc.product_id, lc.cogs, lc.freight, lc.landed, lc.returns_cost, lc.promo_drag, lf.fba_fee,
        lf.referral_fee_pct, asp.asp_7d, lp.cpc_p70
      FROM lc LEFT JOIN lf USING (product_id) LEFT JOIN asp USING (product_id) LEFT JOIN lp USING (product_id)),
s AS (SELECT scenario_name, coalesce(cpc_multiplier, 1.0)::DOUBLE AS cm, coalesce(cvr_multiplier, 1.0)::DOUBLE AS vm,
        coalesce(asp_multiplier, 1.0)::DOUBLE AS am, coalesce(freight_multiplier, 1.0)::DOUBLE AS fm,
        coalesce(fx_multiplier, 1.0)::DOUBLE AS xm FROM stress_test_configs WHERE scenario_name IS NOT NULL),
m AS (SELECT i.product_id, s.scenario_name,
        (i.asp_7d * s.am) - ((s.xm * coalesce(i.landed, i.cogs) + (s.fm - 1) * coalesce(i.freight, 0.0))
          + i.fba_fee + i.referral_fee_pct * (i.asp_7d * s.am) + i.returns_cost + i.promo_drag) AS um,
        0.05::DOUBLE * s.vm AS cvr, i.cpc_p70 * s.cm AS p70
      FROM i, s),
r AS (SELECT *, CASE WHEN cvr > 0 THEN um * cvr END AS be FROM m)
SELECT product_id, scenario_name, um AS unit_margin, be AS breakeven_cpc,
  CASE WHEN p70 > 0 THEN 0.8::DOUBLE * be / p70 END AS mos_cpc_ratio,
  coalesce(CASE WHEN p70 > 0 THEN 0.8::DOUBLE * be / p70 END >= 1.0, false) AS p70_within_mos FROM r
"""

SCENARIO_GATES_SQL = f"""
WITH s AS ({SCENARIO_STRESS_SQL}),
g AS (SELECT product_id, scenario_name, unit_margin, mos_cpc_ratio,
        coalesce(mos_cpc_ratio >= 1.15, false) AS mos_gate_ok, coalesce(unit_margin >= 8.0, false) AS margin_gate_ok
      FROM s)
SELECT *, mos_gate_ok AND margin_gate_ok AS passes_gates,
  avg(CAST(mos_gate_ok AND margin_gate_ok AS DOUBLE)) OVER (PARTITION BY product_id) AS share_of_scenarios_passed
FROM g
"""

CPC_P70_ASOF_DAILY_SQL = """
WITH b AS (SELECT min(date) AS s, max(date) AS e FROM ppc_estimates),
days AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
first_seen AS (SELECT product_id, min(date) AS f FROM ppc_estimates GROUP BY product_id),
grid AS (SELECT first_seen.product_id, days.day FROM first_seen JOIN days ON days.day >= first_seen.f),
per_day AS (SELECT product_id, date, cpc_p70 FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, date ORDER BY keyword DESC, loaded_at DESC,
    cpc_p50 DESC NULLS LAST, cpc_p70 DESC NULLS LAST, cpc_p90 DESC NULLS LAST, click_share DESC NULLS LAST) AS rn
  FROM ppc_estimates) WHERE rn = 1)
SELECT grid.product_id, grid.day AS date, per_day.cpc_p70, per_day.date AS source_date
FROM grid ASOF JOIN per_day ON grid.product_id = per_day.product_id AND per_day.date <= grid.day
"""
