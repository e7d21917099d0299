"""Profit models evaluated out of time: trained as of 120 days before the cutoff and scored on
the labelled snapshots after that."""

from product_signals.jobs import models


def test_out_of_time_quality(spark, sf001):
    q = models.out_of_time_quality(spark, sf001)
    assert q["auc"] >= 0.65
    assert 0.40 <= q["share_le_p50"] <= 0.60
    assert 0.85 <= q["share_le_p90"] <= 0.95


def test_predictions_are_complete(spark, sf0001, tmp_path):
    preds = models.go_monitor_discard_decision(spark, sf0001, out_dir=str(tmp_path))
    rows = preds.collect()
    assert rows and len({r["run_id"] for r in rows}) == 1
    for r in rows:
        assert 0.0 <= r["p_profit"] <= 1.0
        assert r["net_profit_p50"] <= r["net_profit_p90"]
        assert r["decision"] in ("Go", "Monitor", "Discard")
    expl = models.prediction_explanations(spark, sf0001, out_dir=str(tmp_path)).first()["shap_top5_json"]
    assert expl.startswith("[") and expl.count("feature") == 5
