"""Unit forecasts against a brute-force pandas version; unpaid-bill scores against held-out outcomes."""

import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from meterflow.operators import forecasting
from meterflow.plans import queries as q
from meterflow.plans.tables import Tables


def _brute_force_forecast(bills: pd.DataFrame, tenants: pd.DataFrame, window=3, high=1.25) -> pd.DataFrame:
    b = bills[bills.units.notna()].copy()
    b = b[b.units.astype(float) >= 0]
    b["m"] = b.bill_date.map(lambda x: x.year * 12 + x.month - 1)
    mo = b.groupby(["tenant_id", "m"], as_index=False).units.apply(lambda s: float(s.astype(float).sum()))
    mo["mean"] = mo.groupby("tenant_id").units.transform("mean")
    r = mo[mo["mean"] > 0].copy()
    r["cal"] = r.m % 12 + 1
    season = (r.units / r["mean"]).groupby(r.cal).mean().to_dict()
    out = []
    active = set(tenants[tenants.move_out_date.isna()].tenant_id)
    for tid, g in mo.groupby("tenant_id"):
        if tid not in active:
            continue
        g = g.sort_values("m", ascending=False)
        last = g.head(window)
        des = [u / (season.get(m % 12 + 1, 1.0) or 1.0) if season.get(m % 12 + 1, 1.0) > 0 else u
               for u, m in zip(last.units, last.m)]
        level = sum(des) / len(des)
        target = mo.m.max() + 1
        f = level * season.get(target % 12 + 1, 1.0)
        out.append((tid, round(f, 2), f > high * g.units.mean()))
    return pd.DataFrame(out, columns=["tenant_id", "forecast", "high"])


def test_forecast_matches_brute_force(spark, sf0001):
    t = Tables(spark, sf0001)
    got = forecasting.forecast_tenant_units(t.bills, t.tenants).toPandas()
    want = _brute_force_forecast(t.bills.toPandas(), t.tenants.toPandas())
    assert got.target_ym.nunique() == 1
    merged = got.merge(want, on="tenant_id", how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert ((merged.forecast_units - merged.forecast).abs() <= 0.011).all()
    assert (merged.likely_high == merged.high).mean() > 0.99


def test_unpaid_scores_beat_chance_on_held_out_bills(spark, sf001):
    t = Tables(spark, sf001)
    rec = q.reconciled(t)
    _, model = forecasting.predict_unpaid_bills(rec, t.payments, "2025-01-01")
    labeled = forecasting.unpaid_features(forecasting.unpaid_labels(rec, t.payments))
    held_out = labeled.where((F.col("bill_date") > F.lit("2025-01-01").cast("date")) &
                             (F.col("bill_date") <= F.lit("2025-05-31").cast("date")))
    auc = BinaryClassificationEvaluator(labelCol="unpaid", rawPredictionCol="rawPrediction").evaluate(
        model.transform(held_out))
    assert auc > 0.6
