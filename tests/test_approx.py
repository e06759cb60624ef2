"""Approximate quantiles and distinct counts stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from meterflow.plans import queries as q
from meterflow.plans.tables import Tables


def _rank_ok(values, got, quantile):
    """got's rank range among sorted values lies within 1% of n (at least 1) of ceil(q * n)."""
    n = len(values)
    target = math.ceil(quantile * n)
    tol = max(1, math.floor(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - target) for r in ranks) <= tol


def test_units_quartiles(spark, sf001):
    got = q.units_quantiles_approx(spark, sf001).collect()
    bills = Tables(spark, sf001).bills.where(F.col("units").isNotNull()).select(
        "user_id", F.date_format("bill_date", "yyyy-MM").alias("ym"), "units").toPandas()
    groups = {k: sorted(g.units) for k, g in bills.groupby(["user_id", "ym"])}
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.user_id, r.ym)]
        assert r.n == len(vals)
        for col, qu in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            assert _rank_ok(vals, getattr(r, col), qu), (r, col)


def test_latency_quantiles(spark, sf001):
    got = q.response_latency_quantiles_approx(spark, sf001).collect()
    assert got and all(r.p50 <= r.p90 <= r.p99 for r in got)
    assert sum(r.n for r in got) == Tables(spark, sf001).requests.select(F.explode("attempts").alias("a")).where(
        F.col("a.latency_ms").isNotNull()).count()


def test_daily_askers(spark, sf001):
    got = {r.day: (r.requests, r.askers) for r in q.daily_active_askers_approx(spark, sf001).collect()}
    exact = (Tables(spark, sf001).requests.where(F.col("user_id").isNotNull())
             .groupBy(F.to_date("ts").alias("day")).agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("d"))
             .collect())
    assert len(got) == len(exact)
    for r in exact:
        requests, askers = got[r.day]
        assert requests == r.n
        assert abs(askers - r.d) <= (2 if r.d < 40 else 0.05 * r.d)
