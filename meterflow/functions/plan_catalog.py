"""The three subscription plans and their limits, as constant expressions.

The catalog is a fixed three-row table, so lookups compile to CASE
expressions: no join and no broadcast is needed to attach limits to rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FREE = "plan_free_tier"
STARTER = "plan_starter_landlord"
PRO = "plan_pro_commercial"

# Plan limits: id, display name, rank, monthly assistant credits, active
# tenants, properties, priority engine, output token limit.
PLANS = [
    (FREE, "Free", 0, 5, 2, 1, False, 1600),
    (STARTER, "Starter", 1, 50, 10, 2, False, 1600),
    (PRO, "Pro Commercial", 2, 500, 999999, 999999, True, 2400),
]

_FIELDS = ("name", "rank", "credit_limit", "tenant_limit", "property_limit", "priority", "max_tokens")
_BY_ID = {p[0]: dict(zip(_FIELDS, p[1:])) for p in PLANS}


def plan_attr(plan_id: Column, field: str, unknown_as_free: bool = True) -> Column:
    """Look up one plan attribute; unknown ids get Free's value (or NULL)."""
    expr = None
    for pid, attrs in _BY_ID.items():
        cond = plan_id == F.lit(pid)
        expr = F.when(cond, F.lit(attrs[field])) if expr is None else expr.when(cond, F.lit(attrs[field]))
    default = F.lit(_BY_ID[FREE][field]) if unknown_as_free else F.lit(None)
    return expr.otherwise(default)


def plan_rank(plan_id: Column) -> Column:
    """Rank of a known plan (Free 0, Starter 1, Pro 2); NULL for any other id."""
    return plan_attr(plan_id, "rank", unknown_as_free=False).cast("int")


def is_known_plan(plan_id: Column) -> Column:
    return plan_id.isin([p[0] for p in PLANS])
