"""The replayed tenants log against a model that applies one write at a time. All rows are made up for the tests."""

import random

from pyspark.sql import functions as F

from meterflow.operators import tenant_log
from meterflow.plans import jobs
from meterflow.plans.tables import Tables
from meterflow.session import new_run_dir
from tests.builders import d, make, ts

LIMITS = {1: (2, 1), 2: (10, 2), 3: (2, 1), 4: (999_999, 999_999), 5: (2, 1)}
PLANS = {(2, 1): "plan_free_tier", (10, 2): "plan_starter_landlord", (999_999, 999_999): "plan_pro_commercial"}


def plans_table(spark):
    """Owner 5 is missing, so the Free limits hold for it."""
    rows = [(o, PLANS[LIMITS[o]], *LIMITS[o]) for o in (1, 2, 3, 4)]
    return spark.createDataFrame(rows, "user_id long, effective_plan_id string, tenant_limit int, property_limit int").withColumns(
        {"credit_limit": F.lit(5), "has_settings": F.lit(True), "queries_used": F.lit(0)})


def random_log(rng, n, stored):
    rows = []
    for change_id in range(n):
        op = rng.choice(["insert", "insert", "update", "update", "delete"])
        role = rng.choice(["authenticated"] * 6 + ["service_role", "anon"])
        actor = rng.choice([1, 2, 3, 4, 5, None]) if rng.random() < 0.1 else rng.choice([1, 2, 3, 4, 5])
        owner = actor if rng.random() < 0.9 and role != "service_role" else rng.choice([1, 2, 3, 4, 5])
        image = {"tenant_id": None if rng.random() < 0.03 else rng.randrange(stored + 12), "user_id": owner, "name": f"n{change_id}", "room": None,
                 "property_name": rng.choice([None, "", "A", "B", "C"]), "move_out_date": rng.choice([None, None, d("2025-01-05")])}
        before = actor if rng.random() < 0.95 else 2
        rows.append({"change_id": change_id, "ts": ts("2025-02-01 10:00:00"), "table_name": "tenants", "op": op, "actor_id": actor, "actor_role": role,
                     "old_user_id": before if op != "insert" else None, "new_user_id": owner if op != "delete" else None,
                     "old_tenant": image if op != "insert" else None, "new_tenant": image if op != "delete" else None})
    return rows


def replayed(log, stored):
    """One write at a time, with all counts taken afresh from the whole table."""
    table, refused = {r["tenant_id"]: dict(r) for r in stored}, {}
    for c in log:
        image = c["old_tenant"] if c["op"] == "delete" else c["new_tenant"]
        actor, key, op = c["actor_id"], image["tenant_id"], c["op"]
        client = c["actor_role"] == "authenticated"
        own = [r for r in table.values() if r["user_id"] == actor]
        names = {r["property_name"] for r in own} - {None}
        tenant_limit, property_limit = LIMITS.get(actor, (2, 1))
        owns = {"insert": c["new_user_id"] == actor, "delete": c["old_user_id"] == actor, "update": c["new_user_id"] == c["old_user_id"] == actor}[op]
        name = image["property_name"]
        if c["actor_role"] != "service_role" and (actor is None or not client):
            reason = "anonymous"
        elif client and not owns:
            reason = "not_owner"
        elif key is None:
            reason = "no_tenant_id"
        elif op == "insert" and key in table:
            reason = "tenant_exists"
        elif op != "insert" and key not in table:
            reason = "tenant_missing"
        elif (client and op != "delete" and name is not None and name not in names and len(names) >= property_limit
              and (op == "insert" or table[key]["property_name"] != name)):
            reason = "property_quota_exceeded"
        elif client and op == "insert" and sum(r["move_out_date"] is None for r in own) >= tenant_limit:
            reason = "tenant_quota_exceeded"
        else:
            reason = None
            if op == "delete":
                del table[key]
            else:
                table[key] = {**table.get(key, {"move_in_date": None}), **image}
        refused[c["change_id"]] = reason
    return refused, table


def test_random_logs_equal_one_write_at_a_time(spark):
    seen = set()
    for seed in range(4):
        rng = random.Random(seed)
        stored = [{"tenant_id": i, "user_id": rng.choice([1, 2, 3, 4, 5]), "name": "old", "property_name": rng.choice([None, "A", "B"]),
                   "move_in_date": d("2024-01-01"), "move_out_date": rng.choice([None, d("2024-05-01")]), "created_at": ts("2024-01-01 00:00:00")}
                  for i in range((3, 8, 15, 0)[seed])]
        log = random_log(rng, 160, len(stored))
        refused, table = replayed(log, stored)
        tenants = make(spark, "tenants", stored)
        judged = tenant_log.judge_tenant_writes(make(spark, "row_changes", rng.sample(log, len(log))), tenants, plans_table(spark)).cache()
        assert {r.change_id: r.refused_by for r in judged.collect()} == refused
        got = {r.tenant_id: r for r in tenant_log.tenants_after(tenants, judged).collect()}
        assert got.keys() == table.keys()
        for key, row in table.items():
            assert all(got[key][c] == row[c] for c in ("user_id", "name", "property_name", "move_in_date", "move_out_date"))
        seen |= set(refused.values())
    assert {"tenant_exists", "tenant_missing", "property_quota_exceeded", "tenant_quota_exceeded", None} <= seen


def test_large_owners_below_their_limits_need_no_sequence(spark, sf001):
    t = Tables(spark, sf001)
    from meterflow.plans.queries import LARGE_OWNER, plans_at
    limited = tenant_log.reachable_limits(tenant_log.tenant_writes(t.changes), t.tenants, plans_at(t))
    assert limited.where(F.col("owner") == LARGE_OWNER).isEmpty() and not limited.isEmpty()


def test_job_writes_the_table_and_the_refusals(spark, sf001):
    res = jobs.tenant_change_job(spark, sf001, new_run_dir(spark, "t"))
    after, refused = res.read(spark, "tenants"), res.read(spark, "refused_changes")
    assert after.count() == after.select("tenant_id").distinct().count() and after.columns == Tables(spark, sf001).tenants.columns
    writes = Tables(spark, sf001).changes.where("table_name = 'tenants'").count()
    assert 0 < refused.count() < writes == res.read(spark, "judged_changes").count()
