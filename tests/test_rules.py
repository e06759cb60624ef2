"""Plans, ownership rules, purchases and default settings on hand-worked examples."""

from pyspark.sql import functions as F

from meterflow.operators import admission, policies, subscriptions
from tests.builders import d, m, make, settings_row, tenant_change, ts

AS_OF = "2025-07-01T00:00:00Z"


def test_bootstrap_default_row(spark):
    users = make(spark, "users", [
        {"id": 1, "raw_user_meta_data": '{"full_name":"","name":"A"}', "created_at": ts("2024-01-01 00:00:00")},
        {"id": 2, "raw_user_meta_data": '{"name":"B"}', "created_at": ts("2024-01-01 00:00:00")},
        {"id": 3, "raw_user_meta_data": None, "created_at": ts("2024-01-01 00:00:00")},
        {"id": 4, "raw_user_meta_data": "{}", "created_at": ts("2024-01-01 00:00:00")}])
    settings = make(spark, "user_settings", [settings_row(4, display_name="kept")])
    out = subscriptions.bootstrap_settings(users, settings, "2024-01-31T10:00:00Z")
    got = {r.user_id: (r.display_name, r.ai_quota_resets_at and r.ai_quota_resets_at.isoformat()) for r in out.collect()}
    assert got[1][0] == "" and got[2][0] == "B" and got[3][0] == "" and got[4][0] == "kept"
    assert got[1][1].startswith("2024-02-01T00:00:00")
    again = subscriptions.bootstrap_settings(users, out, "2024-01-31T10:00:00Z")
    assert again.count() == 4


def test_scope_to_owner(spark):
    tenants = make(spark, "tenants", [{"tenant_id": 1, "user_id": 100}])
    assert policies.scope_to_owner(tenants, 200).count() == 0
    assert policies.scope_to_owner(tenants, None).count() == 0
    assert policies.scope_to_owner(tenants, 100).count() == 1


def test_authorization_rules(spark):
    rows = [
        {"change_id": 1, "table_name": "user_settings", "op": "delete", "actor_id": 5, "actor_role": "authenticated",
         "old_user_id": 5},
        tenant_change(2, 5, 10, "A", op="update"),
        {"change_id": 3, "table_name": "tenants", "op": "update", "actor_id": 5, "actor_role": "authenticated",
         "old_user_id": 5, "new_user_id": 6},
        {"change_id": 4, "table_name": "bills", "op": "insert", "actor_id": None, "actor_role": "authenticated",
         "new_user_id": None},
        {"change_id": 5, "table_name": "user_settings", "op": "delete", "actor_id": None, "actor_role": "service_role"},
        {"change_id": 6, "table_name": "payments", "op": "insert", "actor_id": 7, "actor_role": "anon",
         "new_user_id": 7},
    ]
    for r in rows:
        r.setdefault("ts", ts("2025-01-01 00:00:00"))
    got = {r.change_id: (r.allowed, r.rule) for r in policies.authorize_changes(make(spark, "row_changes", rows)).collect()}
    assert got == {1: (False, "settings_delete"), 2: (True, "owner"), 3: (False, "not_owner"),
                   4: (False, "anonymous"), 5: (True, "service"), 6: (False, "anonymous")}


def test_settings_audit(spark):
    def change(cid, old, new, actor=5, **kw):
        base = {"user_id": 5, "plan_id": "plan_free_tier", "billing_cycle": "monthly", "current_period_end": None,
                "ai_assistant_queries_used": 3, "ai_quota_resets_at": None, "display_name": "", "fixed_rate": m(1)}
        o, n = dict(base, **old), dict(base, **new)
        return {"change_id": cid, "ts": ts("2025-01-01 00:00:00"), "table_name": "user_settings", "op": "update",
                "actor_id": actor, "actor_role": "authenticated", "old_user_id": 5, "new_user_id": 5,
                "old_settings": o, "new_settings": n, **kw}
    rows = [change(1, {}, {"ai_assistant_queries_used": 4}), change(2, {}, {"ai_assistant_queries_used": 5}),
            change(3, {}, {"ai_assistant_queries_used": 2}), change(4, {}, {"ai_assistant_queries_used": None}),
            change(5, {}, {"plan_id": "plan_pro_commercial", "billing_cycle": "yearly"}),
            change(6, {}, {"plan_id": "plan_pro_commercial"}, actor=None),
            change(7, {}, {"display_name": "new", "fixed_rate": m(9)})]
    got = {r.change_id: r.violation for r in policies.audit_settings_changes(make(spark, "row_changes", rows)).collect()}
    assert got == {1: None, 2: "ai_assistant_queries_used", 3: "ai_assistant_queries_used", 4: None,
                   5: "plan_id", 7: None}


def test_resolve_plans_edges(spark):
    users = make(spark, "users", [{"id": i, "created_at": ts("2024-01-01 00:00:00")} for i in (1, 2, 3)])
    settings = make(spark, "user_settings", [
        settings_row(1, plan_id="plan_pro_commercial", current_period_end=ts("2025-07-01 00:00:00")),
        settings_row(2, plan_id="plan_gold", current_period_end=ts("2025-08-01 00:00:00")),
        settings_row(4, plan_id="plan_starter_landlord", current_period_end=ts("2025-08-01 00:00:00"),
                     ai_assistant_queries_used=None)])
    got = {r.user_id: (r.has_settings, r.effective_plan_id, r.credit_limit, r.tenant_limit, r.queries_used)
           for r in subscriptions.resolve_plans(users, settings, AS_OF).collect()}
    assert got == {1: (True, "plan_free_tier", 5, 2, 0), 2: (True, "plan_gold", 5, 2, 0),
                   3: (False, "plan_free_tier", 5, 2, None), 4: (True, "plan_starter_landlord", 50, 10, None)}


def test_activation_rules_and_sequence(spark):
    settings = make(spark, "user_settings", [
        settings_row(1), settings_row(2, plan_id="plan_pro_commercial", current_period_end=ts("2025-03-01 00:00:00")),
        settings_row(3, ai_assistant_queries_used=4)])
    t0 = "2025-01-01 00:00:00"
    calls = [
        (1, 1, t0, "plan_starter_landlord", "2025-01-26 00:00:00"),
        (2, 1, "2025-01-02 00:00:00", "plan_starter_landlord", "2025-01-26 23:59:59"),
        (3, 2, "2025-02-01 00:00:00", "plan_starter_landlord", "2025-04-01 00:00:00"),
        (4, 2, "2025-03-02 00:00:00", "plan_starter_landlord", "2025-05-01 00:00:00"),
        (5, 3, "2025-02-01 00:00:00", "plan_pro_commercial", "2025-04-01 00:00:00"),
        (6, 3, "2025-02-02 00:00:00", "plan_starter_landlord", "2025-05-01 00:00:00"),
        (7, 9, t0, "plan_pro_commercial", "2025-04-01 00:00:00"),
        (8, 1, "2025-01-03 00:00:00", " plan_pro_commercial", "2025-04-01 00:00:00"),
    ]
    acts = make(spark, "plan_activations", [
        {"activation_id": a, "user_id": u, "ts": ts(t), "new_plan_id": p, "new_billing_cycle": "monthly",
         "new_period_end": ts(e), "receipt_json": f"r{a}"} for a, u, t, p, e in calls])
    res = {r.activation_id: (r.ok, r.reason, r.plan_after) for r in
           subscriptions.run_plan_activations(acts, settings).collect()}
    assert res[1] == (True, None, "plan_starter_landlord")
    assert res[2][1] == "invalid_period"
    assert res[3][1] == "active_downgrade"
    assert res[4][0] is True
    assert res[5][0] is True and res[6] == (False, "active_downgrade", "plan_pro_commercial")
    assert res[7] == (False, "missing_settings", None)
    assert res[8][1] == "invalid_plan"
    after = {r.user_id: r for r in subscriptions.apply_plan_activations(acts, settings).collect()}
    assert after[3].plan_id == "plan_pro_commercial" and after[3].ai_assistant_queries_used == 4
    assert after[3].premium_receipt == "r5"


def test_property_move_blocked_at_limit(spark):
    users = make(spark, "users", [{"id": 5, "created_at": ts("2024-01-01 00:00:00")}])
    settings = make(spark, "user_settings", [settings_row(5)])
    tenants = make(spark, "tenants", [{"tenant_id": 10, "user_id": 5, "property_name": "A"}])
    changes = make(spark, "row_changes", [tenant_change(1, 5, 10, "a", op="update", old_prop="A"),
                                          tenant_change(2, 5, 10, "A", op="update", old_prop="B"),
                                          tenant_change(3, 5, 10, None, op="update", old_prop="A")])
    plans = subscriptions.resolve_plans(users, settings, AS_OF)
    got = {r.change_id: r.blocked for r in admission.check_property_moves(changes, tenants, plans).collect()}
    assert got == {1: True, 2: False, 3: False}


def _admit(spark, fn, stored, cands, plan="plan_free_tier"):
    users = make(spark, "users", [{"id": 5, "created_at": ts("2024-01-01 00:00:00")}])
    settings = make(spark, "user_settings", [settings_row(5, plan_id=plan,
                                                          current_period_end=ts("2026-01-01 00:00:00"))])
    tenants = make(spark, "tenants", [{"tenant_id": 1000 + i, "user_id": 5, "property_name": p}
                                      for i, p in enumerate(stored)])
    changes = make(spark, "row_changes", [tenant_change(i + 1, 5, 100 + i, p, moved_out=mo)
                                          for i, (p, mo) in enumerate(cands)])
    plans = subscriptions.resolve_plans(users, settings, AS_OF)
    out = fn(admission.tenant_insert_candidates(changes), tenants, plans).orderBy("change_id").collect()
    return [(r.accepted, r.reason) for r in out]


def test_admit_tenants_moved_out_use_no_slot(spark):
    out = _admit(spark, admission.admit_tenants, [], [(None, d("2024-01-01")), (None, None), (None, None),
                                                      (None, d("2024-01-01"))])
    assert [a for a, _ in out] == [True, True, True, False]


def test_admit_batch_reasons(spark):
    out = _admit(spark, admission.admit_tenant_batch, [], [("A", None), ("B", None), ("A", None), ("A", None)])
    assert out == [(True, None), (False, "property_quota_exceeded"), (True, None), (False, "tenant_quota_exceeded")]
    out = _admit(spark, admission.admit_tenant_batch, ["A"] * 10, [("B", None), ("C", None)],
                 plan="plan_starter_landlord")
    assert out == [(False, "tenant_quota_exceeded"), (False, "tenant_quota_exceeded")]


def test_backfills_are_idempotent(spark, sf001):
    from meterflow.plans.tables import Tables
    t = Tables(spark, sf001)
    once = subscriptions.backfill_settings(t.users, t.settings, AS_OF)
    twice = subscriptions.backfill_settings(t.users, once, AS_OF)
    assert once.exceptAll(twice).count() == 0 and twice.count() == once.count()
    p1 = subscriptions.backfill_property_names(t.tenants)
    assert p1.exceptAll(subscriptions.backfill_property_names(p1)).count() == 0
    assert p1.where(F.col("property_name").isNull()).count() == 0
