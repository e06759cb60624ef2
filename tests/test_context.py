"""Context documents leave nobody out, and prompts carry the right turns."""

import json
import re

from meterflow.operators import context, conversations, reports
from meterflow.plans import queries as query
from meterflow.plans.tables import Tables
from meterflow.session import materialize
from tests.builders import make


def test_parts_hold_every_tenant_once(spark, sf0001):
    t = Tables(spark, sf0001)
    rec = materialize(query.reconciled(t))
    summary = query.summary_of(t, rec)
    parts = context.build_owner_context(reports.owner_stats(summary), summary, reports.recent_bills(rec, t.tenants),
                                        reports.monthly_history(rec), t.tenants, part_items=7).collect()
    numbers, rows, lines = {}, {}, {"here": 0, "month": 0}
    for p in parts:
        numbers.setdefault(p.user_id, set()).add(p.part)
        items = [json.loads(line) for line in p.context.split("\n") if line.startswith("{")]
        assert len(items) == p["items"] <= 7
        rows[p.user_id] = rows.get(p.user_id, 0) + sum("here" in i for i in items)
        for key in lines:
            lines[key] += sum(key in i for i in items)
    assert all(found == set(range(1, len(found) + 1)) for found in numbers.values())
    assert {k: n for k, n in rows.items() if n} == {r.user_id: r["count"] for r in t.tenants.groupBy("user_id").count().collect()}
    assert lines == {"here": t.tenants.count(), "month": reports.monthly_history(rec).count()}


def test_part_repeats_its_headings(spark):
    items = spark.createDataFrame([(1, 0, "", 0, "a"), (1, 1, "", 5, "c"), (1, 1, "", 2, "b"), (1, 1, "", 2000, "d")],
                                  "user_id long, section int, order string, item_id long, text string")
    found = {r.part: r.context for r in context.in_parts(items, ["One", "Two"], "Key", part_items=3).collect()}
    assert found == {1: "Key\n\nOne\na\n\nTwo\nb\nc", 2: "Key\n\nTwo\nd"}


def test_parts_are_the_same_however_owners_are_numbered(spark):
    items = spark.createDataFrame([(u, n % 3, str(n % 5), n * 400, f"line {n}") for u, size in ((1, 30), (2, 9), (None, 12), (3, 1)) for n in range(size)],
                                  "user_id long, section int, order string, item_id long, text string")
    found = [{tuple(r) for r in context.in_parts(items, ["A", "B", "C"], part_items=4, owner_items=n).collect()} for n in (0, 10, 1000)]
    assert len(found[0]) == 8 + 3 + 3 + 1 and found[0] == found[1] == found[2]


def test_only_large_owners_lines_are_shuffled_again_for_their_parts(spark):
    items = spark.createDataFrame([(1, 0, "", 1, "a")], "user_id long, section int, order string, item_id long, text string")
    plan = context.in_parts(items, ["A"])._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(user_id#\d+L, part#", plan)) == 1


def test_history_is_the_trimmed_conversation_up_to_the_request(spark, sf0001):
    t = Tables(spark, sf0001)
    messages = conversations.dedupe_messages(t.messages)
    found = {r.request_id: [tuple(m) for m in r.history] for r in context.request_history(t.requests, messages).collect()}
    turns = {}
    for m in messages.collect():
        turns.setdefault(m.conv_id, []).append(m)
    for r in t.requests.select("request_id", "conv_id", "upto_turn").collect():
        valid = [(m.role, m.text[:2000]) for m in sorted(turns.get(r.conv_id, []), key=lambda m: m.turn)
                 if m.turn <= r.upto_turn and m.role in ("user", "assistant") and m.text]
        assert found.get(r.request_id, []) == valid[-20:]


def test_questions_that_name_the_same_share_their_notes(spark):
    known = spark.createDataFrame([(t, 1, [("r1", "by_room"), (f"t{t}", "by_name")]) for t in range(5)],
                                  "tenant_id long, user_id long, known array<struct<value string, kind string>>")
    reach = spark.createDataFrame([(r, 1, ["r1", "t2"]) for r in range(40)] + [(99, 1, None)], "request_id long, user_id long, named array<string>")
    notes = spark.createDataFrame([(t, 10) for t in range(5)], "tenant_id long, n int")
    assert sorted(r.tenant_id for r in context._asked(reach, known, notes).collect()) == [0, 1, 2, 3, 4]


def test_only_bills_that_count_for_the_owners_are_kept(spark):
    # Owner 2 entered a bill for a tenant of owner 1; bill 5 has no owner, and bills 6 and 7 are nobody's concern here.
    bills = make(spark, "bills", [{"bill_id": b, "user_id": u, "tenant_id": t} for b, u, t in
                                  [(1, 1, 10), (2, 1, 99), (3, 2, 10), (4, 2, 20), (5, None, 10), (6, 3, 30), (7, 3, 99)]])
    tenants = make(spark, "tenants", [{"tenant_id": 10, "user_id": 1}, {"tenant_id": 10, "user_id": 1}])
    kept = reports.bills_that_count(bills, tenants, spark.createDataFrame([(1,)], "user_id long"))
    assert sorted(r.bill_id for r in kept.collect()) == [1, 2, 3, 4, 5]
