"""Build small tables with the declared schemas from dicts; absent columns are NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from meterflow.sources.schemas import SCHEMAS

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def m(x) -> Decimal:
    return Decimal(str(x))


def make(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    names = schema.fieldNames()
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def settings_row(user_id, **kw) -> dict:
    row = {"user_id": user_id, "rate_mode": "fixed", "fixed_rate": m("0"), "slabs": [], "inv_lang": "both",
           "premium_receipt": "", "display_name": "", "plan_id": "plan_free_tier", "billing_cycle": "monthly",
           "subscription_status": "active", "ai_assistant_queries_used": 0, "default_fixed_charge": m("0"),
           "default_tax_percent": m("0"), "updated_at": ts("2025-01-01 00:00:00")}
    row.update(kw)
    return row


def tenant_change(change_id, owner, tenant_id, prop, moved_out=None, actor=None, role="authenticated", op="insert",
                  when="2025-02-01 10:00:00", old_prop=None, table="tenants"):
    image = {"tenant_id": tenant_id, "user_id": owner, "name": f"t{tenant_id}", "room": None, "property_name": prop,
             "move_out_date": moved_out}
    old = dict(image, property_name=old_prop) if op != "insert" else None
    return {"change_id": change_id, "ts": ts(when), "table_name": table, "op": op,
            "actor_id": owner if actor is None else actor, "actor_role": role,
            "old_user_id": owner if op != "insert" else None, "new_user_id": owner if op != "delete" else None,
            "old_tenant": old, "new_tenant": image if op != "delete" else None}
