"""Declared schemas of the service's tables.

Tables are always read with these schemas; nothing is inferred. Money is
decimal(10,2), percentages decimal(5,2), metered quantities decimal(12,2),
ids bigint and timestamps UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
PCT = T.DecimalType(5, 2)
QTY = T.DecimalType(12, 2)
ID = T.LongType()
TS = T.TimestampType()
STR = T.StringType()


def _s(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SLAB = _s(("lo", QTY), ("hi", QTY), ("rate", MONEY))
SLABS = T.ArrayType(SLAB, True)

USERS = _s(("id", ID), ("email", STR), ("raw_user_meta_data", STR), ("created_at", TS))

USER_SETTINGS = _s(
    ("user_id", ID), ("rate_mode", STR), ("fixed_rate", MONEY), ("slabs", SLABS),
    ("inv_lang", STR), ("premium_receipt", STR), ("display_name", STR), ("plan_id", STR),
    ("billing_cycle", STR), ("subscription_status", STR), ("current_period_end", TS),
    ("ai_assistant_queries_used", T.IntegerType()), ("ai_quota_resets_at", TS),
    ("default_fixed_charge", MONEY), ("default_tax_percent", PCT), ("updated_at", TS),
)

TENANTS = _s(
    ("tenant_id", ID), ("user_id", ID), ("name", STR), ("room", STR), ("property_name", STR),
    ("move_in_date", T.DateType()), ("move_out_date", T.DateType()), ("created_at", TS),
)

METER_READINGS = _s(
    ("reading_id", ID), ("user_id", ID), ("tenant_id", ID), ("read_on", T.DateType()),
    ("reading", QTY), ("source", STR), ("recorded_at", TS),
)

# Stored bills. tax_amount is part of the declared schema but older stored
# data may lack it (and fixed_charge / tax_percent); see conform_bills.
BILLS = _s(
    ("bill_id", ID), ("user_id", ID), ("tenant_id", ID), ("bill_date", T.DateType()),
    ("units", QTY), ("fixed_charge", MONEY), ("tax_percent", PCT), ("tax_amount", MONEY),
    ("pump", MONEY), ("slab", T.BooleanType()), ("notes", STR), ("created_at", TS),
)

PAYMENTS = _s(
    ("payment_id", ID), ("user_id", ID), ("bill_id", ID), ("paid_on", T.DateType()),
    ("amount", MONEY), ("method", STR), ("recorded_at", TS),
)

COMMON_AREA_BILLS = _s(
    ("common_bill_id", ID), ("user_id", ID), ("bill_date", T.DateType()), ("amount", MONEY),
    ("label", STR),
)

CHAT_MESSAGES = _s(
    ("conv_id", ID), ("turn", ID), ("user_id", ID), ("role", STR), ("text", STR), ("sent_at", TS),
)

ATTEMPT = _s(("attempt", T.IntegerType()), ("status", T.IntegerType()), ("body", STR),
             ("latency_ms", T.IntegerType()))

ASSISTANT_REQUESTS = _s(
    ("request_id", ID), ("user_id", ID), ("conv_id", ID), ("upto_turn", T.IntegerType()),
    ("ts", TS), ("attempts", T.ArrayType(ATTEMPT, True)),
)

QUOTA_LEDGER = _s(
    ("entry_id", ID), ("user_id", ID), ("kind", STR), ("query_limit", T.IntegerType()),
    ("ts", TS), ("ingested_at", TS),
)

PLAN_ACTIVATIONS = _s(
    ("activation_id", ID), ("user_id", ID), ("ts", TS), ("new_plan_id", STR),
    ("new_billing_cycle", STR), ("new_period_end", TS), ("receipt_json", STR),
)

TENANT_IMAGE = _s(
    ("tenant_id", ID), ("user_id", ID), ("name", STR), ("room", STR), ("property_name", STR),
    ("move_out_date", T.DateType()),
)

SETTINGS_IMAGE = _s(
    ("user_id", ID), ("plan_id", STR), ("billing_cycle", STR), ("current_period_end", TS),
    ("ai_assistant_queries_used", T.IntegerType()), ("ai_quota_resets_at", TS),
    ("display_name", STR), ("fixed_rate", MONEY),
)

ROW_CHANGES = _s(
    ("change_id", ID), ("ts", TS), ("table_name", STR), ("op", STR), ("actor_id", ID),
    ("actor_role", STR), ("old_user_id", ID), ("new_user_id", ID),
    ("old_tenant", TENANT_IMAGE), ("new_tenant", TENANT_IMAGE),
    ("old_settings", SETTINGS_IMAGE), ("new_settings", SETTINGS_IMAGE),
)

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "user_settings": USER_SETTINGS,
    "tenants": TENANTS,
    "meter_readings": METER_READINGS,
    "bills": BILLS,
    "payments": PAYMENTS,
    "common_area_bills": COMMON_AREA_BILLS,
    "chat_messages": CHAT_MESSAGES,
    "assistant_requests": ASSISTANT_REQUESTS,
    "quota_ledger": QUOTA_LEDGER,
    "plan_activations": PLAN_ACTIVATIONS,
    "row_changes": ROW_CHANGES,
}

# Columns that later schema versions added, with the default that rows
# written before them take.
ADDED_COLUMNS: dict[str, dict[str, tuple[object, T.DataType]]] = {
    "bills": {"fixed_charge": (0, MONEY), "tax_percent": (0, PCT), "tax_amount": (0, MONEY)},
    "tenants": {"property_name": (None, STR)},
    "user_settings": {"default_fixed_charge": (0, MONEY), "default_tax_percent": (0, PCT)},
}
