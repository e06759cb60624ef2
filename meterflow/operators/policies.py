"""Row-ownership rules over the change log, and owner scoping.

Every rule is a stateless column expression, so the same functions label a
batch table or a stream of changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.text_rules import matched_rules

PROTECTED_SETTINGS = ["plan_id", "current_period_end", "ai_quota_resets_at", "billing_cycle"]


def scope_to_owner(df: DataFrame, owner, owner_col: str = "user_id") -> DataFrame:
    """Rows that one caller may see: exactly those they own; a NULL caller sees nothing."""
    if owner is None:
        return df.where(F.lit(False))
    return df.where(F.col(owner_col) == F.lit(owner))


def scope_to_owners(df: DataFrame, owners: DataFrame, owner_col: str = "user_id") -> DataFrame:
    """Rows owned by any caller listed in ``owners`` (column ``user_id``), as a semi join."""
    o = owners.select(F.col("user_id").alias("__o")).where(F.col("__o").isNotNull())
    return df.join(o, df[owner_col] == o["__o"], "left_semi")


def change_rule(table_name: Column, op: Column, actor_id: Column, actor_role: Column,
                old_owner: Column, new_owner: Column) -> Column:
    """Which ownership rule decides a logged write: service, anonymous, settings_delete, not_owner or owner."""
    owns_new = F.coalesce(new_owner == actor_id, F.lit(False))
    owns_old = F.coalesce(old_owner == actor_id, F.lit(False))
    owner_ok = (F.when(op == "insert", owns_new)
                .when(op == "delete", owns_old)
                .when(op == "update", owns_old & owns_new)
                .otherwise(F.lit(False)))
    return (F.when(actor_role == "service_role", "service")
            .when(actor_id.isNull() | (actor_role == "anon"), "anonymous")
            .when((table_name == "user_settings") & (op == "delete"), "settings_delete")
            .when(owner_ok, "owner")
            .otherwise("not_owner"))


def with_authorization(changes: DataFrame) -> DataFrame:
    rule = change_rule(F.col("table_name"), F.col("op"), F.col("actor_id"), F.col("actor_role"),
                       F.col("old_user_id"), F.col("new_user_id"))
    return (changes.withColumn("rule", rule)
            .withColumn("allowed", F.col("rule").isin("service", "owner")))


def authorize_changes(changes: DataFrame) -> DataFrame:
    """Each logged write labelled allowed or denied, with the rule that decided it."""
    return with_authorization(changes).select("change_id", "table_name", "op", "allowed", "rule")


def settings_violation(old: Column, new: Column) -> Column:
    """First protected settings column changed, then an illegal counter move; NULL if none."""
    expr = None
    for name in PROTECTED_SETTINGS:
        cond = ~old[name].eqNullSafe(new[name])
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    o, n = old["ai_assistant_queries_used"], new["ai_assistant_queries_used"]
    counter_bad = o.isNotNull() & n.isNotNull() & ((n < o) | (n > o + 1))
    return expr.when(counter_bad, F.lit("ai_assistant_queries_used"))


def is_audited() -> Column:
    """Settings updates by a signed-in client: the only writes the column audit covers."""
    return ((F.col("table_name") == "user_settings") & (F.col("op") == "update") &
            (F.col("actor_role") == "authenticated") & F.col("actor_id").isNotNull())


def audited_settings_updates(changes: DataFrame) -> DataFrame:
    return changes.where(is_audited())


def audit_settings_changes(changes: DataFrame) -> DataFrame:
    """Per audited settings update: the first protected column the client tried to change."""
    a = audited_settings_updates(changes)
    return a.select("change_id", F.coalesce(F.col("new_settings.user_id"), F.col("new_user_id")).alias("user_id"),
                    settings_violation(F.col("old_settings"), F.col("new_settings")).alias("violation"))


def suspicious_accounts(changes: DataFrame, messages: DataFrame, rules=None) -> DataFrame:
    """Per signed-in account: denied writes, changes of protected columns and injected prompts.

    Accounts without any incident get no row. ``messages`` holds each turn once.
    Each table is read once: a denied write adds a row for each owner it
    touched, which only counts towards ``owners_targeted``.
    """
    denied = (F.col("actor_role") == "authenticated") & ~F.col("allowed")
    violation = is_audited() & settings_violation(F.col("old_settings"), F.col("new_settings")).isNotNull()
    writes = (with_authorization(changes.where(F.col("actor_id").isNotNull()))
              .select(F.col("actor_id").alias("user_id"), "ts", F.coalesce(denied, F.lit(False)).alias("denied"),
                      F.coalesce(violation, F.lit(False)).alias("protected"), "old_user_id", "new_user_id")
              .where("denied OR protected"))
    touched = F.array(F.lit(None).cast("long"), *[F.when(F.col("denied") & (F.col(c) != F.col("user_id")), F.col(c))
                                                  for c in ("old_user_id", "new_user_id")])
    incidents = writes.select("user_id", "ts", "denied", "protected", F.lit(False).alias("injected"),
                              F.posexplode(touched).alias("place", "target"))
    prompts = (messages.where((F.col("role") == "user") & F.col("user_id").isNotNull() & (F.size(matched_rules(F.col("text"), rules)) > 0))
               .select("user_id", F.col("sent_at").alias("ts"), F.lit(False).alias("denied"), F.lit(False).alias("protected"),
                       F.lit(True).alias("injected"), F.lit(0).alias("place"), F.lit(None).cast("long").alias("target")))
    return incidents.unionByName(prompts).groupBy("user_id").agg(
        F.count_if(F.col("denied") & (F.col("place") == 0)).alias("denied_writes"),
        F.count_distinct("target").alias("owners_targeted"),
        F.count_if(F.col("protected") & (F.col("place") == 0)).alias("protected_changes"),
        F.count_if("injected").alias("injections"),
        F.min("ts").alias("first_at"), F.max("ts").alias("last_at"))
