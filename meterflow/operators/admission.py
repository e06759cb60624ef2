"""Plan-quota checks on tenant imports and property moves.

Candidates are judged per owner in change order. The tenant rule is a
running count of earlier active candidates, computed with the skew-safe
``prior_sum``; the property rule ranks each owner's new names by first
appearance over the (small) table of distinct new names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.ordering import id_block, position, prior_sum
from meterflow.operators.subscriptions import limits_for, property_counts
from meterflow.session import materialize


def tenant_insert_candidates(changes: DataFrame, client_only: bool = True) -> DataFrame:
    """Tenant inserts from the change log, one row per change, owner from the new image."""
    c = changes.where((F.col("table_name") == "tenants") & (F.col("op") == "insert"))
    if client_only:
        c = c.where(F.col("actor_role") == "authenticated")
    return c.select("change_id", F.col("new_tenant.tenant_id").alias("tenant_id"),
                    F.col("new_tenant.user_id").alias("user_id"),
                    F.col("new_tenant.property_name").alias("property_name"),
                    F.col("new_tenant.move_out_date").alias("move_out_date"))


def _stored_names(tenants: DataFrame) -> DataFrame:
    return (tenants.where(F.col("property_name").isNotNull())
            .select(F.col("user_id").alias("__n_owner"), F.col("property_name").alias("__n_name"))
            .distinct())


def owner_state(tenants: DataFrame) -> DataFrame:
    """Per owner: stored active tenants and distinct stored property names, in one aggregation."""
    return tenants.groupBy("user_id").agg(
        F.count_if(F.col("move_out_date").isNull()).alias("stored_active"),
        F.count_distinct("property_name").alias("stored_properties"))


def _with_state(cands: DataFrame, tenants: DataFrame, plans: DataFrame) -> DataFrame:
    c = limits_for(cands, plans, "user_id")
    st = owner_state(tenants).withColumnRenamed("user_id", "__s_owner")
    c = (c.join(st, c["user_id"] == st["__s_owner"], "left")
         .withColumn("stored_active", F.coalesce(F.col("stored_active"), F.lit(0)))
         .withColumn("stored_properties", F.coalesce(F.col("stored_properties"), F.lit(0)))
         .drop("__s_owner"))
    known = _stored_names(tenants).withColumn("__known", F.lit(True))
    c = (c.join(known, (c["user_id"] == known["__n_owner"]) & (c["property_name"] == known["__n_name"]), "left")
         .withColumn("known_name", F.coalesce(F.col("__known"), F.lit(False)))
         .drop("__n_owner", "__n_name", "__known"))
    return materialize(c)


def _property_pass(c: DataFrame) -> DataFrame:
    """Property step: NULL and known names pass; new names take free slots by first appearance."""
    new = c.where(F.col("property_name").isNotNull() & ~F.col("known_name"))
    first = new.groupBy(F.col("user_id").alias("__r_owner"), F.col("property_name").alias("__r_name")).agg(
        F.min("change_id").alias("__first"))
    ranked = position(first, ["__r_owner"], ["__first"], id_block(F.col("__first")), "__rank")
    c = c.join(ranked, (c["user_id"].eqNullSafe(ranked["__r_owner"])) &
               (c["property_name"] == ranked["__r_name"]), "left")
    passes = (F.col("property_name").isNull() | F.col("known_name") |
              (F.col("stored_properties") + F.col("__rank") <= F.col("property_limit")))
    return c.withColumn("property_ok", passes).drop("__r_owner", "__r_name", "__first")


def _tenant_pass(c: DataFrame, eligible) -> DataFrame:
    active = eligible & F.col("move_out_date").isNull()
    c = prior_sum(c, ["user_id"], ["change_id"], id_block(F.col("change_id")), active, "__prior_active")
    return c.withColumn("tenant_ok", eligible & (F.col("stored_active") + F.col("__prior_active") <
                                                 F.col("tenant_limit")))


def admit_tenants(cands: DataFrame, tenants: DataFrame, plans: DataFrame) -> DataFrame:
    """Accept candidates while stored plus earlier active candidates stay under the tenant limit."""
    c = _tenant_pass(_with_state(cands, tenants, plans), F.lit(True))
    return c.select("change_id", "tenant_id", "user_id", F.col("tenant_ok").alias("accepted"),
                    F.when(~F.col("tenant_ok"), "tenant_quota_exceeded").alias("reason"))


def admit_properties(cands: DataFrame, tenants: DataFrame, plans: DataFrame) -> DataFrame:
    """Accept candidates whose property is known, NULL, or among the owner's free slots."""
    c = _property_pass(_with_state(cands, tenants, plans))
    return c.select("change_id", "tenant_id", "user_id", F.col("property_ok").alias("accepted"),
                    F.when(~F.col("property_ok"), "property_quota_exceeded").alias("reason"))


def admit_tenant_batch(cands: DataFrame, tenants: DataFrame, plans: DataFrame) -> DataFrame:
    """Both insert checks, property first; a row rejected by one uses no slot in the other.

    A rejected row gets the property error when its name lies outside the
    owner's final property set (stored plus accepted) and that set is full,
    otherwise the tenant error.
    """
    c = _property_pass(_with_state(cands, tenants, plans))
    c = materialize(_tenant_pass(c, F.col("property_ok")))
    accepted_new = (c.where(F.col("tenant_ok") & F.col("property_name").isNotNull() & ~F.col("known_name"))
                    .select(F.col("user_id").alias("__f_owner"), F.col("property_name").alias("__f_name"))
                    .distinct())
    final_count = accepted_new.groupBy(F.col("__f_owner").alias("__fc_owner")).agg(
        F.count("*").alias("__accepted_new"))
    c = (c.join(accepted_new.withColumn("__in_final", F.lit(True)),
                (c["user_id"].eqNullSafe(F.col("__f_owner"))) & (c["property_name"] == F.col("__f_name")), "left")
         .join(final_count, c["user_id"].eqNullSafe(F.col("__fc_owner")), "left"))
    in_final = F.col("known_name") | F.coalesce(F.col("__in_final"), F.lit(False))
    full = F.col("stored_properties") + F.coalesce(F.col("__accepted_new"), F.lit(0)) >= F.col("property_limit")
    prop_err = F.col("property_name").isNotNull() & ~in_final & full
    reason = (F.when(F.col("tenant_ok"), F.lit(None).cast("string"))
              .when(prop_err, "property_quota_exceeded")
              .otherwise("tenant_quota_exceeded"))
    return c.select("change_id", "tenant_id", "user_id", F.col("tenant_ok").alias("accepted"),
                    reason.alias("reason"))


def check_property_moves(changes: DataFrame, tenants: DataFrame, plans: DataFrame) -> DataFrame:
    """Client moves of a tenant to another property name, blocked when the owner's property limit is reached.

    Every move is judged against the same stored snapshot, the owner being the actor.
    """
    moves = changes.where((F.col("table_name") == "tenants") & (F.col("op") == "update") &
                          (F.col("actor_role") == "authenticated") & F.col("actor_id").isNotNull() &
                          ~F.col("old_tenant.property_name").eqNullSafe(F.col("new_tenant.property_name")))
    m = moves.select("change_id", F.col("new_tenant.tenant_id").alias("tenant_id"),
                     F.col("actor_id").alias("user_id"),
                     F.col("new_tenant.property_name").alias("new_property_name"))
    m = limits_for(m, plans, "user_id")
    props = property_counts(tenants).withColumnRenamed("user_id", "__p_owner2")
    names = _stored_names(tenants).withColumn("__known", F.lit(True))
    m = (m.join(props, m["user_id"] == props["__p_owner2"], "left")
         .join(names, (m["user_id"] == names["__n_owner"]) & (m["new_property_name"] == names["__n_name"]), "left"))
    blocked = (F.col("new_property_name").isNotNull() & F.col("__known").isNull() &
               (F.coalesce(F.col("properties"), F.lit(0)) >= F.col("property_limit")))
    return m.select("change_id", "tenant_id", "user_id", "new_property_name", blocked.alias("blocked"))
