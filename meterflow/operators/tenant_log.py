"""Replay of the tenants change log: each write is judged on the table as the earlier ones left it.

Inserts, moves and deletes act on one another: a delete frees a slot that a
later insert may take, and a refused insert leaves nothing for a later update to
find. Only two things tie writes together, though. One is the tenant they name.
The other is an owner whose plan limits the log could reach; all writes that may
change such an owner's tenants must be judged in one sequence. Owners that stay
below their limits even if every write succeeds tie nothing together, so the
writes to a large commercial owner's tenants run in parallel, tenant by tenant.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.components import connected_components
from meterflow.functions.folds import fold_sorted
from meterflow.operators.policies import with_authorization
from meterflow.operators.subscriptions import limits_for
from meterflow.session import materialize

JUDGED = T.StructType([T.StructField("change_id", T.LongType()), T.StructField("refused_by", T.StringType())])
IMAGE = ["user_id", "name", "room", "property_name", "move_out_date"]


def tenant_writes(changes: DataFrame) -> DataFrame:
    """Logged writes to tenants: change_id, op, actor (signed-in clients only), tenant_id, the new row as ``image``, refused_by.

    ``refused_by`` is set where the write fails by itself: by an ownership
    rule, or for want of a tenant_id.
    """
    log = with_authorization(changes.where(F.col("table_name") == "tenants"))
    named = F.when(F.col("op") == "delete", F.col("old_tenant.tenant_id")).otherwise(F.col("new_tenant.tenant_id"))
    refused = F.when(~F.col("allowed"), F.col("rule")).when(named.isNull(), "no_tenant_id")
    return log.select("change_id", "op", F.when(F.col("actor_role") == "authenticated", F.col("actor_id")).alias("actor"), named.alias("tenant_id"),
                      F.struct(*[F.col(f"new_tenant.{c}").alias(c) for c in IMAGE]).alias("image"), refused.alias("refused_by"))


def reachable_limits(writes: DataFrame, tenants: DataFrame, plans: DataFrame) -> DataFrame:
    """Owners (owner, tenant_limit, property_limit) that might reach a limit if every write succeeded."""
    most = (tenants.select(F.col("user_id").alias("owner")).unionByName(writes.select(F.col("image.user_id").alias("owner")))
            .where(F.col("owner").isNotNull()).groupBy("owner").agg(F.count("*").alias("most")))
    acting = writes.where(F.col("actor").isNotNull()).select(F.col("actor").alias("owner")).distinct()
    limited = limits_for(acting.join(most, "owner", "left"), plans, "owner")
    return limited.where(F.coalesce("most", F.lit(0)) >= F.least("tenant_limit", "property_limit")).select("owner", "tenant_limit", "property_limit")


def _sequences(writes: DataFrame, touched: DataFrame, limited: DataFrame) -> DataFrame:
    """The sequence of each tenant that may belong to a limited owner: tenant_id, sequence (an owner). All others stand alone."""
    ties = (writes.select("tenant_id", F.col("actor").alias("owner")).unionByName(writes.select("tenant_id", F.col("image.user_id").alias("owner")))
            .unionByName(touched.select("tenant_id", F.col("user_id").alias("owner"))).join(limited.select("owner"), "owner").distinct())
    first = ties.groupBy("tenant_id").agg(F.min("owner").alias("first"))
    # Owners between whom a tenant may move share a sequence.
    shared = connected_components(ties.join(first, "tenant_id").select(F.col("owner").alias("a"), F.col("first").alias("b")))
    return first.join(shared, F.col("first") == F.col("node"), "left").select("tenant_id", F.coalesce("component", "first").alias("sequence"))


class _Table:
    """The tenants of one sequence as they stand, with each limited owner's counts."""

    def __init__(self) -> None:
        self.tenants: dict[int, tuple] = {}
        self.names: dict[int, Counter] = {}
        self.active: Counter = Counter()

    def count(self, row: tuple, by: int) -> None:
        owner, name, kept_name, active = row
        self.active[owner] += by * active
        if name is not None and not kept_name:
            names = self.names.setdefault(owner, Counter())
            names[name] += by
            if not names[name]:
                del names[name]

    def replace(self, tenant_id: int, row: tuple | None) -> None:
        if old := self.tenants.pop(tenant_id, None):
            self.count(old, -1)
        if row:
            self.tenants[tenant_id] = row
            self.count(row, 1)

    def refusal(self, write: dict) -> str | None:
        op, stored = write["op"], self.tenants.get(write["tenant_id"])
        if (stored is None) != (op == "insert"):
            return "tenant_exists" if op == "insert" else "tenant_missing"
        if write["tenant_limit"] is None or op == "delete":
            return None
        actor, name = write["actor"], write["name"]
        names = self.names.get(actor, {})
        if (name is not None and (op == "insert" or name != stored[1]) and not write["actor_keeps_name"] and name not in names
                and write["kept_names"] + len(names) >= write["property_limit"]):
            return "property_quota_exceeded"
        if op == "insert" and write["kept_active"] + self.active[actor] >= write["tenant_limit"]:
            return "tenant_quota_exceeded"
        return None


def _step(table: _Table, write: dict) -> tuple:
    row = (write["owner"], write["name"], write["owner_keeps_name"], int(write["active"]))
    if write["op"] == "stored":
        table.replace(write["tenant_id"], row)
        return table, None
    refused = table.refusal(write)
    if refused is None:
        table.replace(write["tenant_id"], None if write["op"] == "delete" else row)
    return table, (write["change_id"], refused)


def judge_tenant_writes(changes: DataFrame, tenants: DataFrame, plans: DataFrame) -> DataFrame:
    """Every logged write to tenants with ``refused_by``, which is NULL for those that take effect.

    Writes run in the order of change_id. Besides the reasons of
    :func:`tenant_writes` there are tenant_exists, tenant_missing,
    property_quota_exceeded and tenant_quota_exceeded. Plan limits bind
    signed-in clients only, and a limit counts the tenants that the client owns.
    """
    writes = materialize(tenant_writes(changes))
    live = writes.where(F.col("refused_by").isNull())
    named = live.select("tenant_id").distinct()
    touched = tenants.join(named, "tenant_id", "left_semi")
    limited = materialize(reachable_limits(live, tenants, plans))

    # Tenants that no write names never change, so their owners' shares of names and counts are constants.
    kept = tenants.join(named, "tenant_id", "left_anti").join(limited.select(F.col("owner").alias("user_id")), "user_id", "left_semi")
    totals = kept.groupBy(F.col("user_id").alias("owner")).agg(
        F.count_if(F.col("move_out_date").isNull()).alias("kept_active"), F.count_distinct("property_name").alias("kept_names"))
    quotas = limited.join(totals, "owner", "left").fillna(0, ["kept_active", "kept_names"])
    kept_names = kept.where(F.col("property_name").isNotNull()).select("user_id", "property_name").distinct()

    def keeps(rows: DataFrame, owner: str, out: str) -> DataFrame:
        known = kept_names.select(F.col("user_id").alias(owner), F.col("property_name").alias("name"), F.lit(True).alias(out))
        return rows.join(known, [owner, "name"], "left").fillna(False, [out])

    fields = lambda image: [F.col(f"{image}user_id").alias("owner"), F.col(f"{image}property_name").alias("name"),
                            F.col(f"{image}move_out_date").isNull().alias("active")]
    rows = live.select("change_id", "op", "tenant_id", "actor", *fields("image.")).unionByName(
        touched.select(F.lit(None).cast("long").alias("change_id"), F.lit("stored").alias("op"), "tenant_id", F.lit(None).cast("long").alias("actor"), *fields("")))
    rows = keeps(keeps(rows, "owner", "owner_keeps_name"), "actor", "actor_keeps_name")
    rows = rows.join(quotas.withColumnRenamed("owner", "actor"), "actor", "left").join(_sequences(live, touched, limited), "tenant_id", "left")
    rows = rows.withColumn("sequence", F.coalesce(F.concat(F.lit("owner "), "sequence"), F.concat(F.lit("tenant "), "tenant_id")))
    # Stored tenants have no change_id, so they come first.
    judged = fold_sorted(rows.repartition("sequence").sortWithinPartitions("sequence", "change_id"), ["sequence"], JUDGED, lambda row: _Table(), _step)
    return writes.join(judged.withColumnRenamed("refused_by", "refused_later"), "change_id", "left").withColumn(
        "refused_by", F.coalesce("refused_by", "refused_later")).drop("refused_later")


def tenants_after(tenants: DataFrame, judged: DataFrame) -> DataFrame:
    """The tenants table after all writes that took effect. Columns that the log doesn't carry are NULL for inserted rows."""
    last = judged.where(F.col("refused_by").isNull()).groupBy("tenant_id").agg(
        F.max_by(F.struct("op", "image"), "change_id").alias("last"), F.bool_or(F.col("op") == "insert").alias("fresh"))
    joined = tenants.join(last, "tenant_id", "full_outer").where("last IS NULL OR last.op <> 'delete'")
    return joined.select(*[F.when(F.col("last").isNull(), F.col(c)).otherwise(F.col(f"last.image.{c}")).alias(c) if c in IMAGE
                           else F.col(c) if c == "tenant_id" else F.when(~F.coalesce("fresh", F.lit(False)), F.col(c)).alias(c) for c in tenants.columns])
