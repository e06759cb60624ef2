"""Assistant context documents and the batch-inference request dataset.

Context documents answer an owner's usual questions: who owes money, who lives
where, what a bill was for, and whether use is normal. They hold totals, newest
bills, tenants and months as lines of compact JSON, in numbered parts of a fixed
number of lines. A chat prompt gets the parts that stay short for any owner, and
all lines of the tenants that its question names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.ordering import position, prior_sum
from meterflow.functions.plan_catalog import plan_attr
from meterflow.operators.conversations import valid_history_turn
from meterflow.operators.questions import tenants_named
from meterflow.session import materialize

# Lines in one part of a context document.
PART_ITEMS = 200
# One task numbers the lines of an owner with up to this many.
OWNER_ITEMS = 50_000

OPENING = ("Money is in rupees and use in units of electricity. What is open is what was billed and not yet paid; less than 0 was paid in advance. "
           "A tenant who isn't here has moved out.")

DEFAULT_PREAMBLE = "Help a landlord with questions on tenants, electricity use and money owed. Use only the figures given here."

_JSON_OPTS = {"ignoreNullFields": "false"}


def _json(c):
    return F.to_json(c, _JSON_OPTS)


def _tenant_line() -> Column:
    """Who it is and where, then what is owed and how it came about, then what is usual for them."""
    return _json(F.struct(
        F.col("name").alias("tenant"), "room", (F.col("status") == "active").alias("here"), F.col("outstanding").alias("open"),
        F.struct("bills", "billed", "paid").alias("so_far"), F.col("avg_units").alias("usual_units"),
        F.struct(F.col("last_bill_date").alias("date"), F.col("last_bill_amount").alias("amount"), F.col("last_bill_status").alias("state")).alias("last_bill")))


def _bill_line() -> Column:
    """What is to pay, and what it is for."""
    return _json(F.struct(F.col("bill_date").alias("date"), F.col("tenant_name").alias("tenant"), "amount", (F.col("amount") - F.col("paid")).alias("open"),
                          F.struct("units", F.col("slab").alias("by_bands"), F.col("pump").alias("shared_pump"), F.col("notes").alias("remark")).alias("for")))


def _month_line(*who: Column) -> Column:
    return _json(F.struct(F.col("ym").alias("month"), *who, "units", "billed", (F.col("billed") - F.col("paid")).alias("open")))


def _items(df: DataFrame, section: int, text: Column, order: Column | None = None, item_id: Column | None = None) -> DataFrame:
    """Lines of a document: they stand by section, then ``order``, then ``item_id``."""
    return df.select("user_id", F.lit(section).alias("section"),
                     (F.lit("") if order is None else order).alias("order"),
                     (F.lit(0) if item_id is None else item_id).cast("long").alias("item_id"), text.alias("text"))


def _numbered(items: DataFrame, owner_items: int) -> tuple[DataFrame, DataFrame]:
    """The items of small and of large owners with their ``place`` in the owner's document.

    Most owners' items are dealt by owner, and so are their parts, which
    then need no second shuffle. Only owners with over ``owner_items`` items are
    numbered by ``position``, which splits them over tasks.
    """
    order = ["section", "order", "item_id"]
    stored = materialize(items)
    # At most one owner for every ``owner_items`` items.
    large = F.broadcast(stored.groupBy(F.col("user_id").alias("__large")).agg(F.count("*").alias("n")).where(F.col("n") > owner_items).select("__large"))
    is_large = F.col("user_id").eqNullSafe(F.col("__large"))
    block = F.struct("section", "order", F.floor(F.col("item_id") / 1000).alias("block"))
    small = stored.join(large, is_large, "left_anti").withColumn("place", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)).cast("long"))
    return small, position(stored.join(large, is_large, "left_semi"), ["user_id"], order, block, "place")


def in_parts(items: DataFrame, headings: list[str], opening: str = "", part_items: int = PART_ITEMS, owner_items: int = OWNER_ITEMS) -> DataFrame:
    """Each owner's items in numbered parts of at most ``part_items`` lines: user_id, part, items, context.

    Every item stands in exactly one part. A part repeats the opening and the
    headings of its own sections, so it can be read alone. No task holds all
    items of an owner with over ``owner_items``.
    """
    small, large = (numbered.withColumn("part", F.floor((F.col("place") - 1) / part_items).cast("long") + 1)
                    .groupBy("user_id", "part").agg(F.sort_array(F.collect_list(F.struct("place", "section", "text"))).alias("lines"))
                    for numbered in _numbered(items, owner_items))
    parts = small.unionByName(large)
    titles = F.array(*[F.lit(h) for h in headings])
    lines = F.transform("lines", lambda line, i: F.when(
        (i > 0) & (F.get("lines", i - 1)["section"] == line["section"]), line["text"])
        .otherwise(F.concat(F.lit("\n"), F.get(titles, line["section"]), F.lit("\n"), line["text"])))
    return parts.select("user_id", "part", F.size("lines").alias("items"),
                        F.concat(F.lit(opening + "\n"), F.array_join(lines, "\n")).alias("context"))


def _totals(stats: DataFrame) -> Column:
    return _json(F.struct("tenants", "active_tenants", "bills", "billed", "paid", "outstanding", "collection_rate"))


def build_owner_context(stats: DataFrame, summary: DataFrame, recent: DataFrame, monthly: DataFrame,
                        tenants: DataFrame, part_items: int = PART_ITEMS) -> DataFrame:
    """Context documents per owner, in parts: totals, newest bills, all tenants, and their months."""
    names = tenants.select("tenant_id", F.col("name").alias("__name"))
    months = monthly.join(names, "tenant_id", "left").withColumn(
        "tenant", F.coalesce("__name", F.col("tenant_id").cast("string")))
    items = (_items(stats, 0, _totals(stats))
             .unionByName(_items(recent, 1, _bill_line(), item_id=F.col("rank")))
             .unionByName(_items(summary, 2, _tenant_line(), item_id=F.col("tenant_id")))
             .unionByName(_items(months, 3, _month_line(F.col("tenant")), F.col("ym"), F.col("tenant_id"))))
    return in_parts(items, ["Totals", "Newest bills", "Tenants", "Month by month"], OPENING, part_items)


def build_legacy_context(settings: DataFrame, tenants: DataFrame, bills: DataFrame, n_bills: int = 40,
                         part_items: int = PART_ITEMS) -> DataFrame:
    """Older layout per owner, in parts: settings, the first ``n_bills`` bills in stored (bill_id) order, all tenants."""
    in_order = Window.partitionBy("user_id").orderBy("bill_id")
    first = bills.withColumn("__rn", F.row_number().over(in_order)).where(F.col("__rn") <= n_bills)
    items = (_items(settings, 0, _json(F.struct(*[c for c in settings.columns if c != "user_id"])))
             .unionByName(_items(first, 1, _json(F.struct(
                 "bill_id", "tenant_id", "bill_date", "units", "fixed_charge", "tax_percent", "pump", "slab", "notes")),
                 item_id=F.col("bill_id")))
             .unionByName(_items(tenants, 2, _json(F.struct(
                 "tenant_id", "name", "room", "property_name", "move_in_date", "move_out_date")), item_id=F.col("tenant_id"))))
    return in_parts(items, ["SETTINGS", "BILLS", "TENANTS"], part_items=part_items)


def build_prompt_context(stats: DataFrame, summary: DataFrame, recent: DataFrame, monthly: DataFrame, most_open: int = 40) -> DataFrame:
    """One document per owner that stays short for any number of tenants.

    It holds the totals, each month's totals over all tenants, the newest bills,
    and the ``most_open`` tenants who owe most.
    """
    months = monthly.groupBy("user_id", "ym").agg(F.sum("billed").alias("billed"), F.sum("paid").alias("paid"), F.sum("units").alias("units"))
    owing = Window.partitionBy("user_id").orderBy(F.col("outstanding").desc(), "tenant_id")
    top = summary.withColumn("rank", F.row_number().over(owing)).where(F.col("rank") <= most_open)
    items = (_items(stats, 0, _totals(stats))
             .unionByName(_items(months, 1, _month_line(), F.col("ym")))
             .unionByName(_items(recent, 2, _bill_line(), item_id=F.col("rank")))
             .unionByName(_items(top, 3, _tenant_line(), item_id=F.col("rank"))))
    lines = items.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("section", "order", "item_id", "text")))["text"].alias("lines"))
    return lines.select("user_id", F.concat(F.lit(OPENING + "\nTotals, then months, newest bills, and the tenants who owe most.\n"),
                                            F.array_join("lines", "\n")).alias("context"))


def tenant_notes(summary: DataFrame, monthly: DataFrame) -> DataFrame:
    """All that the documents hold on each tenant, as one text: tenant_id, note."""
    months = monthly.groupBy("tenant_id").agg(F.sort_array(F.collect_list(F.struct("ym", "user_id", _month_line().alias("text"))))["text"].alias("months"))
    return summary.select("tenant_id", _tenant_line().alias("line")).join(months, "tenant_id", "left").select(
        "tenant_id", F.concat_ws("\n", "line", "months").alias("note"))


def request_history(requests: DataFrame, messages: DataFrame, turns: int = 20, chars: int = 2000) -> DataFrame:
    """Per request: its conversation's turns 1..upto_turn trimmed as the model sees them.

    Turns are numbered within their conversation, and the same pass counts
    the turns up to each request. A request then looks up at most ``turns``
    turns by number, however long its conversation is. Only the turns found
    are joined with their texts.
    """
    said = messages.where(valid_history_turn()).select("conv_id", F.col("turn").cast("long").alias("at"), F.lit(None).cast("long").alias("request_id"))
    asked = requests.select("conv_id", F.col("upto_turn").cast("long").alias("at"), "request_id")
    is_turn = F.col("request_id").isNull()
    counted = prior_sum(said.unionByName(asked), ["conv_id"], ["at", "request_id"], F.floor(F.col("at") / 1000),
                        is_turn.cast("long"), "number", inclusive=True)  # NULL request ids, the turns, sort first
    wanted = counted.where(~is_turn & (F.col("number") > 0)).select(
        "request_id", "conv_id", F.explode(F.sequence(F.greatest(F.lit(1), F.col("number") - turns + 1), F.col("number"))).alias("number"))
    texts = messages.where(valid_history_turn()).select(
        "conv_id", F.col("turn").cast("long").alias("at"), F.struct("role", F.substring("text", 1, chars).alias("content")).alias("said"))
    found = wanted.join(counted.where(is_turn).select("conv_id", "number", "at"), ["conv_id", "number"]).join(texts, ["conv_id", "at"])
    return found.groupBy("request_id").agg(F.sort_array(F.collect_list(F.struct("number", "said")))["said"].alias("history"))


ASKED_HEADING = "\n\nTenants in the question\n"


def reaching_model(classified: DataFrame) -> DataFrame:
    """Requests that reach the model (answered or provider_failed)."""
    return classified.where(F.col("outcome").isin("answered", "provider_failed")).select(
        "request_id", "user_id", "conv_id", "upto_turn", "effective_plan_id")


def _with_named(reach: DataFrame, named: DataFrame) -> DataFrame:
    """Requests with the names and rooms in their questions (NULL without any)."""
    return reach.join(named.select("request_id", "named"), "request_id", "left")


def _asked(reach: DataFrame, known: DataFrame, notes: DataFrame) -> DataFrame:
    """Notes on the tenants meant, found once for all questions of an owner that name the same: user_id, named and the columns of ``notes``."""
    sets = reach.where(F.col("named").isNotNull()).select("user_id", "named").distinct()
    return tenants_named(sets, known).select("user_id", "named", "tenant_id").join(notes, "tenant_id")


def build_chat_requests(reaching: DataFrame, messages: DataFrame, contexts: DataFrame, named: DataFrame, known: DataFrame, notes: DataFrame,
                        preamble: str = DEFAULT_PREAMBLE, temperature: float = 0.25, share: int = 20) -> DataFrame:
    """Model requests for every request that reaches the model (see :func:`reaching_model`).

    The system prompt is the preamble, the owner's short document, and all
    notes on the tenants whose name or room stands in the question (``named``,
    ``known`` and ``notes``), whatever the owner's size.

    Documents are joined last, once for each ``share`` requests of an owner. So
    whole prompts are never shuffled, and a large owner's are put together in many tasks.
    """
    in_order = Window.partitionBy("user_id").orderBy("request_id")
    reach = materialize(_with_named(reaching, named).withColumn("share", F.floor((F.row_number().over(in_order) - 1) / share)))
    asked = _asked(reach, known, notes).groupBy("user_id", "named").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("tenant_id", "note")))["note"], "\n").alias("asked"))
    owners = reach.select("user_id", "share").distinct().join(contexts.select("user_id", "context"), "user_id")
    j = (reach.join(request_history(reach, messages), "request_id", "left").join(asked, ["user_id", "named"], "left")
         .join(owners, ["user_id", "share"], "left"))
    empty_hist = F.array().cast("array<struct<role:string,content:string>>")
    system = F.concat(F.lit(preamble + "\n\n"), F.coalesce("context", F.lit("")), F.coalesce(F.concat(F.lit(ASKED_HEADING), "asked"), F.lit("")))
    return j.select("request_id", "user_id", system.alias("system_prompt"),
                    F.coalesce(F.col("history"), empty_hist).alias("history"),
                    plan_attr(F.col("effective_plan_id"), "max_tokens").cast("int").alias("max_tokens"),
                    F.lit(float(temperature)).alias("temperature"))


def chat_request_sizes(reaching: DataFrame, messages: DataFrame, contexts: DataFrame, named: DataFrame, known: DataFrame, notes: DataFrame,
                       preamble: str = DEFAULT_PREAMBLE) -> DataFrame:
    """Characters of each model request's system prompt and history, from the lengths of their pieces; no prompt is put together."""
    reach = materialize(_with_named(reaching, named))
    size = F.aggregate("history", F.lit(0).cast("long"), lambda total, said: total + F.length(said["content"]))
    history = request_history(reach, messages).select("request_id", size.alias("history"))
    # Each note but the first has a line break before it.
    asked = _asked(reach, known, notes.select("tenant_id", F.length("note").alias("n"))).groupBy("user_id", "named").agg(
        (F.sum(F.col("n") + 1) - 1 + len(ASKED_HEADING)).alias("asked"))
    owner = contexts.select("user_id", F.length("context").alias("n"))
    return (reach.join(history, "request_id", "left").join(asked, ["user_id", "named"], "left").join(owner, "user_id", "left")
            .select("user_id", (len(preamble) + 2 + F.coalesce("n", F.lit(0)) + F.coalesce("asked", F.lit(0))).alias("system"),
                    F.coalesce("history", F.lit(0)).alias("history")))


def context_sizes(tenants: DataFrame, contexts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per owner with tenants or model requests: characters of all context parts, requests, longest history and prompt."""
    prompts = sizes.groupBy("user_id").agg(
        F.count("*").alias("requests"), F.max("history").alias("max_history_chars"),
        F.max(F.col("system") + F.col("history")).alias("max_prompt_chars"))
    whole = contexts.groupBy("user_id").agg(F.sum(F.length("context")).alias("context_chars"))
    return (tenants.select("user_id").distinct().join(prompts, "user_id", "full_outer").join(whole, "user_id", "left")
            .select("user_id", F.coalesce("context_chars", F.lit(0)).cast("long").alias("context_chars"),
                    F.coalesce("requests", F.lit(0)).cast("long").alias("requests"), "max_history_chars", "max_prompt_chars"))
