"""Conversation screening, history trimming, redaction and provider-log analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.ordering import carry_last
from meterflow.functions.text_rules import matched_rules, redact, redaction_counts
from meterflow.functions.timeutil import year_month


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """Chat turns with redelivered copies (same conv_id and turn) removed."""
    return messages.dropDuplicates(["conv_id", "turn"])


def last_user_turn(messages: DataFrame) -> DataFrame:
    """The highest turn with role exactly 'user' per conversation, text unchanged."""
    u = messages.where(F.col("role") == "user")
    return u.groupBy("conv_id").agg(F.max_by(F.struct("turn", "text"), F.col("turn")).alias("m")) \
        .select("conv_id", "m.turn", "m.text")


def valid_history_turn() -> Column:
    return (F.col("role").isin("user", "assistant") & F.col("text").isNotNull() & (F.col("text") != ""))


def trim_history(messages: DataFrame, turns: int = 20, chars: int = 2000) -> DataFrame:
    """Non-empty user and assistant turns, the last ``turns`` per conversation, cut to ``chars`` code points."""
    v = messages.where(valid_history_turn())
    w = Window.partitionBy("conv_id").orderBy(F.col("turn").desc())
    kept = v.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= turns)
    return kept.select("conv_id", "turn", "role", F.substring("text", 1, chars).alias("text"))


def flag_injections(messages: DataFrame, rules=None) -> DataFrame:
    """Per message: whether any injection rule matches, and the matched rule names."""
    r = messages.select("conv_id", "turn", matched_rules(F.col("text"), rules).alias("rules"))
    return r.select("conv_id", "turn", (F.size("rules") > 0).alias("flagged"), "rules")


def screen_conversations(messages: DataFrame, rules=None) -> DataFrame:
    """Per conversation: blocked when its last user turn, untruncated, is flagged.

    One aggregation per conversation finds its last user turn (``max_by``
    ignores the NULL ordering values of other roles), so conversations
    without a user turn keep their row.
    """
    last = messages.groupBy("conv_id").agg(
        F.max_by(F.struct("turn", "text"), F.when(F.col("role") == "user", F.col("turn"))).alias("__m"))
    rules_col = F.when(F.col("__m").isNotNull(), matched_rules(F.col("__m.text"), rules)) \
        .otherwise(F.array().cast("array<string>"))
    return last.select("conv_id", (F.size(rules_col) > 0).alias("blocked"), rules_col.alias("rules"))


def redact_messages(messages: DataFrame, patterns=None) -> DataFrame:
    """Every message with credential-like strings replaced by [REDACTED] (NULL text becomes '')."""
    return messages.select("conv_id", "turn", redact(F.col("text"), patterns).alias("text"))


def secret_exposure_report(messages: DataFrame, patterns=None) -> DataFrame:
    """Per owner and role: messages with a credential-like match and the number of matches."""
    m = messages.select("user_id", "role", redaction_counts(F.col("text"), patterns).alias("__n"))
    return (m.where(F.col("__n") > 0).groupBy("user_id", "role")
            .agg(F.count("*").alias("messages"), F.sum("__n").cast("long").alias("matches")))


def usable_content(body: Column) -> Column:
    """choices[0].message.content when the body parses and it is a non-empty JSON string, else NULL.

    The parser stops after the first JSON value. Wrapped in an object with a
    last field of our own, a body followed by other text fails to parse.
    """
    parsed = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":1}')))
    whole = F.when(F.try_variant_get(parsed, "$.end", "int") == 1, parsed)
    v = F.variant_get(whole, "$.body.choices[0].message.content", "variant")
    content = F.try_variant_get(v, "$", "string")
    return F.when((F.schema_of_variant(v) == "STRING") & (content != ""), content)


def attempt_is_usable(a: Column) -> Column:
    ok_status = (a["status"] >= 200) & (a["status"] <= 299)
    return F.coalesce(ok_status & usable_content(a["body"]).isNotNull(), F.lit(False))


def extract_replies(requests: DataFrame, patterns=None) -> DataFrame:
    """Each request's first usable model reply in attempt order, redacted; NULL when none.

    Attempts are scanned inside the row with higher-order functions, so no
    explode or shuffle is needed.
    """
    tagged = F.transform("attempts", lambda a: F.struct(
        a["attempt"].alias("attempt"),
        F.when((a["status"] >= 200) & (a["status"] <= 299), usable_content(a["body"])).alias("content")))
    first = F.filter(tagged, lambda t: t["content"].isNotNull())
    hit = F.get(first, 0)
    return requests.select("request_id", hit["attempt"].alias("attempt"),
                           F.when(hit.isNotNull(), redact(hit["content"], patterns)).alias("reply"))


def provider_attempt_stats(requests: DataFrame) -> DataFrame:
    """Counts, usable counts and mean latency of model attempts by attempt number and status."""
    a = requests.select(F.explode("attempts").alias("a"))
    return a.groupBy(F.col("a.attempt").alias("attempt"), F.col("a.status").alias("status")).agg(
        F.count("*").alias("attempts"),
        F.count_if(attempt_is_usable(F.col("a"))).alias("usable"),
        F.avg(F.col("a.latency_ms").cast("double")).alias("mean_latency_ms"))


def response_latency_quantiles_approx(requests: DataFrame, plans: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 / p90 / p99 attempt latency per owner plan and month."""
    from meterflow.functions.plan_catalog import FREE
    p = plans.select(F.col("user_id").alias("__o"), "effective_plan_id")
    r = requests.join(p, requests["user_id"] == p["__o"], "left")
    plan = F.when(F.col("user_id").isNotNull(), F.coalesce(F.col("effective_plan_id"), F.lit(FREE)))
    a = (r.select(plan.alias("effective_plan_id"), year_month(F.col("ts")).alias("ym"),
                  F.explode("attempts").alias("a"))
         .where(F.col("a.latency_ms").isNotNull())
         .select("effective_plan_id", "ym", F.col("a.latency_ms").alias("lat")))
    agg = a.groupBy("effective_plan_id", "ym").agg(
        F.count("*").alias("n"), F.percentile_approx("lat", [0.5, 0.9, 0.99], accuracy).alias("__q"))
    return agg.select("effective_plan_id", "ym", "n",
                      F.col("__q")[0].cast("int").alias("p50"), F.col("__q")[1].cast("int").alias("p90"),
                      F.col("__q")[2].cast("int").alias("p99"))


def daily_active_askers_approx(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Requests and approximate distinct signed-in askers per UTC day (HyperLogLog++)."""
    r = requests.where(F.col("user_id").isNotNull()).withColumn("day", F.to_date("ts"))
    return r.groupBy("day").agg(F.count("*").alias("requests"),
                                F.approx_count_distinct("user_id", rsd).alias("askers"))


def question_turns(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Per request, the number of the last user turn among its conversation's turns 1..upto_turn: request_id, conv_id, turn.

    User turns and requests (at turn ``upto_turn``) are ordered together, and
    each request takes the last turn seen. A long conversation is split over
    tasks by turn. Requests without a user turn up to that point get no row.
    """
    turns = messages.where(F.col("role") == "user").select("conv_id", F.col("turn").cast("long").alias("at"), F.lit(None).cast("long").alias("request_id"))
    asked = requests.where(F.col("conv_id").isNotNull()).select("conv_id", F.col("upto_turn").cast("long").alias("at"), "request_id")
    # NULL request ids, the turns, come first where a request stands at the same number.
    seen = carry_last(turns.unionByName(asked), ["conv_id"], ["at", "request_id"], F.floor(F.col("at") / 1000),
                      F.when(F.col("request_id").isNull(), F.col("at")), "turn")
    return seen.where(F.col("request_id").isNotNull() & F.col("turn").isNotNull()).select("request_id", "conv_id", "turn")


def request_last_user_turn(requests: DataFrame, messages: DataFrame, rules=None) -> DataFrame:
    """Per request with a question (see :func:`question_turns`): whether that is an injection, judged once for each message."""
    judged = messages.where(F.col("role") == "user").select("conv_id", "turn", (F.size(matched_rules(F.col("text"), rules)) > 0).alias("blocked"))
    return question_turns(requests, messages).join(judged, ["conv_id", "turn"]).select("request_id", "blocked")
