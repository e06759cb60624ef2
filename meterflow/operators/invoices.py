"""Invoice texts for sending to tenants, from caller-supplied templates."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.timeutil import year_month

# Default invoice templates per invoice language. Placeholders in braces are
# filled per bill; 'both' carries the English and Hindi texts together.
DEFAULT_TEMPLATES = {
    "en": ("Electricity bill {month} for {tenant} (room {room}): {units} units, amount Rs {amount}, "
           "paid Rs {paid}, balance Rs {balance}. Status: {status}. From {owner}."),
    "hi": ("{tenant} (कमरा {room}) का बिजली बिल {month}: {units} यूनिट, राशि Rs {amount}, "
           "जमा Rs {paid}, बकाया Rs {balance}. स्थिति: {status}. {owner}"),
}
DEFAULT_TEMPLATES["both"] = DEFAULT_TEMPLATES["en"] + "\n" + DEFAULT_TEMPLATES["hi"]


def render_invoices(reconciled: DataFrame, tenants: DataFrame, settings: DataFrame,
                    templates: dict[str, str] | None = None, default_lang: str = "both") -> DataFrame:
    """One invoice text per bill, in the owner's ``inv_lang`` (unknown or missing languages use ``default_lang``).

    Templates are a small caller-supplied map, so choosing one is a CASE
    expression rather than a join.
    """
    templates = templates or DEFAULT_TEMPLATES
    if default_lang not in templates:
        default_lang = next(iter(templates))
    t = tenants.select(F.col("tenant_id").alias("__tid"), F.col("name").alias("__tenant"), F.col("room").alias("__room"))
    s = settings.select(F.col("user_id").alias("__sid"), "inv_lang", "display_name")
    j = (reconciled.join(t, reconciled["tenant_id"] == t["__tid"], "left")
         .join(s, reconciled["user_id"] == s["__sid"], "left"))
    lang = F.when(F.col("inv_lang").isin(list(templates)), F.col("inv_lang")).otherwise(F.lit(default_lang))

    def money(c):
        return F.coalesce(F.format_number(c, 2), F.lit("-"))

    fills = {
        "{month}": year_month(F.col("bill_date")),
        "{tenant}": F.coalesce(F.trim(F.col("__tenant")), F.lit("-")),
        "{room}": F.coalesce(F.col("__room"), F.lit("-")),
        "{units}": F.coalesce(F.col("units").cast("string"), F.lit("-")),
        "{amount}": money(F.col("amount")),
        "{paid}": money(F.col("paid")),
        "{balance}": money(F.col("balance")),
        "{status}": F.coalesce(F.col("status"), F.lit("pending")),
        "{owner}": F.coalesce(F.nullif(F.col("display_name"), F.lit("")), F.lit("your landlord")),
    }

    def filled(template: str):
        """Placeholders are replaced in the template alone, never in a name that looks like one."""
        parts = re.split(r"(\{\w+\})", template)
        return F.concat(*[fills.get(part, F.lit(part)) for part in parts])

    text = filled(templates[default_lang])
    for name, template in templates.items():
        text = F.when(lang == name, filled(template)).otherwise(text)
    return j.select("bill_id", "user_id", "tenant_id", lang.alias("inv_lang"), text.alias("invoice_text"))
