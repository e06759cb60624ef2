"""One name for each property that an owner entered under several spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.text_rules import WS


def folded_name(name: Column) -> Column:
    """The name in lower case, without outer white space and with single spaces inside."""
    single = F.regexp_replace(name, f"{WS}+", " ")
    return F.lower(F.regexp_replace(single, "^ | $", ""))


def property_spellings(tenants: DataFrame) -> DataFrame:
    """Spellings of properties that have several: user_id, property_name, tenants, unified_name.

    The unified name is the spelling that most of the owner's tenants have,
    among equals the first in code point order. NULL names no property.
    """
    spellings = (tenants.where(F.col("property_name").isNotNull()).groupBy("user_id", "property_name")
                 .agg(F.count("*").alias("tenants")).withColumn("__folded", folded_name(F.col("property_name"))))
    chosen = spellings.groupBy("user_id", "__folded").agg(
        F.count("*").alias("__n"), F.min(F.struct(-F.col("tenants"), "property_name"))["property_name"].alias("unified_name"))
    return (spellings.join(chosen.where("__n > 1"), ["user_id", "__folded"])
            .select("user_id", "property_name", "tenants", "unified_name"))


def unify_property_names(tenants: DataFrame, spellings: DataFrame) -> DataFrame:
    """The tenants with each spelling replaced by its unified name."""
    names = spellings.select("user_id", "property_name", "unified_name")
    return (tenants.join(names, ["user_id", "property_name"], "left")
            .withColumn("property_name", F.coalesce("unified_name", "property_name")).select(*tenants.columns))
