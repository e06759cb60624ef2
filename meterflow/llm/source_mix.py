"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should appear the same expected number of times.
The whole part is certain; the fraction is rounded by pivotal sampling: two
documents at a time pass expected words to each other at random until one of
them is decided. Documents are folded in small groups of similar size, each
group leaves one undecided document, and those meet again in the next level
of a reduction tree. A source's word total thus stays within about one
document of its target, though every choice is random.

Everything here is DataFrame code that runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.common import packed, text_key
from meterflow.session import materialize

GROUP = 64
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Each source's target: its weight's part of ``share`` times all sizes, at most ``most`` times its own size.

    ``sizes`` has one row per source with source and source_size. Weights
    repeat over the sources in code point order, NULL last. What a capped
    source can't take is shared among the others by weight until none is
    above its cap. Sources are capped in the order of cap over weight, so one
    running sum finds them all.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    caps = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    ratio = F.col("cap") / F.col("weight")
    in_order = Window.orderBy(ratio, F.col("source").asc_nulls_last())
    left = (F.sum("source_size").over(everything) * float(share)
            - F.coalesce(F.sum("cap").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    rest = F.sum("weight").over(in_order.rowsBetween(0, Window.unboundedFollowing))
    leveled = caps.withColumn("step", F.struct(F.row_number().over(in_order).alias("at"), (left / rest).alias("level")))
    # The first source that stays below its cap sets the level for itself and all after it.
    level = F.min(F.when(F.col("step.level") < ratio, F.col("step"))).over(everything)["level"]
    return leveled.select("source", "source_size",
                          F.least(F.col("cap"), F.coalesce(F.col("weight") * level, F.col("cap"))).alias("target"))


def _uniform(a: Column, b: Column, seed: int) -> Column:
    """A number from 0 to 1 that depends only on the two documents and the seed."""
    return F.shiftrightunsigned(F.xxhash64(a, b, F.lit(seed)), 11) / F.lit(float(1 << 53))


def _pivotal(items: Column, seed: int) -> Column:
    """Fold an array of structs (item, chance) into an array of (item, chance, decided); only the last is undecided.

    Of two documents, one rises and the other falls by the same number of
    expected words, as far as both chances stay between 0 and 1. The odds of
    the two directions leave each document's expected copies as they were.
    """
    def meet(state: Column, new: Column) -> Column:
        a, b = state["open"], new
        words_a, words_b = a["item"]["size"], b["item"]["size"]
        a_up, b_down = (1 - a["chance"]) * words_a, b["chance"] * words_b
        a_down, b_up = a["chance"] * words_a, (1 - b["chance"]) * words_b
        rise, fall = F.least(a_up, b_down), F.least(a_down, b_up)
        rises = _uniform(a["item"], b["item"], seed) * (rise + fall) < fall
        a_decided = F.when(rises, a_up <= b_down).otherwise(a_down <= b_up)
        rest_a = a["chance"] + F.when(rises, rise).otherwise(-fall) / words_a
        rest_b = b["chance"] + F.when(rises, -rise).otherwise(fall) / words_b
        decided = F.struct(F.when(a_decided, a["item"]).otherwise(b["item"]).alias("item"),
                           F.when(rises == a_decided, 1.0).otherwise(0.0).alias("chance"), F.lit(True).alias("decided"))
        stays = F.struct(F.when(a_decided, b["item"]).otherwise(a["item"]).alias("item"),
                         F.when(a_decided, rest_b).otherwise(rest_a).alias("chance"))
        return F.struct(F.concat(state["done"], F.array(decided)).alias("done"), stays.alias("open"))

    first = F.element_at(items, 1)
    none = F.filter(F.array(F.struct(first["item"].alias("item"), F.lit(0.0).alias("chance"), F.lit(True).alias("decided"))),
                    lambda _: F.lit(False))
    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))), F.struct(none.alias("done"), first.alias("open")), meet,
                       lambda s: F.concat(s["done"], F.array(F.struct(s["open"]["item"].alias("item"), s["open"]["chance"].alias("chance"),
                                                                      F.lit(False).alias("decided")))))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 11) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns one row per input row: doc_id, text_key, size (words), source_size,
    target (of its source), copies and taken (copies times size). Reruns
    agree: every draw follows from the documents and ``seed``. A NULL text has
    no words, a NULL source is a source of its own, and a source without
    words has the target 0 and no copies.
    """
    sized = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        text_key(F.col("text")).alias("text_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    # Leaves of the tree: groups of about GROUP documents of similar size, numbered through each source.
    sized = sized.withColumn("band", F.floor(F.log2(F.col("size") + F.lit(1)) * 8).cast("int"))
    bands = sized.groupBy("source", "band").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    bands = bands.withColumn("leaves", F.ceil(F.col("n") / GROUP).cast("long"))
    targets = source_targets(bands.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    before = Window.partitionBy("source").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = materialize(bands.withColumn("first_leaf", F.coalesce(F.sum("leaves").over(before), F.lit(0))).alias("b")
                        .join(targets.alias("t"), F.expr("b.source <=> t.source"))
                        .select("b.source", "band", "leaves", "first_leaf", "source_size", "target"))
    expected = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    rows = (sized.alias("d").join(bands.alias("b"), F.expr("d.source <=> b.source AND d.band = b.band"))
            .select("d.source", "leaves", "first_leaf", F.struct("size", "doc_id", "text_key", "source_size", "target").alias("item"),
                    expected.alias("expected")))
    # A sum of doubles may miss a whole number by its last digits.
    rows = rows.withColumn("whole", F.floor(F.col("expected") + 1e-9)).withColumn(
        "chance", F.greatest(F.col("expected") - F.col("whole"), F.lit(0.0)))
    leaf = F.col("first_leaf") + F.pmod(F.xxhash64("item", F.lit(seed)), F.col("leaves"))
    # Documents without words change no total and need no partner.
    free = F.col("item.size") == 0
    level = rows.filter(~free).select("source", leaf.alias("node"), F.struct("item", "chance").alias("entry"))
    widest = bands.agg(F.max(F.col("first_leaf") + F.col("leaves"))).first()[0] or 0
    parts = [rows.filter(free).select("source", leaf.alias("node"), "item", "chance", F.lit(False).alias("decided"))]
    while True:
        folded = (level.groupBy("source", "node").agg(F.sort_array(F.collect_list("entry"), asc=False).alias("entries"))
                  .select("source", "node", F.explode(_pivotal(F.col("entries"), seed)).alias("e"))
                  .select("source", "node", "e.*"))
        if widest <= 1:
            parts.append(folded)
            break
        folded = materialize(folded)
        parts.append(folded.filter("decided"))
        level = folded.filter("NOT decided").select("source", F.floor(F.col("node") / GROUP).alias("node"),
                                                    F.struct("item", "chance").alias("entry"))
        widest = -(-widest // GROUP)
    rounded = parts[0]
    for part in parts[1:]:
        rounded = rounded.unionByName(part)
    # The last document of a source is rounded on its own.
    extra = F.when(F.col("decided"), F.col("chance") > 0.5).otherwise(
        _uniform(F.col("item"), F.lit(0), seed) < F.col("chance")).cast("long")
    whole = F.floor(F.coalesce(F.col("item.target") / F.nullif(F.col("item.source_size"), F.lit(0)), F.lit(0.0)) + 1e-9)
    return (rounded.select("item.*", (whole + extra).alias("copies"))
            .select("doc_id", "text_key", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def take_copies(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: each document as many times as ``mix`` takes it, with all its columns.

    Repeated rows of one doc_id and text share the largest number of copies decided for them.
    """
    counts = (mix.groupBy("doc_id", "text_key").agg(F.max("copies").cast("int").alias("copies")).filter("copies > 0")
              .select(F.struct("doc_id", "text_key").alias("row"), "copies"))
    return packed(docs).join(counts, "row").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
