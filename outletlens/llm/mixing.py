"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times it is to be taken.  Among all rates that give
each source its target number of words, those closest to 1 in relative entropy are
``min(most, exp(tilt * size))`` with one tilt per source, the solution of a convex dual problem.
Newton steps find the tilts of all sources at once from sums over the documents; the rates are
then rounded to whole copies so that rounding errors cancel out.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletlens.llm.corpus import WORD_PATTERN, stored

STEPS_AT_MOST = 60
TOLERANCE = 1e-4
ROUNDED_TOGETHER = 2000


def source_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Each source's target words: weights repeat over the sources in code-point order, null last.

    A target stops at ``most`` times the source's words; what is over goes to the other sources
    by weight until none is above its limit.  ``sources`` has one row per source, so these
    windows order sources, never documents.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    # In the order of limit by weight, sources are at their limit up to some place, and behind
    # it all get the same level by weight: the highest level that its own source can take.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    words_left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    return (sources.withColumn("weight", weight)
            .withColumn("limit", most * F.col("source_size").cast("double"))
            .withColumn("level", words_left / F.sum("weight").over(later))
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                                              F.col("level"))).over(every))
            .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")))
            .drop("weight", "limit", "level"))


def rate(most: float) -> F.Column:
    return F.least(F.lit(float(most)), F.exp(F.least(F.lit(50.0), F.col("tilt") * F.col("size") / F.col("mean"))))


def solve_tilts(sizes: DataFrame, sources: DataFrame, most: float) -> DataFrame:
    """``sources`` with the ``tilt`` that meets each target.

    ``sizes`` counts (``n``) the documents of each source and size.  A step is one aggregation
    over it; a Newton step that leaves the bracket known so far is replaced by halving, or by
    doubling while the bracket is open.
    """
    none = F.lit(None).cast("double")
    now = stored(sources.withColumns({"tilt": F.lit(0.0), "low": none, "high": none, "off": F.lit(1.0)}))
    words = F.col("n") * F.col("size") * rate(most)
    slope = F.when(rate(most) < most, words * F.col("size") / F.col("mean")).otherwise(0.0)
    for _ in range(STEPS_AT_MOST):
        sums = sizes.join(now.where(f"off > {TOLERANCE}"), "key").groupBy("key").agg(
            F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        over = F.col("words") > F.col("target")
        newton = F.col("tilt") - (F.col("words") - F.col("target")) / F.nullif("slope", F.lit(0.0))
        apart = F.when(F.col("low").isNull() | F.col("high").isNull(),
                       F.col("tilt") + F.when(over, -1.0).otherwise(1.0) * (1 + F.abs("tilt"))
                       ).otherwise((F.col("low") + F.col("high")) / 2)
        inside = ((newton > F.coalesce("low", F.lit(float("-inf"))))
                  & (newton < F.coalesce("high", F.lit(float("inf"))))
                  & (F.abs(newton - F.col("tilt")) <= 2 * (1 + F.abs("tilt"))))
        now = stored(
            now.join(sums, "key", "left")
            .withColumn("off", F.coalesce(F.abs(F.col("words") - F.col("target")) / F.col("target"), F.lit(0.0)))
            .withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("low", F.when(~over, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("tilt", F.when(F.col("off") <= TOLERANCE, F.col("tilt"))
                        .when(inside, newton).otherwise(apart))
            .drop("words", "slope"))
        if now.where(f"off > {TOLERANCE}").isEmpty():
            break
    return now.drop("low", "high", "off")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Every document with its size in words, its source's size and target, its rate and copies.

    The sources share the words of all documents by ``weights`` (see ``source_targets``), and
    no document is taken more than ``most`` times.  Copies are whole, so a source's words come
    as near to its target as its shortest documents allow.

    Null and empty texts have size 0 and no copies.  A null source is a source of its own.
    Equal rows are separate documents.  The same documents always give the same copies.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sized = stored(docs.select("doc_id", "source", key.alias("key"), F.coalesce(
        F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")))
    sizes = stored(sized.groupBy("key", "source", "size").agg(F.count("*").alias("n")))
    sources = sizes.groupBy("key", "source").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("documents"),
        (F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"))
    tilts = solve_tilts(sizes.where("size > 0").drop("source"), source_targets(sources, weights, most), most)

    def round_rates(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id"], ascending=[False, True])
        owed, copies = 0.0, []
        for size, wanted in zip(group["size"], group["rate"]):
            owed += size * wanted
            copies.append(min(most, max(0, round(owed / size))) if size else 0)
            owed -= size * copies[-1]
        return group.assign(copies=copies).drop(columns=["key", "cell"])

    # Long documents come first, so that shorter ones can make up for their rounding.
    rated = sized.drop("source").join(tilts.drop("source"), "key").select(
        "doc_id", "key", "size", "source_size", "target", F.when(F.col("size") > 0, rate(most)).otherwise(0.0).alias("rate"),
        F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("documents") / ROUNDED_TOGETHER)).alias("cell"))
    kind = dict(docs.dtypes)["doc_id"]
    return rated.groupBy("key", "cell").applyInPandas(
        round_rates, f"doc_id {kind}, size long, source_size long, target double, rate double, copies int")
