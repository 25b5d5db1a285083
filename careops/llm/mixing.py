"""Mixing sources to target weights.

A corpus in its natural proportions lets its largest source dominate. The
weight of a source is its share of tokens raised to an exponent between 0 (all
sources equal) and 1 (natural shares), then normalised. The exponent is found by
repeated subdivision: the largest that reaches a target entropy of the weights, or
the smallest at which no source is repeated more often than a limit allows,
whichever is larger.

Weights become documents by permutation. A hash gives each document its place
in its source's order, and the leading bits of the hash its block. A source is
read in whole passes; the rest of its budget is filled block by block, and the
last block document by document. Without a stated budget, the budget is the
smallest that drops no document.

Null is a source like any other. Documents without words cost nothing.
Everything is native Spark expressions; only one row per source or block is
summed across documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from careops.sources.durable import durable

TARGET_ENTROPY = 0.95  # share of the entropy of equal weights
MAX_REPEATS = 4.0
BLOCKS = 4096  # per source
SEED = 20
#: Source weights up to this number of sources are sent to every executor.
MAX_BROADCAST_SOURCES = 200_000


def n_tokens(text: Column | str) -> Column:
    """Words between white space."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long")


def _entropies(shares: DataFrame, low: float, high: float, steps: int = 16) -> list:
    """Entropy of the weights at `steps` + 1 exponents between two."""
    grid = [low + (high - low) * i / steps for i in range(steps + 1)]
    at = shares.select(F.col("share"), F.explode(F.array(*map(F.lit, grid))).alias("exponent"))
    power = F.pow("share", "exponent")
    return at.groupBy("exponent").agg(
        F.sum(power).alias("total"),
        F.sum(power * F.col("exponent") * F.log("share")).alias("logs")).select(
        "exponent", (F.log("total") - F.col("logs") / F.col("total")).alias("entropy")).orderBy(
        "exponent").collect()


def find_exponent(shares: DataFrame, target: float, repeats: float) -> float:
    """The exponent for table `shares` (column share, positive, summing to 1)."""
    size = shares.agg(F.count("*").alias("n"), F.min("share").alias("low"),
                      F.max("share").alias("high")).first()
    if size.n < 2:
        return 1.0
    goal = target * math.log(size.n)
    low, high = 0.0, 1.0
    for _ in range(5):
        rows = _entropies(shares, low, high)
        enough = [r.exponent for r in rows if r.entropy >= goal]
        if not enough or enough[-1] == high:
            low = high if enough else low
            break
        low, high = enough[-1], min(r.exponent for r in rows if r.exponent > enough[-1])
    # The largest source is read once, so a source repeats (high / share) ** (1 - exponent) times.
    spread = math.log(size.high / size.low)
    limit = 1 - math.log(repeats) / spread if spread > 0 else 0.0
    return max(low, limit, 0.0)


def source_plan(docs: DataFrame, target: float = TARGET_ENTROPY, repeats: float = MAX_REPEATS,
                budget: float | None = None) -> DataFrame:
    """Per source: tokens, weight, whole passes, and where the last pass ends.

    `docs` has source, tokens and place (a hash).
    """
    blocks = durable(docs.groupBy("source", _block("place").alias("block")).agg(
        F.sum("tokens").alias("tokens")))
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    total = totals.agg(F.sum("tokens")).first()[0] or 0
    shares = durable(totals.withColumn("share", F.col("tokens") / F.lit(max(total, 1))))
    counted = shares.where("share > 0")
    exponent = find_exponent(counted, target, repeats)
    sums = counted.agg(F.sum(F.pow("share", F.lit(exponent))).alias("z"), F.max("share").alias("top")).first()
    z, top = sums.z or 1.0, sums.top or 1.0
    size = budget if budget is not None else total * top ** (1 - exponent) * z
    # Rounded, so that the largest source is read exactly once.
    passes = F.round(F.pow("share", F.lit(exponent)) / z * size / F.col("tokens"), 9)
    plan = shares.withColumn("passes", F.when(F.col("share") > 0, passes).otherwise(1.0)).select(
        "source", "tokens", F.when(F.col("share") > 0, F.pow("share", F.lit(exponent)) / z).otherwise(
            0.0).alias("weight"), F.floor("passes").cast("int").alias("whole"),
        ((F.col("passes") - F.floor("passes")) * F.col("tokens")).alias("rest"))
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("block")) - F.col("tokens")
    reached = blocks.withColumn("before", before).alias("b").join(
        plan.alias("p"), F.col("b.source").eqNullSafe(F.col("p.source"))).where(
        (F.col("before") <= F.col("rest")) & (F.col("before") + F.col("b.tokens") > F.col("rest"))
    ).select("b.source", "block", (F.col("rest") - F.col("before")).alias("left"))
    inside = docs.alias("d").join(_small(reached).alias("r"), F.col("d.source").eqNullSafe(
        F.col("r.source")) & (_block("d.place") == F.col("r.block"))).select(
        "d.source", "place", "left", F.sum("tokens").over(
            Window.partitionBy("d.source", "block").orderBy("place")).alias("upto"))
    ends = reached.select("source", F.col("block").alias("last_block")).alias("r").join(
        inside.where("upto <= left").groupBy("source").agg(F.max("place").alias("last_place")).alias("i"),
        F.col("r.source").eqNullSafe(F.col("i.source")), "left").select(
        "r.source", "last_block", "last_place")
    return durable(plan.alias("p").join(
        ends.alias("e"), F.col("p.source").eqNullSafe(F.col("e.source")), "left").select(
        "p.*", "last_block", "last_place"))


def _block(place: str) -> Column:
    return F.shiftrightunsigned(F.col(place), 64 - BLOCKS.bit_length() + 1)


def _small(plan: DataFrame) -> DataFrame:
    return F.broadcast(plan) if plan.count() <= MAX_BROADCAST_SOURCES else plan


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                target: float = TARGET_ENTROPY, repeats: float = MAX_REPEATS,
                budget: float | None = None) -> DataFrame:
    """All columns of `docs` with mix_copy, mix_weight and mix_order added.

    A document appears once for each pass that reads it (mix_copy 1, 2, ...).
    Sorting by mix_order gives the training order, with sources interleaved.
    Columns of `docs` with these three names are replaced.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"),
                       F.xxhash64(F.lit(SEED), F.col(key)).alias("place"))
    plan = source_plan(docs.select(
        F.col(source).alias("source"), n_tokens(F.col(text)).alias("tokens"),
        F.xxhash64(F.lit(SEED), F.col(key)).alias("place")), target, repeats, budget)
    joined = rows.join(_small(plan).alias("p"), rows["source"].eqNullSafe(F.col("p.source")))
    in_rest = (_block("place") < F.col("last_block")) | (
        (_block("place") == F.col("last_block")) & (F.col("place") <= F.col("last_place")))
    copies = F.col("whole") + F.coalesce(in_rest.cast("int"), F.lit(0))
    added = {"mix_copy": F.col("copy"), "mix_weight": F.col("weight"),
             "mix_order": F.xxhash64(F.lit(SEED + 1), "copy", "place")}
    return joined.where(copies > 0).select(
        "row", "weight", "place", F.explode(F.sequence(F.lit(1), copies)).alias("copy")).select(
        *(F.col("row")[c].alias(c) for c in docs.columns if c not in added),
        *(value.alias(name) for name, value in added.items()))
