"""Positions of regular-expression matches, in native Spark expressions.

Spark returns the matched strings but not where they are. The text between
the matches (`split`) and the matches themselves (`regexp_extract_all`)
alternate, so running sums of their lengths give every position. Positions
are code points, ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCH = "array<struct<start:int,end:int,value:string>>"
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"
# Running sums append to an array, which copies it; blocks keep that linear.
_BLOCK = 256


def _running(steps: Column) -> Column:
    """Struct of the total and the sums before each element of one block."""
    zero = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("before"))
    return F.aggregate(
        steps, zero,
        lambda acc, x: F.struct(
            (acc["total"] + x).alias("total"),
            F.array_append(acc["before"], acc["total"]).alias("before")))


def sums_before(steps: Column) -> Column:
    """For each element of a non-empty array<int>, the sum of those before it."""
    blocks = F.transform(
        F.sequence(F.lit(0), ((F.size(steps) - 1) / _BLOCK).cast("int")),
        lambda b: _running(F.slice(steps, b * _BLOCK + 1, F.lit(_BLOCK))))
    bases = _running(F.transform(blocks, lambda b: b["total"]))["before"]
    return F.flatten(F.zip_with(
        blocks, bases, lambda b, base: F.transform(b["before"], lambda x: x + base)))


def with_matches(df: DataFrame, out: str, text: str, pattern: str) -> DataFrame:
    """Add array column `out` with the leftmost non-overlapping matches of `pattern`."""
    found, gaps, steps = f"{out}_found", f"{out}_gaps", f"{out}_steps"
    df = df.withColumn(found, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    df = df.withColumn(
        gaps, F.when(F.size(found) > 0, F.transform(F.split(text, pattern, -1), F.length)))
    df = df.withColumn(
        steps, F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), F.col(found),
                          lambda gap, m: gap + F.length(m)))
    starts = F.zip_with(sums_before(F.col(steps)),
                        F.slice(gaps, F.lit(1), F.size(found)), lambda before, gap: before + gap)
    spans = F.zip_with(starts, F.col(found), lambda s, m: F.struct(
        s.alias("start"), (s + F.length(m)).alias("end"), m.alias("value")))
    return df.withColumn(
        out, F.when(F.size(found) > 0, spans).otherwise(F.array().cast(MATCH))
    ).drop(found, gaps, steps)


def as_spans(matches: Column | str, rank: int, kind: str, score: Column | float = 1.0) -> Column:
    """Matches as spans of one kind; `rank` orders kinds that start together."""
    at = F.lit(score) if isinstance(score, float) else score
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"),
        F.lit(kind).alias("kind"), at.alias("score")))


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that touch none of `others`."""
    return F.filter(spans, lambda s: ~F.exists(
        others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def masked(text: Column, spans: Column) -> Column:
    """The text with every stretch covered by spans replaced by <KIND>.

    Overlapping spans become one stretch, named for the first. `spans` are
    sorted by start.
    """
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    one = lambda start, end, kind: F.array(F.struct(
        start.alias("start"), end.alias("end"), kind.alias("kind")))
    merged = F.aggregate(spans, none, lambda acc, s: F.when(
        (F.size(acc) > 0) & (s["start"] < F.element_at(acc, -1)["end"]),
        F.concat(F.slice(acc, F.lit(1), F.size(acc) - 1), one(
            F.element_at(acc, -1)["start"], F.greatest(F.element_at(acc, -1)["end"], s["end"]),
            F.element_at(acc, -1)["kind"]))
    ).otherwise(F.concat(acc, one(s["start"], s["end"], s["kind"]))))
    starts = F.concat(F.array(F.lit(0)), F.transform(merged, lambda s: s["end"]))
    kept = F.zip_with(starts, merged, lambda start, s: F.concat(
        F.substring(text, start + 1, F.coalesce(s["start"], F.length(text)) - start),
        F.when(s["kind"].isNull(), "").otherwise(F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")))))
    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(kept, ""))
