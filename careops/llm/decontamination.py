"""Benchmark passages inside documents, found by winnowing.

A passage is a window of 13 consecutive words of a benchmark item, or the
whole of a shorter item. Winnowing hashes every run of a few words and keeps
the smallest hash in each sliding window of such runs. Two texts that share a
passage keep the same hash inside it, so an equi-join of the kept hashes finds
every document that can hold one, without comparing texts. The windows of
those documents then meet the windows of the items word for word.

Words are runs of letters, digits and characters beyond ASCII, with A-Z
lower-cased. Null text has no words. Everything is native Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careops.llm.keys import with_own_keys
from careops.sources.durable import durable

WINDOW = 13
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Benchmark hashes or windows up to this number go to every executor.
MAX_BROADCAST_ROWS = 500_000


def words(text: Column | str) -> Column:
    """The words of a text, in order."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lower, NOT_WORD, -1), "")


def _once(value: Column, use) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _paired(values: Column, apart: int, join) -> Column:
    """Combine each element with the one `apart` places on; the last stay as they are."""
    return _once(values, lambda v: F.zip_with(v, F.slice(v, F.lit(apart + 1), F.size(v)), join))


def fingerprints(tokens: Column, window: int) -> Column:
    """Hashes kept by winnowing: each run of `window` words holds at least one.

    Runs of `size` words (a power of two) are hashed by joining the hashes of
    their halves, and sliding minima are doubled in the same way. No run is longer
    than the window, since a shorter text has no words to fill it.
    """
    size = 1
    while 2 * size <= window and 4 * size <= window + 3:
        size *= 2
    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    apart = 1
    while apart < size:
        hashes = _paired(hashes, apart, lambda a, b: F.xxhash64(a, b))
        apart *= 2
    runs, covered = window - size + 1, 1
    while covered < runs:
        step = min(covered, runs - covered)
        hashes = _paired(hashes, step, lambda a, b: F.least(a, b))
        covered += step
    complete = F.greatest(F.size(tokens) - (window - 1), F.lit(0))
    return F.array_distinct(F.slice(hashes, F.lit(1), complete))


def _passages(tokens: Column, window: int) -> Column:
    """Every run of `window` words with its first word's position, from 0."""
    last = F.size(tokens) - window
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        i.alias("start"), (i + window).alias("end"),
        F.array_join(F.slice(tokens, i + 1, F.lit(window)), " ").alias("passage"))))


def _small(df: DataFrame) -> DataFrame:
    """Broadcast a computed table if it is small; otherwise both sides are shuffled."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per document: key, n_words, n_hit (words inside a passage) and item_ids.

    item_ids are the items with a passage in the document, as sorted text.
    `key` must be unique; items that repeat an id count as one.
    """
    tests = items.select(F.col(item_key).cast("string").alias("item"),
                         words(F.col(item_text)).alias("words")).where(F.size("words") > 0)
    tests = tests.withColumn("window", F.least(F.size("words"), F.lit(WINDOW)))
    # At most 13 different window lengths, whatever the number of items.
    lengths = sorted(r.window for r in tests.select("window").distinct().collect())
    rows = docs.select(F.col(key).alias("key"), words(F.col(text)).alias("words"))
    sized = docs.select(F.col(key).alias("key"), F.size(F.array_remove(
        F.split(F.coalesce(text, F.lit("")), NOT_WORD, -1), "")).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    if not lengths:
        return sized.select(F.col("key").alias(key), "n_words", F.lit(0).cast("long").alias("n_hit"),
                            none.alias("item_ids"))

    marks = durable(tests.select(F.explode(F.flatten(F.array(*(
        F.when(F.col("window") == n, fingerprints(F.col("words"), n)).otherwise(
            F.array().cast("array<bigint>")) for n in lengths)))).alias("mark")).distinct())
    suspects = rows.select("key", F.explode(F.flatten(F.array(*(
        fingerprints(F.col("words"), n) for n in lengths)))).alias("mark")).join(
        _small(marks), "mark", "left_semi").select("key").distinct()

    passages = durable(tests.select("item", F.explode(F.flatten(F.array(*(
        F.coalesce(F.when(F.col("window") == n, _passages(F.col("words"), n)),
                   F.array().cast("array<struct<start:int,end:int,passage:string>>"))
        for n in lengths)))).alias("p")).select("item", "p.passage").distinct())
    known = durable(passages.select("passage").distinct())
    hits = durable(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        suspects, "key", "left_semi").select("key", words("text").alias("words")).select(
        "key", F.explode(F.flatten(F.array(*(
            F.coalesce(_passages(F.col("words"), n),
                       F.array().cast("array<struct<start:int,end:int,passage:string>>"))
            for n in lengths)))).alias("p")).select("key", "p.*").join(
        _small(known), "passage", "left_semi"))
    zero = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("upto"))
    covered = hits.groupBy("key").agg(F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))), zero, lambda a, s: F.struct(
            (a["covered"] + F.greatest(s["end"] - F.greatest(s["start"], a["upto"]), F.lit(0))
             ).alias("covered"),
            F.greatest(a["upto"], s["end"]).alias("upto")))["covered"].cast("long").alias("n_hit"))
    found = hits.select("key", "passage").distinct().join(_small(passages), "passage").groupBy(
        "key").agg(F.array_sort(F.collect_set("item")).alias("item_ids"))
    return sized.join(covered.join(found, "key"), "key", "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty lies inside a benchmark passage."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that are not contaminated by benchmark items, unchanged.

    Every row is judged by its own text, also if it repeats a key or has none.
    """
    rows = with_own_keys(docs, key)
    found = find_passages(rows.select("own", F.col("row")[text].alias("text")), items, key="own").where(
        is_contaminated(F.col("n_hit"), F.col("n_words")))
    return rows.join(found.select("own"), "own", "left_anti").select("row.*")
