"""Phrases whose words stand together more often than their parts would suggest.

Counts live in weighted acyclic automata. A path is a phrase start: the words
that begin at one place of a text, up to the longest phrase or the end of the piece. The
weight of a path is its number of occurrences, and the count of a shorter phrase is the sum
over the range of sorted paths that begin with it, so each place in the corpus is
counted once whatever the phrase length.

1. A task turns its texts, some megabytes at a time, into sorted paths with weights.
2. Paths are dealt by ranges of a hash of their first two words, and the automata of a range
   are united: equal paths become one, and their weights are added. One-word counts are summed
   before they travel, to a range of their own, so a frequent word burdens no task.
3. The frequent phrases are composed with the counts of their parts, to score every cut.

The number of ranges follows the size of the corpus, so the memory of a task doesn't grow with it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careops.sources.durable import durable

SHARD_BYTES = 8 << 20  # text turned into one automaton
RANGE_BYTES = 8 << 20  # text behind one range of paths
_SHARES = 64  # tasks that rank the phrases of one language
_BREAK = b"\xff"  # ends a piece; never part of UTF-8
_CLEAN = bytes.maketrans(b".,;:!?\n\v\f\r\t", _BREAK * 10 + b" ")
_SHARD = "lang string, range long, words binary, paths binary, weights binary"


def _sorted_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words in byte order, and each word's place among them, from 0."""
    coded = words.dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return coded.dictionary.take(pa.array(order)), place[coded.indices.to_numpy()]


def _united(paths: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Paths (one column each) in order, equal ones joined and their weights added."""
    if not paths.size:
        return paths, weights
    base = int(paths.max()) + 1
    key, span = paths[0], base
    for column in paths[1:]:
        if span * base >= 1 << 63:
            key = np.unique(key, return_inverse=True)[1]
            span = int(key.max()) + 1
        key, span = key * base + column, span * base
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return paths[:, order[starts]], np.add.reduceat(weights[order], starts)


def _shards(texts: list[bytes], lang: str, longest: int, ranges: int) -> Iterator[tuple]:
    """The texts' automaton, cut into ranges: rows of words, paths and weights."""
    joined = _BREAK.join(texts).lower().translate(_CLEAN).replace(_BREAK, b" \xff ")
    words, place = _sorted_words(pa.array([_BREAK, *joined.split()], pa.binary()))
    # 0 stands for the end of a piece, which sorts last among the words.
    ids = np.concatenate([(place + 1) % len(words), np.zeros(longest, np.int64)])
    columns = [ids[:-longest]]
    for ahead in range(1, longest):
        columns.append(np.where(columns[-1] > 0, ids[ahead:ahead - longest], 0))
    paths = np.stack(columns)
    paths, weights = _united(paths[:, paths[1] > 0], np.ones(np.count_nonzero(paths[1]), np.int64))
    single = np.bincount(columns[0], minlength=len(words))[1:]
    alone = np.zeros((longest, len(single)), np.int64)
    alone[0] = np.arange(1, len(single) + 1)
    paths, weights = np.concatenate([alone, paths], axis=1), np.concatenate([single, weights])

    texts_of = words.to_pylist()
    digest = np.array([0, *(xxhash.xxh64_intdigest(w) for w in texts_of[:-1])], np.uint64)
    mixed = (digest[paths[0]] * np.uint64(0x9E3779B97F4A7C15)) ^ digest[paths[1]]
    part = ((mixed >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(ranges + 1))
    for number in range(ranges):
        chosen = order[bounds[number]:bounds[number + 1]]
        if len(chosen):
            own = paths[:, chosen]
            used = np.zeros(len(words), bool)
            used[own] = True
            used[0] = False
            short = np.cumsum(used) * used
            yield (lang, number, b" ".join([texts_of[i - 1] for i in np.flatnonzero(used)]),
                   short[own].astype(np.int32).tobytes(), weights[chosen].tobytes())


def _count_shards(longest: int, ranges: int):
    names = ["lang", "range", "words", "paths", "weights"]
    kinds = [pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, texts in held.items():
                for row in _shards(texts, lang, longest, ranges):
                    yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                held[lang].append(text.as_py())
                size += len(held[lang][-1])
                if size >= SHARD_BYTES:
                    yield from flush()
                    held, size = defaultdict(list), 0
        yield from flush()
    return run


def _unite_range(longest: int, least: int):
    """Counts of the phrases in one range that occur often enough; the total of its words has no phrase."""
    def run(shards: pa.Table) -> pa.Table:
        words, paths, weights, known = [], [], [], 0
        for row in shards.select(["words", "paths", "weights"]).to_pylist():
            own = np.frombuffer(row["paths"], np.int32).astype(np.int64).reshape(longest, -1)
            paths.append(np.where(own > 0, own + known, 0))
            weights.append(np.frombuffer(row["weights"], np.int64))
            words += row["words"].split(b" ")
            known = len(words)
        words, place = _sorted_words(pa.array(words, pa.binary()))
        place = np.concatenate([[0], place + 1])
        paths, weights = _united(place[np.concatenate(paths, axis=1)], np.concatenate(weights))
        alone = paths[1] == 0
        found = [(None, 0, int(weights[alone].sum()))]
        texts = [w.decode("utf-8", "replace") for w in words.to_pylist()]
        for size in range(1, longest + 1):
            # Paths that begin with the same words are neighbours: their weights add up to the count.
            chosen = np.flatnonzero(alone if size == 1 else paths[size - 1] > 0)
            own = paths[:size, chosen]
            if own.size:
                starts = np.flatnonzero(np.concatenate([[True], (own[:, 1:] != own[:, :-1]).any(axis=0)]))
                sums = np.add.reduceat(weights[chosen], starts)
                for at in np.flatnonzero(sums >= least):
                    found.append((" ".join(texts[i - 1] for i in own[:, starts[at]]), size, int(sums[at])))
        phrases, sizes, counts = zip(*found)
        return pa.table({
            "lang": pa.array([shards["lang"][0].as_py()] * len(found), pa.string()),
            "phrase": pa.array(phrases, pa.string()), "size": pa.array(sizes, pa.int32()),
            "count": pa.array(counts, pa.int64())})
    return run


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10, text: str = "text",
                  lang: str = "lang") -> DataFrame:
    """Phrases of up to `longest` words with at least `least` occurrences -> lang, phrase, size, count.

    Rows without a phrase hold numbers of words, to be added up for each language.
    """
    if longest < 2:
        raise ValueError("longest must be 2 or more")
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                       F.col(text).cast("string").cast("binary").alias("text")).where("text is not null")
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = rows.mapInArrow(_count_shards(longest, 1 + size // RANGE_BYTES), _SHARD)
    return shards.groupBy("lang", "range").applyInArrow(
        _unite_range(longest, least), "lang string, phrase string, size int, count long")


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, cover: int = 50, top: int = 2000,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The `top` phrases of each language -> lang, rank, phrase, a, l, r, n, score.

    Text is compared with A-Z in lower case. Phrases lie within a piece of text between
    punctuation marks or line ends. A phrase that occurs `a` times is cut where
    1,000,000 a^2 / (l r), rounded down, is lowest; l and r count the two parts. A phrase within a longer
    one that makes up `cover` percent of its occurrences is left out. n counts the language's words.

    Null text holds no words, and null languages count as `und`. Repeated rows count each time. Ties are
    ordered by count, then phrase. Other columns are ignored. An empty table gives no phrases.
    """
    counts = durable(count_phrases(docs, longest, least, text, lang))
    words = counts.where("phrase is null").groupBy("lang").agg(F.sum("count").alias("n"))
    known = counts.where("phrase is not null")
    found = known.where("size > 1").withColumn("words", F.split("phrase", " "))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    inner = found.where("size > 2").select(
        "lang", "words", "count", F.explode(F.expr("sequence(2, size - 1)")).alias("length"), "size").select(
        "lang", "words", "count", "length", F.explode(F.expr("sequence(1, size - length + 1)")).alias("start")).groupBy(
        "lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("count").alias("longer"))
    kept = found.join(inner, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("count") * cover, F.lit(True)))
    cuts = kept.select("lang", "phrase", F.col("count").alias("a"), "words", F.explode(
        F.expr("sequence(1, size - 1)")).alias("cut"), "size").select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"),
        part(F.col("cut") + 1, F.col("size")).alias("rest"))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    wide = {name: F.col(name).cast("decimal(19,0)") for name in "alr"}
    cuts = cuts.withColumns({"square": wide["a"] * wide["a"], "product": wide["l"] * wide["r"]}).withColumn(
        "score", F.expr("(square * 1000000) div product"))
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    # The strongest of each share first, so that no task ranks a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(_SHARES))
    for group in (["lang", share], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("best.score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
