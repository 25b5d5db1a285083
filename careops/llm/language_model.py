"""Log-probabilities of documents from a log-bilinear language model.

Every token that occurs often enough to learn from is a unit with vectors of
its own, so the model grows with the corpus; rarer tokens share units by their
endings. The vectors of the two preceding units are added, and their product
with a unit's vector, plus its bias, is its score. Units are dealt to classes,
whose number grows with the vocabulary. A unit's probability is that of its
class, normalised over all classes, times its own within the class. A rare
token's is its unit's times the token's share of that unit.

Vectors are fitted by noise-contrastive estimation: telling real units from
ones drawn at random. All training documents count, each as often as `passes`
says. They are dealt to shards of a fixed size by hash of their key. In each
round a copy of the vectors is fitted to a part of every shard, and Spark averages
the changes, so scores depend neither on the number of tasks nor on that of machines.

Token counts are exact over the whole training set. The count of each token
that is a unit is known to every task; the others meet their documents in a
join. Null text counts as empty and has one token, its end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careops.sources.durable import durable

#: Tokens with this count in the training set have vectors of their own.
OWN_COUNT = 100
#: Least number of units that rarer tokens share.
ENDINGS = 48
VECTOR = 24
#: Random classes told from the real ones of a step, and random units from each real one.
CLASS_NOISE, UNIT_NOISE = 64, 4
ROUNDS = 4
SHARD_TOKENS = 1 << 23  # training tokens that one task learns from, over all rounds of a pass
_STEP = 2048  # tokens learned from at once
_LEARNED = 1 << 17  # tokens whose order is shuffled
_SCORED = 1 << 17  # tokens scored at once
_PIECE_BYTES = 8 << 20  # text split into words at once
END = b" "  # no word holds a space


class Words(NamedTuple):
    """Texts as words between ASCII white space, with A-Z lower-cased."""

    distinct: pa.Array
    place: np.ndarray  # each word's place in `distinct`
    lengths: np.ndarray  # number of words of each text


def split_words(texts: pa.Array) -> Words:
    found = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = found.flatten().dictionary_encode()
    distinct, place = coded.dictionary.cast(pa.binary()), coded.indices.to_numpy().astype(np.int64)
    lengths = pc.list_value_length(found).to_numpy(zero_copy_only=False).astype(np.int64)
    empty = pc.index(distinct, pa.scalar(b"")).as_py()  # what stands between two white spaces
    if empty >= 0:
        real = place != empty
        lengths = np.bincount(np.repeat(np.arange(len(texts)), lengths)[real], minlength=len(texts))
        distinct = pa.concat_arrays([distinct[:empty], distinct[empty + 1:]])
        place = place[real]
        place -= place > empty
    return Words(distinct, place, lengths)


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut so that their texts hold some megabytes, or one long text."""
    for batch in batches:
        upto = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(upto):
            before = upto[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(upto, before + _PIECE_BYTES, "right")))
            yield batch.slice(at, end - at)
            at = end


def ending(tokens: pa.Array, endings: int) -> np.ndarray:
    """Which of the shared units each rare token belongs to: by its last three bytes."""
    if not len(tokens):
        return np.zeros(0, np.int64)
    _, bounds, data = tokens.buffers()
    bounds = np.frombuffer(bounds, np.int32)[tokens.offset:tokens.offset + len(tokens) + 1].astype(np.int64)
    data, value = np.frombuffer(data, np.uint8), np.zeros(len(tokens), np.int64)
    for back in (1, 2, 3):
        at = bounds[1:] - back
        value = np.where(at >= bounds[:-1], value << 8 | data[np.maximum(at, 0)], value)
    return value * 2654435761 % 2 ** 32 % endings


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """Table (token, n) over all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            words = split_words(piece["text"])
            n = np.r_[np.bincount(words.place, minlength=len(words.distinct)), len(piece)]
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([words.distinct, pa.array([END])]), pa.array(n)], ["token", "n"])

    return docs.select(F.col(text).cast("string").alias("text")).mapInArrow(
        run, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


class Units(NamedTuple):
    """What the model tells apart, most frequent first."""

    own: dict[bytes, int]  # tokens that are a unit
    shared: np.ndarray  # units of the endings
    counts: np.ndarray  # smoothed count of each unit
    starts: np.ndarray  # first unit of each class, then the number of units


    def of(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each token's unit, and whether it is the token's own."""
        at = pc.index_in(tokens, value_set=pa.array(list(self.own), pa.binary())).fill_null(-1).to_numpy()
        own = np.fromiter(self.own.values(), np.int64, len(self.own))[at]
        return np.where(at < 0, self.shared[ending(tokens, len(self.shared))], own), at >= 0


def find_units(counts: DataFrame) -> Units:
    """Units and their classes, from a table of token counts."""
    is_own = (F.col("n") >= OWN_COUNT) | (F.col("token") == F.lit(END))
    rows = counts.where(is_own).toArrow()
    own = dict(zip(rows["token"].to_pylist(), rows["n"].to_pylist()))
    own.setdefault(END, 0)
    endings = max(ENDINGS, isqrt(len(own)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(endings)
        for batch in batches:
            total += np.bincount(ending(batch["token"], endings), batch["n"].to_numpy() + 0.5, endings)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(endings)), pa.array(total)], ["ending", "n"])

    rest = counts.where(~is_own).mapInArrow(run, "ending long, n double").groupBy("ending").agg(
        F.sum("n").alias("n")).toArrow()
    rare = np.full(endings, 0.5)  # for tokens not seen in training
    rare[rest["ending"].to_numpy()] += rest["n"].to_numpy()
    tokens_ = sorted(own)
    n = np.r_[[own[t] + 0.5 for t in tokens_], rare]
    order = np.argsort(-n, kind="stable")
    place = np.empty(len(n), np.int64)
    place[order] = np.arange(len(n))
    n = n[order]
    # Classes of equal sums of roots: small ones for frequent units, which are looked up most.
    roots = np.cumsum(np.sqrt(n))
    classes = ((roots - np.sqrt(n) / 2) / roots[-1] * (isqrt(len(n)) + 1)).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, classes[1:] != classes[:-1], True])
    return Units(dict(zip(tokens_, place.tolist())), place[len(tokens_):], n, starts)


def _sequence(units: np.ndarray, lengths: np.ndarray, end: int) -> np.ndarray:
    """The units of texts one after another: for each -1 twice, its words and the end."""
    text_of = np.repeat(np.arange(len(lengths)), lengths)
    out = np.full(len(units) + 3 * len(lengths), -1)
    out[np.arange(len(units)) + 3 * text_of + 2] = units
    out[np.cumsum(lengths + 3) - 1] = end
    return out


def encode(docs: DataFrame, shared, shards: int, parts: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Table (shard, part, place, units) of the documents' units, dealt by hash of the key, in a fixed order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = shared.value
        for piece in _pieces(batches):
            words = split_words(piece["text"])
            found = _sequence(units.of(words.distinct)[0][words.place], words.lengths, units.own[END]).astype(np.int32)
            bounds = np.r_[0, np.cumsum(4 * (words.lengths + 3))].astype(np.int32)
            yield pa.RecordBatch.from_arrays([piece["place"], pa.Array.from_buffers(
                pa.binary(), len(piece), [None, pa.py_buffer(bounds), pa.py_buffer(found)])], ["place", "units"])

    place = F.col("place")
    return docs.select(F.xxhash64(key).alias("place"), F.col(text).cast("string").alias("text")).mapInArrow(
        run, "place long, units binary").select(
        F.pmod(place, F.lit(shards)).cast("int").alias("shard"),
        F.pmod(F.shiftright(place, 32), F.lit(parts)).cast("int").alias("part"), "place", "units").repartitionById(
        shards, "shard").sortWithinPartitions("shard", "place", "units")


class Model:
    """Vectors in one table: of units two back, one back and next, then of classes.

    The last column but one is the bias; the last sums squared slopes, which
    shorten later steps.
    """

    def __init__(self, units: Units, table: np.ndarray | None = None):
        self.n, self.starts = len(units.counts), units.starts
        self.class_of = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        self.upto = np.r_[0, np.cumsum(units.counts)]
        in_class = np.diff(self.upto[self.starts])
        self.class_share = np.log(in_class / in_class.sum()).astype(np.float32)
        self.share = np.log(units.counts / in_class[self.class_of]).astype(np.float32)
        if table is None:
            table = np.random.default_rng(7).normal(
                0, 0.1, (3 * self.n + len(in_class), VECTOR + 2)).astype(np.float32)
            table[:, -2:] = 0, 1e-6
            table[self.n:2 * self.n, -2] = 1
            table[2 * self.n:, -2] = np.r_[self.share, self.class_share]
        self.table = table
        self.slot = np.empty(len(table), np.int64)  # working space

    def ahead(self, far: np.ndarray, near: np.ndarray) -> np.ndarray:
        """What the two preceding units expect; it ends in 1, for the bias."""
        both = self.table.take(far, 0)
        both += self.table.take(self.n + near, 0)
        return both[:, :-1]

    def learn(self, far: np.ndarray, near: np.ndarray, unit: np.ndarray, draws: np.random.Generator,
              rate: float = 0.1) -> None:
        """One step of noise-contrastive estimation, for classes and for units within theirs.

        The units of one class are told from the same random units.
        """
        order = np.argsort(unit, kind="stable")
        far, near, unit = far[order], near[order], unit[order]
        ahead, of = self.ahead(far, near), self.class_of[unit]
        first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
        classes = of[first]
        low, high = self.starts[classes], self.starts[classes + 1]
        drawn = np.searchsorted(self.upto, self.upto[low] + draws.random((UNIT_NOISE, len(low))) * (
            self.upto[high] - self.upto[low]), "right") - 1
        drawn = np.clip(drawn, low, high - 1)
        some = self.class_of[np.clip(np.searchsorted(
            self.upto, draws.random(CLASS_NOISE) * self.upto[-1], "right") - 1, 0, self.n - 1)]
        chance = lambda score: 1 / (1 + np.exp(-score))
        more, many = np.float32(np.log(UNIT_NOISE)), np.float32(np.log(CLASS_NOISE))

        # Real units, each on its own.
        vectors = self.table.take(2 * self.n + unit, 0)[:, :-1]
        error = 1 - chance(np.einsum("ij,ij->i", ahead, vectors) - self.share[unit] - more)
        back, slopes = error[:, None] * vectors, [error[:, None] * ahead]
        # What all units of a class share: its own vector, and random units in it.
        at = np.c_[3 * self.n + classes, 2 * self.n + drawn.T]
        which = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(of)]))
        vectors = self.table.take(at, 0)[:, :, :-1].take(which, 0)
        share = np.c_[self.class_share[classes] + many, self.share[drawn.T] + more].take(which, 0)
        error = -chance(np.einsum("ij,ikj->ik", ahead, vectors) - share)
        error[:, 0] += 1
        back += np.einsum("ik,ikj->ij", error, vectors)
        shared = np.empty((*at.shape, ahead.shape[1]), np.float32)
        for i, (a, b) in enumerate(pairwise([*first.tolist(), len(of)])):
            np.matmul(error[a:b].T, ahead[a:b], out=shared[i])
        slopes.append(shared.reshape(at.size, -1))
        # Random classes.
        vectors = self.table.take(3 * self.n + some, 0)[:, :-1]
        less = -vectors  # the bias takes in the share, as `ahead` ends in 1
        less[:, -1] += self.class_share[some] + many
        error = ahead @ less.T
        np.exp(error, out=error)
        error += 1
        np.divide(-1, error, out=error)
        back += error @ vectors
        back[:, -1] = 0
        slopes += [error.T @ ahead, back, back]
        rows, slopes = self._summed(
            np.concatenate([2 * self.n + unit, at.ravel(), 3 * self.n + some, far, self.n + near]),
            np.concatenate(slopes))
        changed = self.table.take(rows, 0)
        changed[:, -1] += np.einsum("ij,ij->i", slopes, slopes) / slopes.shape[1]
        slopes *= rate / np.sqrt(changed[:, -1:])
        changed[:, :-1] += slopes
        self.table[rows] = changed

    def _summed(self, rows: np.ndarray, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row once, with the sum of its slopes."""
        every, width = np.arange(len(rows)), slopes.shape[1]
        self.slot[rows] = every
        once = rows[self.slot[rows] == every]
        self.slot[once] = every[:len(once)]
        cells, sums = self.slot[rows][:, None] * width + np.arange(width), np.zeros(len(once) * width, np.float32)
        np.add.at(sums, cells.ravel(), slopes.ravel())  # on plain numbers, this is much faster than on rows
        return once, sums.reshape(-1, width)

    def log_probability(self, far: np.ndarray, near: np.ndarray, unit: np.ndarray) -> np.ndarray:
        """Natural logarithm of each unit's probability after the two before it."""
        out = np.empty(len(unit), np.float32)
        classes = self.table[3 * self.n:, :-1]
        # Classes are normalised once for each pair of preceding units.
        coded = pa.array(far * self.n + near).dictionary_encode()
        pair_of, pairs = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        over_classes = np.empty(len(pairs), np.float32)
        for i in range(0, len(pairs), _SCORED):
            over_classes[i:i + _SCORED] = _log_sums(self.ahead(*np.divmod(pairs[i:i + _SCORED], self.n)), classes)
        # In the order of classes, so that each one's units are compared at once.
        order = np.argsort(self.class_of[unit].astype(np.min_scalar_type(len(classes))), kind="stable")
        for some in np.array_split(order, -(-len(order) // _SCORED)) if len(order) else ():
            own, ahead = unit[some], self.ahead(far[some], near[some])
            of = self.class_of[own]
            found = np.einsum("ij,ij->i", ahead, classes.take(of, 0)) - over_classes[pair_of[some]]
            edges = np.flatnonzero(np.r_[True, of[1:] != of[:-1], True])
            for a, b in zip(edges, edges[1:]):
                first, last = self.starts[of[a]], self.starts[of[a] + 1]
                if last - first > 1:
                    vectors = self.table[2 * self.n + first:2 * self.n + last, :-1]
                    found[a:b] += np.einsum("ij,ij->i", ahead[a:b], vectors.take(own[a:b] - first, 0)) - _log_sums(
                        ahead[a:b], vectors)
            out[some] = found
        return out


def _log_sums(ahead: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Logarithm of each row's sum, over all vectors, of the exponentials of their products."""
    vectors = np.ascontiguousarray(vectors.T)
    out, ones, step = np.empty(len(ahead), np.float32), np.ones(vectors.shape[1], np.float32), max(
        1, (1 << 17) // vectors.shape[1])
    for i in range(0, len(ahead), step):
        part = slice(i, i + step)
        scores = ahead[part] @ vectors
        with np.errstate(over="ignore", divide="ignore"):
            out[part] = np.log(np.exp(scores, out=scores) @ ones)  # a product sums faster
        if not np.isfinite(out[part]).all():  # too great or too small for a plain sum
            scores = ahead[part] @ vectors
            top = scores.max(1, keepdims=True)
            out[part] = top[:, 0] + np.log(np.exp(scores - top).sum(1))
    return out


_BLOCK = 4096


def _learned_together(texts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Texts joined until they hold enough tokens."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= _LEARNED:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def train(encoded: DataFrame, units: Units, shared, parts: int, passes: int) -> np.ndarray:
    """The model's table, fitted to all encoded documents, one part of them in each round.

    A row changes by the mean over the shards that met it.
    """
    context, end = encoded.sparkSession.sparkContext, units.own[END]
    table = Model(units).table
    width = table.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((shard, np.frombuffer(text.as_py(), np.int32).astype(np.int64))
                for batch in batches for shard, text in zip(batch["shard"].to_pylist(), batch["units"]))
        for shard, texts in groupby(rows, lambda row: row[0]):
            model, draws = Model(shared.value, sent.value.copy()), np.random.default_rng(shard)
            for c in _learned_together(text for _, text in texts):
                at = np.flatnonzero(c >= 0)
                c = np.where(c < 0, end, c)
                for some in np.array_split(draws.permutation(at), -(-len(at) // _STEP)):
                    model.learn(c[some - 2], c[some - 1], c[some], draws)
            met = np.flatnonzero(model.table[:, -1] != sent.value[:, -1])
            for rows_ in np.split(met, np.flatnonzero(np.diff(met // _BLOCK)) + 1):
                if len(rows_):
                    change = model.table[rows_] - sent.value[rows_]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([rows_[0] // _BLOCK]), pa.array([shard], pa.int32()),
                        *(pa.array([part.tobytes()], pa.binary()) for part in (
                            (rows_ % _BLOCK).astype(np.int16), change[:, :-1].astype(np.float16), change[:, -1]))],
                        ["block", "shard", "rows", "vectors", "squares"])

    def mean(changes: pa.Table) -> pa.Table:
        total, times = np.zeros((_BLOCK, width), np.float32), np.zeros((_BLOCK, 1), np.float32)
        for row in changes.sort_by("shard").to_pylist():
            at = np.frombuffer(row["rows"], np.int16)
            total[at, :-1] += np.frombuffer(row["vectors"], np.float16).reshape(-1, width - 1)
            total[at, -1] += np.frombuffer(row["squares"], np.float32)
            times[at] += 1
        return pa.table({"block": changes["block"][:1], "change": pa.array(
            [(total / np.maximum(times, 1)).tobytes()], pa.binary())})

    for step in range(parts * passes):
        sent = context.broadcast(table)
        changes = encoded.where(F.col("part") == step % parts).select("shard", "units").mapInArrow(
            run, "block long, shard int, rows binary, vectors binary, squares binary").groupBy("block").applyInArrow(
            mean, "block long, change binary").toArrow()
        table = table.copy()
        for block, change in zip(changes["block"].to_pylist(), changes["change"]):
            rows = table[block * _BLOCK:(block + 1) * _BLOCK]
            rows += np.frombuffer(change.as_py(), np.float32).reshape(-1, width)[:len(rows)]
        sent.unpersist()
    return table


def score_documents(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text",
                    passes: int = 1) -> DataFrame:
    """Per document: key, n_tokens, n_known, train_tokens, base_score and score.

    `training` tells which documents the model learns from. base_score is the
    smoothed frequency of each token regardless of its neighbours; score is the
    model's. Both are sums of log10-probabilities over the document. `key` must
    be unique.
    """
    learned = docs.where(training)
    counts = durable(count_tokens(learned, text))
    all_tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    units = find_units(counts)
    shared = docs.sparkSession.sparkContext.broadcast(units)
    encoded = durable(encode(learned, shared, 1 + all_tokens // SHARD_TOKENS, ROUNDS, key, text))
    table = train(encoded, units, shared, ROUNDS, passes)
    return _score(docs, counts, units, shared, table, all_tokens, kinds, key, text)


def _score(docs: DataFrame, counts: DataFrame, units: Units, shared, table: np.ndarray,
           all_tokens: int, kinds: int, key: str, text: str) -> DataFrame:
    fitted = docs.sparkSession.sparkContext.broadcast(table)
    end, log_size = units.own[END], float(np.log10(all_tokens + 0.5 * (kinds + 1)))
    kind = docs.schema[key].dataType.simpleString()
    columns = ["key", "token", "times", "n_tokens", "n_known", "logs", "context"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = shared.value
        model, logs = Model(units, fitted.value), np.log10(units.counts)
        for piece in _pieces(batches):
            words, m = split_words(piece["text"]), len(piece)
            unit_of, is_own = units.of(words.distinct)
            unit, own = unit_of[words.place], is_own[words.place]
            text_of = np.repeat(np.arange(m), words.lengths)
            # Rare tokens meet their counts in a join, once for each document.
            kinds_ = max(len(words.distinct), 1)
            rare, times = np.unique((text_of * kinds_ + words.place)[~own], return_counts=True)
            # log10-probabilities of units, less those of their counts
            c = _sequence(unit, words.lengths, end)
            at = np.flatnonzero(c >= 0)
            first = np.flatnonzero(c[at - 1] < 0)
            c = np.where(c < 0, end, c)
            value = model.log_probability(c[at - 2], c[at - 1], c[at]) / np.log(10) - logs[c[at]]
            sums = (words.lengths + 1, np.bincount(text_of, own, m).astype(np.int64) + (all_tokens > 0),
                    np.bincount(text_of, np.where(own, logs[unit], 0), m) + logs[end], np.add.reduceat(value, first))
            # A document's own row has a token that no text can hold.
            yield pa.RecordBatch.from_arrays([
                piece["key"].take(pa.array(np.r_[rare // kinds_, np.arange(m)])),
                pa.concat_arrays([words.distinct.take(pa.array(rare % kinds_)), pa.array([b" %d" % i for i in range(m)])]),
                pa.concat_arrays([pa.array(times.astype(np.int32)), pa.nulls(m, pa.int32())]),
                *(pa.concat_arrays([pa.nulls(len(rare), v.type), v]) for v in map(pa.array, sums))], columns)

    parts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(
        run, f"key {kind}, token binary, times int, n_tokens long, n_known long, logs double, context double")
    n = F.coalesce("n", F.lit(0))
    sums = parts.join(counts, "token", "left").groupBy("key").agg(
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.coalesce(F.sum(F.when(n > 0, F.col("times"))), F.lit(0))).alias("n_known"),
        (F.sum("logs") + F.coalesce(F.sum(F.col("times") * F.log10(n + 0.5)), F.lit(0.0))).alias("logs"),
        F.sum("context").alias("context"))
    return sums.select(
        F.col("key").alias(key), "n_tokens", "n_known", F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * log_size).alias("base_score"),
        (F.col("logs") + F.col("context")).alias("score"))
