"""Toxic passages and document scores from a conditional random field.

A linear-chain field with two states tags each word as toxic or not, from the
word and its beginnings and from the state of its neighbours. Labels exist for
whole documents only, so words are labelled first: a word counts as toxic in
a toxic document if it, or a beginning of it, is far more common in toxic
documents than in others. Forward-backward marginals give each word's
probability. A logistic model turns their sum, maximum and share into the
document's score, and runs of likely words are the offending passages.

The field is fitted in numpy, in one task, on a bounded sample of labelled
documents. Long ones take part like others; the chain is cut there into stretches. Every document is scored over its whole text. Null and empty texts
get the score of a document without toxic words.
"""

from __future__ import annotations

import math
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: At most so many documents of each label are fitted, by hash of the key, and no
#: more once they hold so many characters. Every document is scored, whatever its length.
MAX_DOCS_PER_LABEL = 3000
MAX_CHARS_PER_LABEL = 15_000_000
_STRETCH = 8192  # words that follow each other in the fitted chain
WORD = re.compile(r"\w+")
BEGINNINGS = (4, 5, 6, 8)
# How much more common (log odds) and how often at least a toxic feature is.
MIN_LOG_ODDS, MIN_DOCS = 2.5, 5
# Added to a document's length, so that one doubtful word in a short text proves little.
FEW_WORDS = 20
_CACHED_WORDS = 300_000
_BLOCK = 1 << 18
_SIDE_BY_SIDE = 4096  # documents that go through the chain together


def features(word: str) -> list[str]:
    """The word, whole, and its beginnings."""
    return ["=" + word, *(word[:n] for n in BEGINNINGS if len(word) > n)]


def stretches(lengths: np.ndarray) -> np.ndarray:
    """Lengths of the stretches that documents are cut into, in order."""
    number = -(-lengths // _STRETCH)
    out = np.full(number.sum(), _STRETCH)
    some = number > 0
    out[np.cumsum(number)[some] - 1] = (lengths - (number - 1) * _STRETCH)[some]
    return out


@dataclass
class Chain:
    """Documents' words side by side in time: step t holds word t of every document that has one."""

    order: np.ndarray  # documents by falling length
    place: np.ndarray  # position of each word, in document order
    steps: np.ndarray  # where each step begins

    @classmethod
    def of(cls, lengths: np.ndarray) -> Chain:
        order = np.argsort(-lengths, kind="stable")
        longest = int(lengths.max(initial=0))
        active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), side="right")
        steps = np.r_[0, np.cumsum(active)]
        rank = np.empty(len(lengths), np.int64)
        rank[order] = np.arange(len(lengths))
        first = np.cumsum(lengths) - lengths
        time = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        return cls(order, steps[time] + np.repeat(rank, lengths), steps)


def forward_backward(x: np.ndarray, chain: Chain, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of the toxic state from the words up to and including each, and from those after.

    `x` is in time order; `move[i, j]` is the weight of going from state i to j.
    """
    e = np.exp(move)
    ahead, back = x.copy(), np.zeros_like(x)
    s = chain.steps
    for t in range(1, len(s) - 1):
        odds = np.exp(ahead[s[t - 1]:s[t - 1] + s[t + 1] - s[t]])
        ahead[s[t]:s[t + 1]] += np.log((e[0, 1] + e[1, 1] * odds) / (e[0, 0] + e[1, 0] * odds))
    for t in range(len(s) - 3, -1, -1):
        odds = np.exp(x[s[t + 1]:s[t + 2]] + back[s[t + 1]:s[t + 2]])
        back[s[t]:s[t] + len(odds)] = np.log((e[1, 0] + e[1, 1] * odds) / (e[0, 0] + e[0, 1] * odds))
    return ahead, back


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """A fitted field and the logistic model on top of it."""

    weights: dict[str, float]
    bias: float
    move: np.ndarray
    top: np.ndarray

    def word_weight(self, word: str) -> float:
        return float(np.clip(self.bias + sum(self.weights.get(f, 0.0) for f in features(word)), -15, 15))

    def marginals(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability that each word is toxic; `x` are word weights in document order."""
        chain = Chain.of(lengths)
        timed = np.empty_like(x)
        timed[chain.place] = x
        ahead, back = forward_backward(timed, chain, self.move)
        return _sigmoid((ahead + back)[chain.place])

    def scores(self, p: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _sigmoid(summaries(p, lengths) @ self.top)


def summaries(p: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document: 1, log of the expected toxic words, their share, and the likeliest word."""
    document = np.repeat(np.arange(len(lengths)), lengths)
    total = np.bincount(document, p, len(lengths))
    most = np.zeros(len(lengths))
    np.maximum.at(most, document, p)
    return np.c_[np.ones(len(lengths)), np.log1p(total), np.sqrt(total / (lengths + FEW_WORDS)), most]


def fit(texts: list[str | None], toxic: list[int], rounds: int = 40, rate: float = 0.3,
        penalty: float = 5e-5) -> ToxicityModel:
    """Fit the field and the document model on labelled texts."""
    label = np.array(toxic, float)
    number: dict[str, int] = {}
    docs = [np.fromiter((number.setdefault(w, len(number)) for w in WORD.findall((t or "").lower())), np.int32)
            for t in texts]
    lengths = np.array([len(d) for d in docs], np.int64)
    words = np.concatenate([np.zeros(0, np.int32), *docs])
    ids: dict[str, int] = {}
    pairs = np.fromiter((x for w, i in number.items() for f in features(w) for x in (i, ids.setdefault(f, len(ids)))),
                        np.int32).reshape(-1, 2)
    document = np.repeat(np.arange(len(docs), dtype=np.int32), lengths)

    # In how many toxic and other documents each feature occurs.
    begins = np.searchsorted(pairs[:, 0], np.arange(len(number) + 1))
    both = np.zeros((2, len(ids)))
    for d, is_toxic in zip(docs, toxic):
        own = np.unique(d)
        n = begins[own + 1] - begins[own]
        at = np.arange(n.sum()) + np.repeat(begins[own] - np.cumsum(n) + n, n)
        both[int(is_toxic), np.unique(pairs[at, 1])] += 1
    good, bad = both
    n_bad, n_good = max(label.sum(), 1), max(len(docs) - label.sum(), 1)
    odds = np.log((bad + 0.5) / n_bad) - np.log((good + 0.5) / n_good)
    telling = (odds > MIN_LOG_ODDS) & (bad >= MIN_DOCS)
    marked = np.zeros(len(number), bool)
    np.logical_or.at(marked, pairs[:, 0], telling[pairs[:, 1]])
    truth = (marked[words] & (label[document] > 0)).astype(float)

    # Gradient ascent on the likelihood, with steps scaled per weight (Adagrad).
    used = np.flatnonzero(telling | (good >= MIN_DOCS))
    slot = np.full(len(ids), -1)
    slot[used] = np.arange(len(used))
    pairs = np.c_[pairs[:, 0], slot[pairs[:, 1]]][slot[pairs[:, 1]] >= 0]
    chain = Chain.of(stretches(lengths))
    s, place = chain.steps, chain.place
    timed_truth, timed_word = np.empty(len(words)), np.empty(len(words), np.int32)
    timed_truth[place], timed_word[place] = truth, words
    ranges = lambda shift: np.concatenate([np.zeros(0, np.int32), *(
        np.arange(s[t + shift], s[t + shift] + s[t + 2] - s[t + 1], dtype=np.int32) for t in range(len(s) - 2))])
    ahead_of, after = ranges(0), ranges(1)  # neighbouring words
    real = np.array([[((timed_truth[ahead_of] == i) & (timed_truth[after] == j)).sum() for j in (0, 1)] for i in (0, 1)])
    weights, bias, move = np.zeros(len(used)), -2.0, np.zeros((2, 2))
    square = [np.full(len(used), 1e-8), 1e-8, np.full((2, 2), 1e-8)]
    n = max(len(words), 1)
    for _ in range(rounds):
        x = np.clip(bias + np.bincount(pairs[:, 0], weights[pairs[:, 1]], len(number)), -15, 15)[timed_word]
        ahead, back = forward_backward(x, chain, move)
        error = timed_truth - _sigmoid(ahead + back)
        per_word = np.bincount(timed_word, error, len(number))
        slopes = [np.bincount(pairs[:, 1], per_word[pairs[:, 0]], len(used)) - penalty * n * weights / 100,
                  error.sum(), np.zeros((2, 2))]
        expected = np.zeros((2, 2))
        for at in range(0, len(after), _BLOCK):
            own, following = ahead_of[at:at + _BLOCK], after[at:at + _BLOCK]
            here, there = ahead[own], x[following] + back[following]
            joint = np.stack([np.full(len(own), move[0, 0]), there + move[0, 1],
                              here + move[1, 0], here + there + move[1, 1]])
            joint = np.exp(joint - joint.max(0))
            expected += (joint / joint.sum(0)).sum(1).reshape(2, 2)
        slopes[2] = real - expected
        for i, slope in enumerate(slopes):
            square[i] = square[i] + slope ** 2
        weights = weights + rate * slopes[0] / np.sqrt(square[0])
        bias += rate * slopes[1] / math.sqrt(square[1])
        move = np.clip(move + rate * slopes[2] / np.sqrt(square[2]), -4, 4)

    names = np.array(list(ids), object)[used]
    keep = np.abs(weights) > 1e-3
    model = ToxicityModel(dict(zip(names[keep], weights[keep].tolist())), bias, move, np.zeros(4))
    x = np.array([model.word_weight(w) for w in number])[words] if len(words) else np.zeros(0)
    inputs = summaries(model.marginals(x, lengths), lengths)
    top = np.zeros(4)
    for _ in range(50):  # Newton's method, with a small penalty
        p = _sigmoid(inputs @ top)
        slope = inputs.T @ (label - p) - 1e-2 * top
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(4)
        top = top + np.clip(np.linalg.solve(bend, slope), -5, 5)
    model.top = top
    return model


def fit_on_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "toxic", per_label: int = MAX_DOCS_PER_LABEL,
                  chars_per_label: int = MAX_CHARS_PER_LABEL) -> ToxicityModel:
    """Fit on documents of each label, in the order of a hash of the key, up to either bound.

    The document that passes `chars_per_label` still counts, so each label has one at least.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).alias("label"))
    place = F.xxhash64(F.lit(6), key)
    chosen = [known.where(F.col("label") == v).orderBy(place, key).limit(per_label) for v in (0, 1)]
    before = Window.partitionBy("label").orderBy(place, key).rowsBetween(Window.unboundedPreceding, -1)
    rows = docs.select(F.col(key), F.col(text).alias("text")).join(
        F.broadcast(chosen[0].unionByName(chosen[1])), key).withColumn(
        "before", F.coalesce(F.sum(F.length("text")).over(before), F.lit(0))).where(F.col("before") < chars_per_label)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for batch in batches:
            texts += batch["text"].to_pylist()
            toxic += batch["label"].to_pylist()
        model = fit(texts, toxic)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(
            (model.weights, model.bias, model.move, model.top))], pa.binary())], ["model"])

    # The sample is bounded, so one task can hold it.
    fitted = rows.repartition(1).sortWithinPartitions(key).select("text", F.col("label").cast("int")).mapInArrow(
        run, "model binary").first()
    return ToxicityModel(*pickle.loads(fitted.model)) if fitted else fit([], [])


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, score (0 to 1) and the toxic passages (start, end in code points)."""
    return _scored(docs.select(F.col(key).alias("kept"), F.col(text).cast("string").alias("text")), model).withColumnRenamed(
        "kept", key)


def _scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Scores and passages of texts, beside what each row has in `kept`."""
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.bias, model.move, model.top))
    schema = StructType([docs.schema["kept"], *StructType.fromDDL(
        "score double, passages array<struct<start:int,end:int>>")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = ToxicityModel(*shared.value)

        class Weights(dict):
            def __missing__(self, word: str) -> float:
                value = self[word] = field.word_weight(word)
                return value

        known = Weights()
        for batch in (b.slice(at, _SIDE_BY_SIDE) for b in batches for at in range(0, b.num_rows, _SIDE_BY_SIDE)):
            docs = [np.fromiter(map(known.__getitem__, WORD.findall((t.as_py() or "").lower())), float)
                    for t in batch["text"]]
            lengths = np.array([len(d) for d in docs], np.int64)
            x = np.concatenate(docs)
            del docs
            p = field.marginals(x, lengths)
            scores, ends = field.scores(p, lengths), np.cumsum(lengths)
            passages = []
            hit = np.bincount(np.repeat(np.arange(len(lengths)), lengths), p >= 0.5, len(lengths)) > 0
            for i, t in enumerate(batch["text"]):
                runs: list[dict] = []
                if hit[i]:
                    likely = p[ends[i] - lengths[i]:ends[i]] >= 0.5
                    last = -2
                    # Lower-casing can change a text's length, so words are placed in the original.
                    places = [m.span() for m in WORD.finditer(t.as_py())]
                    for j in np.flatnonzero(likely[:len(places)]).tolist():
                        if j == last + 1:
                            runs[-1]["end"] = places[j][1]
                        else:
                            runs.append({"start": places[j][0], "end": places[j][1]})
                        last = j
                passages.append(runs)
            if len(known) > _CACHED_WORDS:
                known.clear()
            yield pa.RecordBatch.from_arrays(
                [batch["kept"], pa.array(scores), pa.array(passages, pa.list_(pa.struct(
                    [("start", pa.int32()), ("end", pa.int32())])))], ["kept", "score", "passages"])

    return docs.mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
               threshold: float = 0.5) -> DataFrame:
    """The documents that score below `threshold`, unchanged; the model is fitted on the labelled ones.

    Each row is judged by its own text, also if it repeats a key or has none.
    """
    rows = docs.select(F.struct("*").alias("kept"), F.col(text).cast("string").alias("text"))
    return _scored(rows, fit_on_sample(docs, labels, key, text)).where(F.col("score") < threshold).select("kept.*")
