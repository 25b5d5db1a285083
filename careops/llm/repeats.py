"""Passages that already stand earlier in the corpus, found by sorting suffixes.

A byte is repeated if some string of `size` bytes that covers it also starts
earlier: in a document with a smaller key, or earlier in the same document.

Suffixes are sorted by bucket-pointer refinement. The identifier of a string
of 2n bytes is made from the identifiers of its halves, the second being that of the
suffix n bytes further on, so each doubling reuses all the work before it.
Equal strings have equal 64-bit identifiers, which spares the global ranking
that a suffix array on one machine would use.

Only a few suffixes need to be sorted. In every string of `size` bytes the
smallest of its short substrings is its anchor, and equal strings have the same anchor
at the same place. Strings that follow each other and share an anchor are
sorted as one, their context:

1. Contexts are put into buckets by their anchor. A bucket with one context
   holds no repeats and is done. Of equal contexts all but the first are repeats.
2. Different contexts in one bucket may still share some of their strings, as
   copies do around an edit. Only these are refined to their single strings.

Each task first settles the repeats among its own documents, so a passage that
stands in a third of all documents sends a few rows from each task. Null text
counts as empty. Keys are whole numbers and must be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careops.llm.keys import with_own_keys
from careops.sources.durable import durable

SIZE = 100
#: Bytes that are sorted at once in a task; longer documents are cut, with overlap.
CHUNK_BYTES = 1 << 21
_PLACE = np.uint64((1 << 24) - 1)
_ONES = np.random.default_rng(11).integers(0, 2 ** 64, 256, np.uint64, endpoint=False)


def _joined(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifiers of strings from those of two parts that cover them."""
    z = first * np.uint64(0x9E3779B97F4A7C15) + later
    z ^= z >> np.uint64(31)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    return z


class Suffixes:
    """Identifiers of the substrings of one chunk of bytes."""

    def __init__(self, data: np.ndarray, size: int):
        self.size, self.half = size, 1 << (size.bit_length() - 1)
        ids, length = _ONES[data], 1
        while length < self.half:
            if 2 * length == self.half:
                self.grams = ids
            ids = _joined(ids[:-length], ids[length:])
            length *= 2
        self.halves = ids

    def strings(self, start: np.ndarray) -> np.ndarray:
        """Identifiers of the strings of `size` bytes at `start`."""
        return _joined(self.halves[start], self.halves[start + self.size - self.half])

    def contexts(self, start: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Identifiers of `n` neighbouring strings at once."""
        ids, spare = n.astype(np.uint64), n + (self.size - 1 - self.half)
        for part in range(4):
            ids = _joined(ids, self.halves[start + spare * part // 3])
        return ids

    def anchors(self) -> np.ndarray:
        """For each string of `size` bytes, the place of its smallest short substring."""
        low = (self.grams & ~_PLACE) | np.arange(len(self.grams), dtype=np.uint64)
        runs, covered = self.size - self.half // 2 + 1, 1
        while covered < runs:
            step = min(covered, runs - covered)
            low = np.minimum(low[:-step], low[step:])
            covered += step
        return (low & _PLACE).astype(np.int64)


def _chunks(batch: pa.RecordBatch, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of documents by rising key, with each piece's document, offset and length."""
    order = np.argsort(batch["key"].to_numpy(), kind="stable")
    texts, rows, offsets, total = [], [], [], 0
    done = lambda: (np.frombuffer(b"".join(texts), np.uint8), np.array(rows), np.array(offsets),
                    np.array([len(t) for t in texts]))
    for i in order.tolist():
        text = batch["text"][i].as_py() or b""
        for at in range(0, max(len(text) - size + 1, 0), CHUNK_BYTES):
            piece = text[at:at + CHUNK_BYTES + size - 1]
            if texts and total + len(piece) > CHUNK_BYTES:
                yield done()
                texts, rows, offsets, total = [], [], [], 0
            texts.append(piece)
            rows.append(i)
            offsets.append(at)
            total += len(piece)
    if texts:
        yield done()


def _contexts(size: int):
    """Rows (bucket, context, key, start, n, copied): n strings from `start` on that share an anchor.

    Repeats among the documents at hand are already marked as copied; they need no bucket.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            for data, rows, offsets, lengths in _chunks(batch, size):
                suffixes = Suffixes(data, size)
                anchor = suffixes.anchors()
                begins = np.cumsum(lengths) - lengths
                for end in (begins + lengths)[:-1].tolist():  # strings that cross documents
                    anchor[end - size + 1:end] = -1
                first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
                n = np.diff(np.r_[first, len(anchor)])
                first, n = first[anchor[first] >= 0], n[anchor[first] >= 0]
                bucket, context = suffixes.grams[anchor[first]], suffixes.contexts(first, n)
                piece = np.searchsorted(begins, first, side="right") - 1
                copied = np.ones(len(first), bool)
                copied[np.unique(context, return_index=True)[1]] = False
                # Neighbouring repeats become one row.
                head = ~copied | np.r_[True, ~copied[:-1] | (piece[1:] != piece[:-1])]
                head = np.flatnonzero(head)
                n = np.add.reduceat(n, head)
                first, piece, copied = first[head], piece[head], copied[head]
                start = first - begins[piece] + offsets[piece]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.where(copied, first, bucket[head].view(np.int64))),
                    pa.array(np.where(copied, 0, context[head].view(np.int64))),
                    pa.array(keys[rows[piece]]), pa.array(start), pa.array(n), pa.array(copied)],
                    ["bucket", "context", "key", "start", "n", "copied"])

    return run


def _strings(size: int):
    """Rows (string, key, start, n, copied) for every string in the given stretches of a document.

    Strings that stand earlier among those of one chunk are already marked as
    copied; n of them follow each other, under an identifier that means nothing.
    """
    def told(pieces: list[np.ndarray], keys: list[int], starts: list[int]) -> pa.RecordBatch:
        lengths = np.array([len(p) for p in pieces])
        n = lengths - size + 1
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        string = Suffixes(np.concatenate(pieces), size).strings(at + np.repeat(np.cumsum(lengths) - lengths, n))
        key, start = np.repeat(keys, n), np.repeat(starts, n) + at
        again = np.ones(len(string), bool)
        again[np.unique(string, return_index=True)[1]] = False
        head = np.flatnonzero(~again | np.r_[True, ~again[:-1] | (key[1:] != key[:-1]) | (start[1:] != start[:-1] + 1)])
        return pa.RecordBatch.from_arrays([
            pa.array(np.where(again[head], head, string[head].view(np.int64))), pa.array(key[head]),
            pa.array(start[head]), pa.array(np.diff(np.r_[head, len(string)])), pa.array(again[head])],
            ["string", "key", "start", "n", "copied"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            pieces, of, starts, total = [], [], [], 0
            for i in np.argsort(keys, kind="stable").tolist():
                text = np.frombuffer(batch["text"][i].as_py(), np.uint8)
                for start, n in sorted((s["start"], s["n"]) for s in batch["stretches"][i].as_py()):
                    pieces.append(text[start:start + n + size - 1])
                    of.append(keys[i])
                    starts.append(start)
                    total += n + size - 1
                    if total > CHUNK_BYTES:
                        yield told(pieces, of, starts)
                        pieces, of, starts, total = [], [], [], 0
            if pieces:
                yield told(pieces, of, starts)

    return run


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SIZE) -> DataFrame:
    """Rows (key, start, n): n strings of `size` bytes from byte `start` on that also start earlier."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    contexts = rows.mapInArrow(
        _contexts(size), "bucket long, context long, key long, start long, n long, copied boolean")
    bucket = Window.partitionBy("bucket")
    last = F.lag("context").over(bucket.orderBy("context", "key", "start"))
    found = durable(contexts.withColumns({
        "again": F.col("copied") | F.coalesce(last == F.col("context"), F.lit(False)),
        "mixed": F.min("context").over(bucket) != F.max("context").over(bucket)}
    ).where("again or mixed").select("key", "start", "n", "again"))
    open_ = found.where("not again").groupBy("key").agg(
        F.collect_list(F.struct("start", "n")).alias("stretches"))
    strings = rows.join(open_, "key").mapInArrow(
        _strings(size), "string long, key long, start long, n long, copied boolean")
    place = F.row_number().over(Window.partitionBy("string").orderBy("key", "start"))
    later = durable(strings.withColumn("place", place).where("copied or place > 1").select("key", "start", "n"))
    return found.where("again").select("key", "start", "n").unionByName(later)


def _kept(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            kept, spans = [], []
            for text, repeats in zip(batch["text"], batch["repeats"]):
                text, runs, rest, at = text.as_py() or b"", [], [], 0
                for start, n in sorted((r["start"], r["n"]) for r in repeats.as_py() or ()):
                    if runs and start <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], start + n + size - 1)
                    else:
                        runs.append({"start": start, "end": start + n + size - 1})
                for run in runs:
                    rest.append(text[at:run["start"]])
                    at = run["end"]
                kept.append(b"".join(rest) + text[at:])
                spans.append(runs)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array([len(t.as_py() or b"") for t in batch["text"]], pa.int64()),
                 pa.array(spans, kind), pa.array(kept, pa.binary())], ["key", "n_bytes", "spans", "kept"])

    return run


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SIZE) -> DataFrame:
    """Per document: key, n_bytes, the removed `spans` (start, end in bytes) and the `kept` bytes.

    Rows that share a key or have none count as later than all others, in any order, so the
    first of two equal rows keeps its text.
    """
    docs = with_own_keys(docs, key).select("own", F.col("row")[key].cast("long").alias("key"), F.col("row")[text].alias("text"))
    repeats = find_repeats(docs, "own", "text", size).groupBy("key").agg(
        F.collect_list(F.struct("start", "n")).alias("repeats")).withColumnRenamed("key", "own")
    rows = docs.select("own", "key", F.col("text").cast("binary").alias("text"))
    return rows.join(repeats, "own", "left").select("key", "text", "repeats").mapInArrow(
        _kept(size), "key long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    ).withColumnRenamed("key", key)
