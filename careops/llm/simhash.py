"""Near-duplicate documents by SimHash fingerprints.

Each run of a few words is hashed to 64 bits, and a fingerprint bit is set if
more than half of the hashes have it, so similar texts differ in few bits.
Fingerprints within a given distance are linked. To find them without
comparing all pairs, the bits are cut into blocks. Two fingerprints that
differ in at most d bits agree on all but d blocks, so each fingerprint is
filed under every such choice of blocks, and only those filed together are
compared, bit by bit.

Documents with equal fingerprints are one node, so thousands of copies cost
one row. Where many fingerprints share a file, the task links each to one
member of its component instead of listing the pairs. A file too large for one
task, such as that of a template behind much of the corpus, is filed again by
finer blocks, and at last shared out so that each pair still meets in some task.
Null and empty texts have fingerprint zero, which is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.operators.components import connected_components
from careops.llm.keys import with_own_keys
from careops.sources.durable import durable

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Files up to this size compare all members at once.
SMALL_FILE = 8
#: Number of fingerprints above which a file is split.
LARGE_FILE = 1 << 17
#: Most blocks that fingerprints are cut into, beyond the differing bits.
FINEST = 8
MAX_BROADCAST_FILES = 1 << 20
_CELLS = 1 << 21


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text, as an unsigned 64-bit number. White space is ASCII only."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    width = min(size, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(
        starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CELLS // 64):
        part = hashes[at:at + _CELLS // 64].view(np.uint8)
        counts += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 size: int = SHINGLE_WORDS) -> DataFrame:
    """Per document `key` and `bits`, its fingerprint as a signed number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), size) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(bits.view(np.int64))], ["key", "bits"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "key long, bits long")


def block_masks(blocks: int, max_bits: int) -> list[int]:
    """Masks that keep all but `max_bits` of the blocks, as signed numbers."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [int(np.array([sum(c)], np.uint64).view(np.int64)[0])
            for c in combinations(parts, blocks - max_bits)]


def _roots(n: int, a: np.ndarray, b: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
    """Smallest member of each element's component, for links a-b among n elements."""
    roots = np.arange(n) if roots is None else roots
    while True:
        low = np.minimum(roots[a], roots[b])
        if (low == roots[a]).all() and (low == roots[b]).all():
            return roots
        np.minimum.at(roots, roots[a], low)
        np.minimum.at(roots, roots[b], low)
        while (roots[roots] != roots).any():
            roots = roots[roots]


def group_roots(bits: np.ndarray, max_bits: int) -> np.ndarray:
    """Components of the fingerprints of one file, as the index of a member.

    Fingerprints equal outside four neighbouring bits are joined by sorting.
    Only those outside the largest component are then compared with all.
    """
    n = len(bits)
    roots = np.arange(n)
    if max_bits >= 4 and n > 64:
        for i in range(16):
            rest = bits & ~np.uint64(15 << 4 * i)
            order = np.argsort(rest, kind="stable")
            same = np.flatnonzero(rest[order][1:] == rest[order][:-1])
            roots = _roots(n, order[same], order[same + 1], roots)
    alone = np.flatnonzero(roots != np.bincount(roots).argmax()) if n > 64 else np.arange(n)
    step = max(1, _CELLS // n)
    for at in range(0, len(alone), step):
        some = alone[at:at + step]
        near = np.bitwise_count(bits[some][:, None] ^ bits[None, :]) <= max_bits
        i, j = np.nonzero(near)
        roots = _roots(n, some[i], j, roots)
    return roots


def _links(max_bits: int):
    """Links found in files that arrive sorted; a file may span batches."""
    def within(files: np.ndarray, bits: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.r_[True, files[1:] != files[:-1]])
        sizes = np.diff(np.r_[first, len(files)])
        size = np.repeat(sizes, sizes)
        a, b = [], []
        for apart in range(1, SMALL_FILE):
            i = np.flatnonzero((files[apart:] == files[:-apart]) & (size[apart:] <= SMALL_FILE))
            i = i[np.bitwise_count(bits[i] ^ bits[i + apart]) <= max_bits]
            a.append(nodes[i])
            b.append(nodes[i + apart])
        for start, n in zip(first[sizes > SMALL_FILE], sizes[sizes > SMALL_FILE]):
            roots = group_roots(bits[start:start + n], max_bits)
            linked = np.flatnonzero(roots != np.arange(n))
            a.append(nodes[start + linked])
            b.append(nodes[start + roots[linked]])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            new = tuple(batch[c].to_numpy(zero_copy_only=False) for c in ("file", "bits", "node"))
            if new[0][-1] == new[0][0] and (not kept or kept[-1][0][-1] == new[0][0]):
                kept.append(new)  # still inside one file
                continue
            files, bits, nodes = (np.concatenate([k[i] for k in (*kept, new)]) for i in range(3))
            cut = int(np.flatnonzero(files != files[-1])[-1]) + 1
            yield within(files[:cut], bits[:cut].view(np.uint64), nodes[:cut])
            kept = [(files[cut:], bits[cut:], nodes[cut:])]
        if kept:
            files, bits, nodes = (np.concatenate([k[i] for k in kept]) for i in range(3))
            yield within(files, bits.view(np.uint64), nodes)

    return run


def _shared_out(filed: DataFrame, sizes: DataFrame) -> DataFrame:
    """Files cut into parts by hash; each two parts of a file are a new one, so all pairs still meet."""
    part = F.pmod(F.xxhash64("bits"), "parts")
    return filed.join(sizes.select("file", F.ceil(2 * F.col("n") / LARGE_FILE).alias("parts")), "file").select(
        "file", "bits", "node", part.alias("part"), F.explode(F.expr("sequence(0, parts - 1)")).alias("other")).where(
        "part <> other").select(
        F.xxhash64("file", F.least("part", "other"), F.greatest("part", "other")).alias("file"), "bits", "node")


def file_fingerprints(nodes: DataFrame, blocks: int, max_bits: int = MAX_BITS) -> DataFrame:
    """Table (file, bits, node) in which fingerprints of at most `max_bits` differing bits share some file.

    `nodes` has `bits`, each once, and `node`. No file holds many more than `LARGE_FILE` fingerprints.
    """
    masks = F.array(*map(F.lit, block_masks(blocks, max_bits)))
    filed = nodes.select("bits", "node", F.posexplode(masks).alias("choice", "mask")).select(
        F.xxhash64(F.lit(blocks), "choice", F.col("bits").bitwiseAND(F.col("mask"))).alias("file"), "bits", "node")
    large = durable(filed.groupBy("file").agg(F.count("*").alias("n")).where(F.col("n") > LARGE_FILE))
    many = large.count()
    if not many:
        return filed
    if many <= MAX_BROADCAST_FILES:
        large = F.broadcast(large)
    if blocks < max_bits + FINEST:
        crowded = durable(filed.join(large, "file", "left_semi").select("bits", "node").distinct())
        split = file_fingerprints(crowded, min(blocks + 2, max_bits + FINEST), max_bits)
    else:
        split = _shared_out(filed, large)
    return filed.join(large, "file", "left_anti").unionByName(split)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document its key, `bits` and `component_id`.

    component_id is the smallest key that links of at most `max_bits` differing
    bits lead to, the document's own included. Keys are whole numbers; rows that
    repeat a key are kept.
    """
    marked = durable(fingerprints(docs, key, text, size))
    nodes = durable(marked.groupBy("bits").agg(F.min("key").alias("node")))
    # More fingerprints need longer file names, or chance alone fills the files.
    blocks = max_bits + 2
    while nodes.count() >> (64 * (blocks - max_bits) // blocks) > 8:
        blocks += 1
    links = file_fingerprints(nodes, blocks, max_bits).repartition("file").sortWithinPartitions(
        "file", "bits").mapInArrow(_links(max_bits), "a long, b long")
    joined = nodes.join(connected_components(links), "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(joined, "bits").select(F.col("key").alias(key), "bits", "component_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest key of each group of near-duplicates, unchanged.

    Rows that repeat a key or have none come after all others: one of each group
    stays, whatever its key.
    """
    rows = with_own_keys(docs, key)
    first = near_duplicates(rows.select("own", F.col("row")[text].alias("text")), "own", "text", size, max_bits).where(
        "own = component_id")
    return rows.join(first.select("own"), "own", "left_semi").select("row.*")
