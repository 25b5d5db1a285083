"""Document fingerprints that show where two versions differ.

A text is a Merkle tree: phrases make up paragraphs, paragraphs sections, and
sections the document. The digest of a node is made from those of its children,
so equal roots mean equal texts, and only branches that differ need to be
looked into to find an edit. A section ends at an empty line, or
after a paragraph whose digest says so; an inserted paragraph therefore
changes its own section and not the ones that follow.

A fingerprint is the tree as text: the root, then each section with its
paragraphs and phrases. Null text counts as empty.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most five words of a sentence, with what follows them.
PHRASE = re.compile(r"(?:[^\s.!?]{1,24}+[^\S\n]*+){1,5}+[.!?\s]*+|[.!?\s]++")
PARAGRAPH = re.compile(r"[^\n]*+\n++|[^\n]++")
_SHOWN = 8  # hex digits of a branch's digest that a fingerprint shows


def _digest(data: str) -> str:
    return xxhash.xxh64_hexdigest(data.encode("utf-8", "surrogatepass"))


def fingerprint(text: str | None) -> str:
    """The tree of a text: root|section>paragraph=phrases,...;section>..."""
    sections, done = [[]], []
    for paragraph in PARAGRAPH.findall(text or ""):
        leaves = [_digest(p) for p in PHRASE.findall(paragraph)]
        node = _digest("".join(leaves))
        sections[-1].append((node, leaves))
        if paragraph.endswith("\n\n") or node[-1] == "0":
            sections.append([])
    for section in filter(None, sections):
        done.append((_digest("".join(node for node, _ in section)), section))
    root = _digest("".join(node for node, _ in done))
    return root + "|" + ";".join(
        node[:_SHOWN] + ">" + ",".join(
            inner[:_SHOWN] + "=" + "".join(leaf[:_SHOWN] for leaf in leaves) for inner, leaves in section)
        for node, section in done)


def _phrases(paragraph: str) -> list[str]:
    leaves = paragraph.partition("=")[2]
    return [leaves[i:i + _SHOWN] for i in range(0, len(leaves), _SHOWN)]


def differing_paragraphs(a: str, b: str) -> tuple[list[tuple[int, str]], list[tuple[int, str]]]:
    """Branches of each fingerprint that the other lacks: paragraph number, from 0, and branch."""
    found = []
    if a == b:
        return [], []
    for own, other in ((a, b), (b, a)):
        sections = Counter(other.partition("|")[2].split(";"))
        lacking, number = [], 0
        for section in filter(None, own.partition("|")[2].split(";")):
            inner = section.partition(">")[2].split(",")
            if sections[section] > 0:
                sections[section] -= 1
            else:
                lacking += enumerate(inner, number)
            number += len(inner)
        found.append(lacking)
    shared = Counter(p for _, p in found[0]) & Counter(p for _, p in found[1])
    out = []
    for lacking in found:
        left = shared.copy()
        out.append([])
        for number, paragraph in lacking:
            if left[paragraph] > 0:
                left[paragraph] -= 1
            else:
                out[-1].append((number, paragraph))
    return out[0], out[1]


def likeness(a: str, b: str) -> float:
    """Share of phrases that two fingerprints have in common, from 0 to 1."""
    if a == b:
        return 1.0
    total = [sum(len(_phrases(p)) for s in f.partition("|")[2].split(";") for p in s.partition(">")[2].split(","))
             for f in (a, b)]
    only_a, only_b = (Counter(x for _, p in part for x in _phrases(p)) for part in differing_paragraphs(a, b))
    apart = sum((only_a - only_b).values()) + sum((only_b - only_a).values())
    return 1 - apart / max(sum(total), 1)


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its key and fingerprint."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(
                [fingerprint(t.as_py()) for t in batch["text"]], pa.string())], ["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(
        run, f"key {kind}, fingerprint string").withColumnRenamed("key", key)
