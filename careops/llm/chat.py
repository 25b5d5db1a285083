r"""Conversations as training text, with the parts a model should learn to write.

A template is any function from turns, pairs of role and text, to one string. Nothing
is known of how it works, so it is given one turn more at a time, and consecutive
outputs are compared: what a turn adds is its span. Two probes that differ in a single
character show where in the span the text itself stands. A template that changes what it
wrote for earlier turns is found out the same way: those turns are marked, and the texts
are located again in the final output.

`bracketed`, the default template, writes

    [INST] user's text [/INST] assistant's text </s>[ROLE] other role [TEXT] text [/ROLE]

and puts a backslash before control strings inside texts, so that `read_turns` gets every turn back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

PART_CHARS = 1_000_000  # a longer conversation is written in several parts
_CONTROL = r"\[INST\]|\[/INST\]|</s>|\[ROLE\]|\[TEXT\]|\[/ROLE\]"
_INSIDE = re.compile(rf"(?=\\*(?:{_CONTROL}))(?<!\\)")
_ESCAPED = re.compile(rf"\\(?=\\*(?:{_CONTROL}))(?<!\\\\)")
_TURN = re.compile(
    rf"\[INST\] (?P<user>.*?) (?<!\\)\[/INST\]|\[ROLE\] (?P<role>.*?) (?<!\\)\[TEXT\] (?P<other>.*?) (?<!\\)\[/ROLE\]"
    rf"| (?P<assistant>.*?) (?<!\\)</s>", re.DOTALL)
_PART = """part long, formatted string, turns array<struct<role string, start long, end long, text_start long,
           text_end long, learned boolean, rewrites boolean>>"""
_SUMMARY = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """Put one more backslash before each control string and the backslashes in front of it."""
    return _INSIDE.sub(r"\\", text) if "[" in text or "</s>" in text else text


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


def bracketed(turns: Sequence[Turn]) -> str:
    """The default template; it writes each turn on its own."""
    out = []
    for role, text in turns:
        if role == "user":
            out.append(f"[INST] {escape(text)} [/INST]")
        elif role == "assistant":
            out.append(f" {escape(text)} </s>")
        else:
            out.append(f"[ROLE] {escape(role)} [TEXT] {escape(text)} [/ROLE]")
    return "".join(out)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that `bracketed` wrote."""
    turns = []
    for found in _TURN.finditer(formatted):
        kind = found.lastgroup
        role = unescape(found["role"]) if kind == "other" else kind
        turns.append((role, unescape(found[kind])))
    return turns


def _agree(a: str, b: str) -> int:
    """How many characters two strings have in common at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _with_turn(template: Template, before: Sequence[Turn], turn: Turn, after: Sequence[Turn] = ()) -> tuple[str, int, int]:
    """The output with a turn in its place, and where that turn's text starts and ends in it.

    If the text can't be located, because the template leaves it out or repeats it, start and end are both -1.
    """
    whole, one, other = (template([*before, (turn[0], text), *after]) for text in (turn[1], "0", "1"))
    start = _agree(one, other)
    rest = one[start + 1:]
    if start == len(one) or rest != other[start + 1:] or not whole.endswith(rest):
        return whole, -1, -1
    return whole, start, len(whole) - len(rest)


def _next_turn(template: Template, before: Sequence[Turn], turn: Turn, earlier: str) -> tuple[str, int, int, int]:
    """The output with one turn more, how much of `earlier`, the output so far, it keeps, and where the text stands."""
    whole, start, end = _with_turn(template, before, turn)
    shared = len(earlier) if whole.startswith(earlier) else _agree(earlier, whole)
    return (whole, shared, start, end) if start >= shared else (whole, shared, shared, shared)


def added_by(template: Template, before: Sequence[Turn], turn: Turn) -> tuple[str, int, int, bool]:
    """What a turn adds to the output, where its text starts and ends in that, and whether earlier output changed.

    If it did, the addition is what follows the part that stayed the same. If the text can't be
    located, because the template leaves it out or repeats it, start and end are both 0.
    """
    earlier = template(before) if before else ""
    whole, shared, start, end = _next_turn(template, before, turn, earlier)
    return whole[shared:], start - shared, end - shared, shared < len(earlier)


def laid_out(turns: Sequence[Turn], template: Template) -> tuple[str, list[tuple[int, int, int, int, bool]]]:
    """The template's output for a conversation, and for each turn the start and end of its span and of its text,
    and whether it made the template rewrite earlier output.

    Each turn is compared with the output for all turns before it. Texts that a later turn moved or
    changed are located again in the final output; the span of such a turn ends with its text.
    """
    whole, spans, kept = "", [], None
    for n, turn in enumerate(turns):
        earlier = whole
        whole, shared, start, end = _next_turn(template, turns[:n], turn, earlier)
        rewrites = shared < len(earlier)
        if rewrites:
            kept = shared if kept is None else min(kept, shared)
        spans.append((shared, len(whole), start, end, rewrites))
    if kept is None:
        return whole, spans
    first = next(n for n, span in enumerate(spans) if span[1] > kept or span[4])
    reached = spans[first - 1][1] if first else 0
    for n in range(first, len(turns)):
        _, start, end = _with_turn(template, turns[:n], turns[n], turns[n + 1:])
        if start < reached:
            start = end = reached
        stop = end if n < len(turns) - 1 else len(whole)
        spans[n] = reached, stop, start, end, spans[n][4]
        reached = stop
    return whole, spans


def _parts(turns: Iterable[Turn], template: Template, learned: Sequence[str],
           part_chars: int) -> Iterator[tuple[int, str, list[dict]]]:
    """One conversation's parts: number, text, turns."""
    turns = list(turns)
    whole, spans = laid_out(turns, template)
    number, first, held = 0, 0, []
    for (role, _), (start, end, text_start, text_end, rewrites) in zip(turns, spans):
        if start - first >= part_chars:
            yield number, whole[first:start], held
            number, first, held = number + 1, start, []
        held.append({"role": role, "start": start - first, "end": end - first, "text_start": text_start - first,
                     "text_end": text_end - first, "learned": role in learned, "rewrites": rewrites})
    yield number, whole[first:], held


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows one by one, so that long texts don't all become Python strings at once."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(v.as_py() for v in row)


def _batched(rows: Iterable[tuple], schema: StructType, size: int = 1000) -> Iterator[pa.RecordBatch]:
    kinds, held, chars = to_arrow_schema(schema), [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == size or chars > PART_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*held), kinds)], schema=kinds)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*held), kinds)], schema=kinds)


def format_conversations(turns: DataFrame, template: Template = bracketed, learned: Sequence[str] = ("assistant",),
                         part_chars: int = PART_CHARS, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Training text of each conversation -> key, part, formatted, turns.

    `turns` gives for each turn its role, the span it covers in `formatted`, the span of its text,
    whether that text is to be learned, and whether the turn made the template rewrite earlier
    output. Positions count code points. The template always sees all earlier turns, and the parts
    of a conversation together are what it gives for the whole one. A conversation longer than
    `part_chars` goes on in a further part after the turn that passes the limit. Each conversation is held
    in memory, and the time for it grows with the square of its number of turns.

    Turns are ordered by number, nulls first, ties by role and text; repeated rows are turns of
    their own. Null roles and texts count as empty. Rows without a key form one conversation. Other
    columns are ignored, and an empty table gives an empty result.
    """
    rows = turns.select(F.col(key).alias("key"), F.col(turn).alias("turn"), *(
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in (("role", role), ("text", text))))
    schema = StructType([rows.schema["key"], *StructType.fromDDL(_PART)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batched((
            (own, *part) for own, group in groupby(_rows(batches), lambda row: row[0])
            for part in _parts(((r, t) for _, r, t in group), template, learned, part_chars)), schema)

    return rows.repartition("key").sortWithinPartitions("key", "turn", "role", "text").select(
        "key", "role", "text").mapInArrow(run, schema).withColumnRenamed("key", key)


def _summary(parts: Iterable[tuple]) -> tuple:
    """Turns read from the parts of one conversation, and the text to be learned."""
    n_turns, turns, n_learned, learned, chars = 0, sha256(), 0, sha256(), 0
    for _, formatted, spans in parts:
        for role, text in read_turns(formatted):
            turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
            n_turns += 1
        for span in spans:
            if span["learned"]:
                text = unescape(formatted[span["text_start"]:span["text_end"]])
                learned.update(text.encode("utf-8", "surrogatepass"))
                n_learned += len(text)
        chars += len(formatted)
    return n_turns, turns.hexdigest(), n_learned, learned.hexdigest(), chars


def read_back(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """What the output of the default template says of each conversation, to compare with the original.

    Takes the unchanged result of `format_conversations`, whose parts are in order -> key, n_turns,
    turns_sha256 (role and text of every turn, a line end after each), loss_chars and loss_sha256
    (the text to be learned), formatted_chars.
    """
    schema = StructType([formatted.schema[key], *StructType.fromDDL(_SUMMARY)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batched(((own, *_summary(row[1:] for row in parts))
                         for own, parts in groupby(_rows(batches), lambda row: row[0])), schema)

    return formatted.select(key, "part", "formatted", "turns").mapInArrow(run, schema)
