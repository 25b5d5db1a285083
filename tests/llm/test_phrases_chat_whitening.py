"""Phrases, conversations and whitening against plain versions. All texts and vectors are made up."""

from __future__ import annotations

import random
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest

from careops.llm import chat, phrases, whitening
from tests.llm import plain


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases_of_each_language(spark, monkeypatch, longest):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 2000)
    monkeypatch.setattr(phrases, "RANGE_BYTES", 3000)
    draw = random.Random(longest)
    words = ["The", "cat", "É", "語", "sat\t", "on", "mat.", "a,b", "\n", "x  y", "of the", "!"]
    rows = [(draw.choice(["en", None, "und", "fr"]), " ".join(draw.choices(words, weights=range(12, 0, -1), k=60)), 1, "p")
            for _ in range(80)] + [("en", t, 2, "p") for t in (None, "", " ", "one", "...", "hot spot " * 3000)]
    docs = spark.createDataFrame(rows, "lang string, text string, count int, phrase string").repartition(3)
    got = [tuple(r) for r in phrases.mine_phrases(docs, longest, top=15).collect()]
    assert len(got) == len(set(got)) and set(got) == set(plain.phrases([r[:2] for r in rows], longest, 15))
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


# Control strings, pieces of them and backslashes, to be mistaken for the template's own marks.
PIECES = ["[INST]", "[/INST]", "</s>", "[ROLE]", "[TEXT]", "[/ROLE]", "\\", " ", "\n", "[", "</", "s>", "é😀", "0", "1"]


def _made_up_turns(draw: random.Random, n: int) -> list[tuple[str, str]]:
    return [(draw.choice(["user", "assistant", "system", "", "[TEXT]"]), "".join(draw.choices(PIECES, k=draw.randint(0, 6))))
            for _ in range(n)]


def test_default_template_is_read_back():
    draw = random.Random(3)
    for _ in range(3000):
        turns = _made_up_turns(draw, draw.randint(0, 5))
        assert chat.read_turns(chat.bracketed(turns)) == turns


def test_conversations_of_any_length(spark):
    draw = random.Random(4)
    made = {k: _made_up_turns(draw, n) for k, n in ((None, 2), (1, 1), (2, 40), (3, 3))}
    made[4] = [("user", "</s>" * 30_000), ("assistant", "long " * 30_000)]
    rows = [(k, i, r or None, t or None, 0, "x") for k, turns in made.items() for i, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, part int, key string")
    formatted = chat.format_conversations(turns, part_chars=100)
    parts = {}
    for row in sorted(formatted.collect(), key=lambda r: r.part):
        parts.setdefault(row.conv_id, []).append(row.formatted)
        for turn in row.turns:
            assert chat.read_turns(row.formatted[turn.start:turn.end]) == [
                (turn.role, chat.unescape(row.formatted[turn.text_start:turn.text_end]))]
    assert {k: "".join(p) for k, p in parts.items()} == {k: chat.bracketed(t) for k, t in made.items()}
    for row in chat.read_back(formatted).collect():
        own, learned = made[row.conv_id], "".join(t for r, t in made[row.conv_id] if r == "assistant")
        digests = [sha256(t.encode()).hexdigest() for t in ("".join(f"{r}\n{t}\n" for r, t in own), learned)]
        assert list(row)[1:] == [len(own), digests[0], len(learned), digests[1], len(chat.bracketed(own))]
    assert chat.read_back(chat.format_conversations(turns.limit(0))).count() == 0


def test_repeated_and_unnumbered_turns(spark):
    rows = [(1, 2, "user", "b"), (1, 2, "user", "b"), (1, 2, "user", "a"), (1, None, "system", "s")]
    row = chat.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).first()
    assert chat.read_turns(row.formatted) == [("system", "s"), ("user", "a"), ("user", "b"), ("user", "b")]


def test_templates_that_rewrite_history():
    turns = [("user", "one"), ("assistant", "two"), ("user", "three")]
    plain_one = lambda turns: "<s>" + "".join(f"{r}: {t}\n" for r, t in turns)
    last_marked = lambda turns: "".join(f"{r}: {t}\n" for r, t in turns[:-1]) + f"last {turns[-1][0]}: {turns[-1][1]}\n"
    without_text = lambda turns: "".join(f"{r}\n" for r, _ in turns)
    assert chat.added_by(plain_one, turns[:2], turns[2]) == ("user: three\n", 6, 11, False)
    assert chat.added_by(last_marked, turns[:1], turns[1])[3]
    assert chat.added_by(without_text, turns[:1], turns[1]) == ("assistant\n", 0, 0, False)


def test_templates_see_the_whole_conversation(spark):
    """Turns are made up. One template numbers its turns, the other marks the last one and so rewrites the one before."""
    numbered = lambda turns: "".join(f"{n} {r}: {t}\n" for n, (r, t) in enumerate(turns))
    last_marked = lambda turns: "".join(f"{r}: {t}\n" for r, t in turns[:-1]) + f"last {turns[-1][0]}: {turns[-1][1]}\n"
    made = [("user" if n % 2 == 0 else "assistant", f"text {n}") for n in range(12)]
    turns = spark.createDataFrame([(1, n, *turn) for n, turn in enumerate(made)], "conv_id int, turn int, role string, text string")
    for template, rewrites in ((numbered, False), (last_marked, True)):
        for part_chars in (30, 1000):
            parts = sorted(chat.format_conversations(turns, template, part_chars=part_chars).collect(), key=lambda r: r.part)
            assert "".join(p.formatted for p in parts) == template(made)
            spans = [(p.formatted, t) for p in parts for t in p.turns]
            assert [(t.role, f[t.text_start:t.text_end]) for f, t in spans] == made
            assert "".join(f[t.start:t.end] for f, t in spans) == template(made)
            assert [t.rewrites for _, t in spans] == [False] + [rewrites] * 11


def test_characteristic_polynomial_and_roots(spark):
    draw = np.random.default_rng(5)
    half = draw.integers(-50, 50, (6, 6))
    matrix = half @ half.T
    got = whitening.characteristic_polynomial(spark, matrix.tolist())
    assert np.allclose(np.array(got[::-1], float), np.poly(matrix), rtol=1e-6)
    # det(matrix - x) at whole points, worked out in fractions.
    for x in (0, 1, -3):
        assert sum(c * x ** i for i, c in enumerate(got)) == plain.determinant(
            [[x * (i == j) - int(v) for j, v in enumerate(row)] for i, row in enumerate(matrix)])
    # (x - 2)^2 (x - 5) x has a double root and a zero.
    repeated = [0, -20, 24, -9, 1]
    assert [round(float(r), 12) for r in whitening.largest_roots(repeated, 4)] == [5, 2, 2]
    assert whitening.roots_above(repeated, Fraction(2)) == 1
    axes = whitening.components([[2, 0, 0, 0], [0, 0, 0, 0], [0, 0, 5, 0], [0, 0, 0, 2]],
                                whitening.largest_roots(repeated, 4))
    assert np.allclose(axes @ axes.T, np.eye(3), atol=1e-15) and np.allclose(np.abs(axes[0]), [0, 0, 1, 0])


def test_whitening_equals_plain_version(spark):
    draw = np.random.default_rng(6)
    vectors = (draw.normal(size=(300, 5)) * [3, 2, 1, .5, 0]).tolist()
    odd = [None, [], [1.0], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] + [0.0] * 4]
    rows = [(i, v, 1, 2) for i, v in enumerate([*vectors, *odd, *[vectors[0]] * 150])] + [(None, vectors[1], 1, 2)]
    df = spark.createDataFrame(rows, "vec_id int, embedding array<double>, n int, x int").repartition(3)
    got = whitening.whiten(df, top=5).collect()
    assert len(got) == 451 and {r.n for r in got} == {300}
    x = np.floor(np.array(vectors) * 256)
    spread = np.cov(x.T, bias=True)
    values, axes = (a[..., ::-1][..., :4] for a in np.linalg.eigh(spread))
    white = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    for row in got:
        if row.vec_id is not None and row.vec_id < 300:
            assert np.allclose(np.abs(row.whitened), np.abs(white[row.vec_id]), atol=1e-9)
            assert row.deviation == int(((300 * x[row.vec_id] - x.sum(axis=0)) ** 2).sum())
    assert np.allclose(got[0].explained, values / np.trace(spread)) and got[0].identity_error < 1e-9


def test_vectors_without_variance_or_with_great_numbers(spark):
    schema = "vec_id int, embedding array<double>"
    for rows in ([], [(1, [1.0, 2.0])], [(1, None)], [(1, [0.5]), (2, [0.5])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    rows = whitening.whiten(spark.createDataFrame([(1, [1e15, 0.0]), (2, [-1e15, 1.0]), (3, [0.0, -1.0])], schema)).collect()
    assert len(rows) == 3 and len(rows[0].whitened) == 2 and rows[0].identity_error < 1e-9
