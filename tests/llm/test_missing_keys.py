"""Corpus operators on rows without an id, rows loaded twice and columns whose names clash. All texts are made up."""

from __future__ import annotations

from careops.llm import decontamination, mixing, repeats, simhash, toxicity

SHARED = " ".join(f"shared{i}" for i in range(30))
OTHER = " ".join(f"other{i}" for i in range(40))
RUDE = "you rotten scum " * 5
SCHEMA = "doc_id long, text string, source string, place string, mix_order string, own int, row int, score int, kept int"


def _docs(spark, *rows):
    return spark.createDataFrame([(i, t, "s", "p", "m", 1, 2, 3, 4) for i, t in rows], SCHEMA).repartition(3)


def _found(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_one_of_each_group_stays_whatever_its_id(spark):
    docs = _docs(spark, (1, SHARED), (None, SHARED), (None, OTHER), (2, "twice " + RUDE), (2, "twice " + RUDE))
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert _found(kept) == sorted([(1, SHARED), (None, OTHER), (2, "twice " + RUDE)], key=repr)


def test_rows_without_an_id_are_judged_too(spark):
    docs = _docs(spark, (1, OTHER), (None, SHARED), (None, OTHER), (3, SHARED), (3, OTHER), (3, None))
    clean = sorted([(1, OTHER), (None, OTHER), (3, OTHER), (3, None)], key=repr)
    items = spark.createDataFrame([("i", SHARED)], "item_id string, text string")
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and _found(kept) == clean

    labelled = _docs(spark, *((i, (RUDE if i % 2 else OTHER) + f" {i}") for i in range(40)), (None, RUDE), (None, OTHER))
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(labelled, labels)
    assert kept.columns == docs.columns
    assert _found(kept) == sorted([(i, f"{OTHER} {i}") for i in range(0, 40, 2)] + [(None, OTHER)], key=repr)


def test_the_first_of_two_equal_rows_keeps_its_text(spark):
    docs = _docs(spark, (1, SHARED), (1, SHARED), (None, OTHER), (2, OTHER))
    got = sorted((r.doc_id or 0, len(r.kept)) for r in repeats.remove_repeats(docs).collect())
    assert got == [(0, 0), (1, 0), (1, len(SHARED)), (2, len(OTHER))]


def test_mixing_keeps_columns_of_any_name(spark):
    docs = _docs(spark, (1, SHARED), (None, OTHER))
    mixed = mixing.mix_sources(docs)
    assert sorted(mixed.columns) == sorted([*docs.columns, "mix_copy", "mix_weight"])
    assert {(r.place, type(r.mix_order)) for r in mixed.collect()} == {("p", int)}
