"""Held-out accuracy on texts made up for the test, and odd rows."""

import random

import pytest

from floe.llm import toxicity

SCHEMA = "doc_id long, text string, label int, features string, score string"


def made_up_texts(n, seed):
    """Half of the texts hold two of four invented insults."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdefghij") for _ in range(5)) for _ in range(400)]
    rows = []
    for i in range(n):
        text = [r.choice(words) for _ in range(60)]
        if i % 2:
            for _ in range(2):
                text[r.randrange(60)] = "you " + r.choice(["zogwit", "zogwits", "kruzzle", "vombrat"])
        rows.append((i, " ".join(text), i % 2, "x", "y"))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return toxicity.fit(spark.createDataFrame(made_up_texts(600, 1), SCHEMA), rounds=5)


def test_held_out_texts_are_told_apart(spark, model):
    assert {"zogwit", "kruzzle", "vombrat"} <= set(model.lexicon.strong)
    got = toxicity.score_texts(spark.createDataFrame(made_up_texts(300, 2), SCHEMA), model).collect()
    right = sum((r.score >= toxicity.FLAG_AT) == bool(r.row.label) for r in got)
    assert len(got) == 300 and right >= 290


def test_odd_rows_get_a_score_each(spark, model):
    rows = [(1, None, None, None, None), (1, "", 0, None, None), (None, "you zogwit " * 30_000, 0, None, None), (2, "a", 0, "", ""), (2, "a", 0, "", "")]
    got = toxicity.score_texts(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)


def test_nothing_to_learn_from(spark):
    rows = [(i, "calm words", 0, None, None) for i in range(5)]
    for labelled in ([], rows):
        m = toxicity.fit(spark.createDataFrame(labelled, SCHEMA))
        assert [r.score for r in toxicity.score_texts(spark.createDataFrame(rows, SCHEMA), m).collect()] == [0.0] * 5
