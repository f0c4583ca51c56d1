"""Both scores against plain loops, and a tree that grows with its texts."""

import functools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from floe.llm import suffix_tree

SCHEMA = "doc_id long, text string, score string, n long"


def made_up_texts():
    r = random.Random(3)
    words = ["".join(r.choice(["ba", "ke", "lo", "mi", "nu", "É", "ß"]) for _ in range(r.randrange(1, 5))) for _ in range(300)]
    return [(i, " ".join(r.choice(words) for _ in range(r.randrange(1, 80)))) for i in range(400)]


@pytest.mark.parametrize("frequent", [20, 200_000])
def test_word_score_equals_plain_loop(spark, monkeypatch, frequent):
    monkeypatch.setattr(suffix_tree, "FREQUENT_WORDS", frequent)
    rows = made_up_texts() + [(None, None), (1, ""), (1, ""), (900, "Ba\tba unseen"), (901, " \n")]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    got = suffix_tree.score_texts(df, F.col("doc_id") % 4 != 0).collect()

    def tokens(text):
        return ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in (text or "").split()] + [None]
    seen = Counter(t for i, text in rows if i is not None and i % 4 for t in tokens(text))
    total = sum(seen.values())
    expected = sorted((str(i), len(tokens(t)), sum(seen[w] > 0 for w in tokens(t)), total,
                       round(sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in tokens(t)), 6)) for i, t in rows)
    assert sorted((str(r.id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected


def plain_tree_score(training, text):
    """The same tree, built and applied byte by byte with dictionaries."""
    def symbols(t):
        return [suffix_tree.END] * suffix_tree.DEPTH + [b + 32 if 65 <= b <= 90 else b for b in t.encode()] + [suffix_tree.END]
    follows = {}
    for t in training:
        line = symbols(t)
        for i in range(suffix_tree.DEPTH, len(line)):
            for d in range(suffix_tree.DEPTH + 1):
                follows.setdefault(tuple(line[i - d:i]), Counter())[line[i]] += 1

    @functools.cache
    def chance(context, byte):
        seen = follows.get(context, Counter())
        n = sum(seen.values())
        if not context:
            return (seen[byte] + 0.5) / (n + 0.5 * (suffix_tree.END + 1))
        if n >= suffix_tree.SIGHTINGS:
            gain = sum(c * math.log(c / n / chance(context[1:], b)) for b, c in seen.items())
            if 2 * gain > suffix_tree.DIVERGENCE * len(seen):
                return (seen[byte] + suffix_tree.SMOOTHING * chance(context[1:], byte)) / (n + suffix_tree.SMOOTHING)
        return chance(context[1:], byte)
    line, depth = symbols(text), suffix_tree.DEPTH
    assert abs(sum(chance(tuple(line[:depth]), b) for b in range(suffix_tree.END + 1)) - 1) < 1e-9
    return sum(math.log10(chance(tuple(line[i - depth:i]), line[i])) for i in range(depth, len(line)))


@pytest.mark.parametrize("block", [700, 4_000_000])
def test_score_equals_plain_loop(spark, monkeypatch, block):
    monkeypatch.setattr(suffix_tree, "BLOCK_INTERVALS", block)
    # Made-up sentences; the Chinese ones differ only in characters of the same script.
    rows = [t for _, t in made_up_texts()[:120]] + ["今天天气很好我们去公园散步"] * 20 + ["", "", "BA ke\x00lo"]
    asked = ["今天天气很好", "好很气天天今", "龘龘龘", "ba kelo MINU", None, "", "z" * 50_000]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(rows)] + [(-1 - i, t, "x", 1) for i, t in enumerate(asked)], SCHEMA)
    got = {r.id: r.score for r in suffix_tree.score_texts(df, F.col("doc_id") >= 0).collect()}
    for i, t in enumerate(asked):
        assert got[-1 - i] == pytest.approx(plain_tree_score(rows, t or ""), rel=1e-6)
    assert got[-1] > got[-2] + 5


def test_states_grow_with_the_text(spark):
    texts = [(t,) for _, t in made_up_texts()]
    few, many = (suffix_tree.learn(spark.createDataFrame(texts[:n], "text string")).count() for n in (40, 400))
    assert many > 2 * few


def test_empty_table(spark):
    assert suffix_tree.score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_large_batches_lose_no_row(spark):
    df = spark.range(0, 5000, numPartitions=1).select(F.col("id").alias("doc_id"), F.concat(F.lit("ba ke "), F.col("id") % 7).alias("text"))
    ids, rows, tokens = suffix_tree.score_texts(df, F.lit(True)).agg(F.countDistinct("id"), F.count("*"), F.max("train_tokens")).first()
    assert (ids, rows, tokens) == (5000, 5000, 20_000)
    places = suffix_tree._count_places(df.select("text")).agg(F.sum("n")).first()[0]
    assert places == df.agg(F.sum(F.length("text") + 1)).first()[0]
