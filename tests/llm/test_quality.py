"""Statistics against plain loops, and verdicts that do not depend on the rules' order."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from floe.llm import quality

SCHEMA = "doc_id long, text string, kept string"


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def made_up_rows():
    r = random.Random(3)
    texts = ["".join(r.choice(["a ", "b ", "é", "\n", "\t", "c ", "#", "\U0001F600 ", " "]) for _ in range(r.randrange(60)))
             for _ in range(200)]
    texts += [None, "", "\n", "a b c", "a a a a", "a b c a b c", "the same line\n" * 70, " ".join(map(str, range(30000)))]
    return [(i, t, "x") for i, t in enumerate(texts)] + [(None, "a b", None), (3, "twice", "x"), (3, "twice", "x")]


def test_statistics_equal_plain_loops(spark):
    rows = made_up_rows()
    got = quality.quality_cascade(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got])) \
        == sorted(map(str, [(i, *plain_statistics(t)) for i, t, _ in rows]))


def test_colliding_hashes_hide_no_repetition(spark, monkeypatch):
    monkeypatch.setattr(quality, "POSITION_BITS", 60)  # leaves four bits of each hash
    r = random.Random(8)
    rows = [(i, " ".join(r.choice("abcdefgh") for _ in range(150)), None) for i in range(60)]
    got = {r.doc_id: r.n_repeat_words for r in quality.quality_cascade(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: plain_statistics(t)[-1] for i, t, _ in rows}


def test_order_of_rules_changes_no_verdict(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)
    one = quality.quality_cascade(docs, quality.RULES)
    other = quality.quality_cascade(docs, quality.RULES[::-1], sample_rows=1)
    assert one.select("doc_id", "kept").exceptAll(other.select("doc_id", "kept")).isEmpty()


def test_cheap_rules_that_reject_much_run_first(spark):
    docs = spark.createDataFrame([(i, "word " * 50, None) for i in range(200)], SCHEMA)
    never = quality.Rule("never", lambda text, s: F.lit(False))
    always = quality.Rule("always", lambda text, s: F.lit(True))
    assert [r.name for r in quality.order_rules(docs, [never, always])] == ["always", "never"]


def test_ordinary_prose_is_kept_and_junk_is_not(spark):
    r = random.Random(5)
    words = ["".join(r.choice("abcdefghijklmnop") for _ in range(r.randrange(2, 9))) for _ in range(3000)]
    prose = " ".join(r.choice(words) for _ in range(400)) + "."
    rows = [(1, prose, None), (2, prose.upper(), None), (3, prose.replace(" ", "### "), None), (4, "buy now " * 200, None)]
    kept = {r.doc_id: r.kept for r in quality.quality_cascade(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {1: True, 2: False, 3: False, 4: False}


def test_empty_table(spark):
    assert quality.quality_cascade(spark.createDataFrame([], SCHEMA)).count() == 0
