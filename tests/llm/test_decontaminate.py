"""Passages with known edits, placed in made-up texts, against an alignment of every pair."""

import random

import numpy as np

from floe.llm import decontaminate as d

SCHEMA = "doc_id long, text string, item string, row_id string"


def test_found_passages_equal_alignment_of_every_pair(spark):
    r = random.Random(8)
    words = ["".join(r.choice("abcdefghé") for _ in range(r.randrange(2, 9))) for _ in range(300)]

    def prose(n):
        return " ".join(r.choice(words) for _ in range(n))

    items = [(i, prose(r.randrange(7, 45))) for i in range(30)] + [(90, None), (91, ""), (92, "short")]
    rows = [(None, None, "x", None), (0, "", "x", None), (0, "short", "x", None)]
    for i in range(1, 150):
        text = list(items[i % 30][1])
        for _ in range(r.randrange(0, 16)):
            text[r.randrange(len(text))] = r.choice(["", "z", "qq", "Z"])
        rows.append((i, prose(r.randrange(0, 50)) + "\n" + "".join(text) + " " + prose(r.randrange(0, 50)), "x", None))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {(x.row_id, x.item) for x in d.benchmark_passages(docs, benchmark, block_bytes=1500).collect()}
    passages, expected = d.Passages.of(items), set()
    for i, text, _, _ in rows:
        data = d._folded(np.frombuffer((text or "").encode(), np.uint8)).tobytes()
        expected |= {(i, int(passages.items[s])) for s, p in enumerate(passages.texts) if d.alignment(p, data, d.edits_allowed(len(p)))}
        expected |= {(i, 92)} if text == "short" else set()
    assert got == expected and 40 < len(got) < 149


def test_partial_quotes_and_short_items(spark):
    r = random.Random(4)
    one, two = ("".join(r.choice("abcdefghij ") for _ in range(n)) for n in (319, 639))
    items = [(1, one), (2, two), (3, "Paris"), (4, "the capital of France"), (5, "7"), (6, "12345678"), (7, "巴黎")]
    rows = {10: "x " + one[40:280] + " y", 11: two[53:373], 12: one[85:235], 13: "In PARIS, 17 people", 14: "comparison parish",
            15: "It is The capital\nof France.", 16: "the capital of Francesca", 17: "7", 18: "a 12345678", 19: "123456789", 20: "在巴黎有", 21: "pari", 22: "s"}
    docs = spark.createDataFrame([(i, t, "", "") for i, t in rows.items()], SCHEMA).coalesce(1)
    got = {(x.row_id, x.item) for x in d.benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {(10, 1), (11, 2), (12, 1), (13, 3), (15, 4), (17, 5), (18, 6), (20, 7)}


def test_alignment_counts_edits():
    assert d.alignment(b"kitten", b"a sitting cat", 3) == (2, 8)
    assert d.alignment(b"kitten", b"a kitten", 0) == (0, 8)
    assert d.alignment(b"kitten", b"nothing", 2) is None


def test_empty_tables(spark):
    none, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "x" * 50)], "item_id long, text string")
    assert d.benchmark_passages(none, items).count() == 0
    assert d.benchmark_passages(spark.createDataFrame([(1, "x" * 90, "", "")], SCHEMA), items.where("item_id > 5")).count() == 0


def test_items_of_all_lengths_are_found_together():
    r = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz "

    def made_up(n):
        return "".join(r.choice(letters) for _ in range(n)).replace("  ", "xx").strip().ljust(n, "q")

    def edited(text):
        # Edits at least eight bytes apart destroy as many grams as they can.
        out, most = list(text), d.edits_allowed(len(text))
        for p in r.sample(range(7, len(text), 8), min(most, (len(text) - 7) // 8)):
            out[p] = r.choice(["0", "", out[p] + "1"])
        return "".join(out)

    items = [(n, made_up(n)) for n in [32, 33, 47, 60, 75, 88, 99, 100, 101, 140, 159, 160, 200, 319, 320, 400]]
    passages = d.Passages.of(items)
    for _ in range(20):
        texts = [made_up(300) + " " + edited(text) + " " + made_up(300) for _, text in items]
        raw = [t.encode() for t in texts]
        ends = np.cumsum([0, *map(len, raw)])
        found = {(t, passages.items[s]) for t, s, _, _ in d.find_passages(np.frombuffer(b"".join(raw), np.uint8), ends, passages)}
        assert found == {(i, n) for i, (n, _) in enumerate(items)}
