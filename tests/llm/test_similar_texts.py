"""Classes against all pairs compared by a plain loop."""

import random

import pyarrow as pa

from floe.llm import similar_texts
from floe.llm.hashing import gram_hashes, word_hashes

SCHEMA = "doc_id long, text string, key string, id string"


def grams(text):
    w = (text or "").split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def plain_classes(rows):
    label = list(range(len(rows)))

    def top(i):
        while label[i] != i:
            i = label[i]
        return i
    sets = [grams(t) for _, t in rows]
    for i in range(len(rows)):
        for j in range(i):
            union = len(sets[i] | sets[j])
            if (rows[i][1] or "") == (rows[j][1] or "") or union and len(sets[i] & sets[j]) >= 0.8 * union:
                a, b = sorted((top(i), top(j)))
                label[b] = a
    least = {}
    for k, (i, _) in enumerate(rows):
        least[top(k)] = min(least.get(top(k), i), i)
    return sorted((i, least[top(k)]) for k, (i, _) in enumerate(rows))


def test_classes_equal_all_pairs(spark):
    r = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    rows = [(1000 + i, t) for i, t in enumerate([None, "", "", "one two", "one two", "one  two", "a b c d e"])]
    for i in range(60):
        base = [r.choice(words) for _ in range(r.choice([30, 90, 400]))]
        for k in range(r.choice([1, 1, 2, 5, 25])):
            copy = list(base)
            for _ in range(r.randrange(0, 4)):
                copy[r.randrange(len(copy))] = r.choice(words)
            rows.append((i * 30 + k, " ".join(copy)))
    r.shuffle(rows)
    got = similar_texts.similar_text_classes(spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).repartition(4)).collect()
    assert sorted((x.id, x.class_id) for x in got) == plain_classes(rows)


def near_copies(r, n):
    base = [f"w{i}" for i in range(120)]
    for _ in range(n):
        copy = list(base)
        for _ in range(r.randrange(1, 4)):
            copy[r.randrange(len(copy))] = f"x{r.randrange(10 ** 6)}"
        yield " ".join(copy)


def test_links_count_every_similar_text(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "PART_TEXTS", 20)
    texts = [*near_copies(random.Random(3), 70), "alone in its class"]
    sets = [grams(t) for t in texts]
    expected = {i: sum(i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)}
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate([*texts, texts[0]])], SCHEMA)
    got = {x.id: x.n_links for x in similar_texts.similar_text_classes(docs, recall=1 - 1e-12).collect()}
    assert got == expected | {len(texts): expected[0]} and max(expected.values()) > 20


def test_dissimilar_texts_with_a_common_passage_hide_no_pair(spark):
    passage = " ".join(f"p{i}" for i in range(200))
    rows = []
    for i in range(900):
        # Three more words in common lift a pair from a similarity of 0.78 to 0.81.
        start = " ".join(f"s{i // 2 if i < 60 else i}_{k}" for k in range(3))
        rows.append((i, f"{passage} {start} " + " ".join(f"t{i}_{k}" for k in range(24))))
    got = similar_texts.similar_text_classes(spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)).collect()
    assert sorted((x.id, x.class_id) for x in got) == [(i, i - i % 2 if i < 60 else i) for i, _ in rows]


def test_one_row_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(2, text), (2, text), (3, text + " more"), (4, "other words"), (None, "no id"), (None, "no id"), (None, "also none"), (4, "again")]
    kept = similar_texts.keep_one_of_each_class(spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA))
    assert kept.columns == ["doc_id", "text", "key", "id"]
    assert sorted((str(x.doc_id), x.text) for x in kept.collect()) == [
        ("2", text), ("4", "again"), ("4", "other words"), ("None", "also none"), ("None", "no id")]


def test_word_hashes_tell_words_apart():
    texts = ["a b", None, "", "B a\tb", " ab ", "é\x0bé", "x" * 3_000_000 + " a"]
    hashes, begins = word_hashes(pa.array([t or "" for t in texts]))
    expected = [w for t in texts for w in (t or "").split()]
    assert len(hashes) == len(expected) and begins.tolist() == [0, 2, 2, 2, 5, 6, 8, 10]
    assert len({(h, w) for h, w in zip(hashes.tolist(), expected, strict=True)}) == len(set(expected)) == len(set(hashes.tolist()))
    assert gram_hashes(hashes, begins, 5)[1].tolist() == [0, 1, 1, 1, 2, 3, 4, 5]


def test_empty_table(spark):
    assert similar_texts.similar_text_classes(spark.createDataFrame([], SCHEMA)).count() == 0
