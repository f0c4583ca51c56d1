"""Remaining text against a plain loop."""

import random
from collections import defaultdict

from floe.llm import line_dedup

SCHEMA = "doc_id long, text string, id string, bitmap string, row string"
BLANKS = " \t\n\x0b\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def plain(rows, min_docs, min_chars):
    held = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                held[key(line)].add(-1 if i is None else i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(held.get(key(x), ())) < min_docs or max(held[key(x)]) == (-1 if i is None else i)]
        out.append((i, "\n".join(left), len(lines), len(lines) - len(left)))
    return out


def run(spark, rows, **limits):
    df = spark.createDataFrame([(i, t, "x", None, "y") for i, t in rows], SCHEMA)
    return [(r.row.doc_id, r.kept_text, r.n_lines, r.n_dropped) for r in line_dedup.drop_shared_lines(df, **limits).collect()]


def test_remaining_text_equals_plain_loop(spark):
    r = random.Random(2)
    lines = ["Shared ÀB line", "shared Àb line ", "\tshared àb line", "SHARED PLAIN", "shared plain\r", "", "  ", "İ dotted", "own"]
    rows = [(i, "\n".join(r.choice(lines) + r.choice(["", "", "x"]) for _ in range(r.randrange(1, 9)))) for i in range(120)]
    rows += [(200, "\n".join(["shared plain"] * 300 + ["last"])), (None, "shared plain\nz"), (None, None), (5, ""), (5, ""),
             (6, "shared plain"), (6, "other\nshared plain"), (201, None)]
    limits = {"min_docs": 4, "min_chars": 6}
    assert sorted(map(str, run(spark, rows, **limits))) == sorted(map(str, plain(rows, **limits)))


def test_line_of_most_documents_stays_in_the_last(spark):
    line = "a notice that stands on top of every single page of this site"
    got = {i: (text, dropped) for i, text, _, dropped in run(spark, [(i, f"{line}\nown {i}") for i in range(3000)])}
    assert got[2999] == (f"{line}\nown 2999", 0)
    assert all(got[i] == (f"own {i}", 1) for i in range(2999))


def test_empty_table(spark):
    assert run(spark, []) == []
