"""Spans against Python's regular expressions, on small texts made up for the test."""

import random
import re

from floe.llm import personal_data

SCHEMA = "doc_id long, text string, spans string"


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def plain_spans(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    checks = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    found = [(m.start(), i, m.end(), kind) for i, (kind, pattern, ok) in enumerate(checks)
             for m in re.finditer(pattern, text or "") if ok(m)]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def spans_of(spark, rows, strict=True):
    loose = {k.name for k in personal_data.KINDS if not k.strict}
    got = personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    return [(r.doc_id, [(s.kind, s.start, s.end) for s in r.spans if not (strict and s.kind in loose)]) for r in got]


def test_strict_kinds_equal_plain_search(spark):
    r = random.Random(1)
    alphabet = "a.1@+-() 25é%\U0001F600b_"
    rows = [(i, "".join(r.choice(alphabet) for _ in range(r.randrange(90))), None) for i in range(1500)]
    rows += [(2000, None, None), (2001, "", None), (None, "a@b.c_x@y.zz", "x"), (7, "a@b.cc", "x"), (7, "a@b.cc", "x"),
             (2002, "001.2.3.255 1.2.3.256 1.2.3.4.5.6.7.8", None), (2003, "4111 1111 1111 1111, 4111 1111 1111 1112", None)]
    assert sorted(map(str, spans_of(spark, rows))) == sorted(map(str, [(i, plain_spans(t)) for i, t, _ in rows]))


def test_long_runs_and_many_matches(spark):
    rows = [(1, "x" * 200_000, None), (2, "7" * 200_000, None), (3, "1.2.3.4 " * 20_000, None)]
    got = dict(spans_of(spark, rows))
    assert got[1] == [] and got[2] == []
    assert got[3] == [("ip", 8 * i, 8 * i + 7) for i in range(20_000)]


def test_checksum_and_context_decide_on_loose_kinds(spark):
    rows = [(1, "pay to IBAN DE89 3704 0044 0532 0130 00 please", None), (2, "IBAN DE88 3704 0044 0532 0130 00", None),
            (3, "my ssn is 123-45-6789", None), (4, "part 123-45-6789", None),
            (5, "social security 123-45-6789, 123-45-6790 and 123-45-6791", None)]
    kinds = {i: [k for k, _, _ in s] for i, s in spans_of(spark, rows, strict=False)}
    assert kinds == {1: ["iban"], 2: [], 3: ["social_number"], 4: [], 5: ["social_number"] * 3}


def test_empty_table(spark):
    assert spans_of(spark, []) == []
