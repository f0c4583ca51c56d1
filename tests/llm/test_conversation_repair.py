"""Repairs against a plain search over all edits.  All conversations are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from floe.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, key string"
SPACES = " \t\n\x0b\f\r"


def faults(turns):
    seen = set()
    for role, text in turns:
        shown = text.rstrip(SPACES)
        yield "blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))


def cheapest(turns):
    """Cost, edits and repaired turns, by trying the cheapest, then alphabetically first list of edits at each point."""
    found, done = [(0, "", 0, "", ())], set()
    marks = list(faults(turns))
    while True:
        cost, audit, i, roles, out = heapq.heappop(found)
        if i == len(turns) and (roles == "" or roles[-1] == "a"):
            return cost, audit, list(out)
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        wanted = "a" if roles[-1:] == "u" else "u"
        full = {"u": "user", "a": "assistant"}[wanted]
        heapq.heappush(found, (cost + 5, audit + "I", i, roles + wanted, (*out, (full, ""))))
        if i == len(turns):
            continue
        role, text = turns[i]
        heapq.heappush(found, (cost + 2, audit + "D", i + 1, roles, out))
        if marks[i] in ("", "truncated"):
            left = 5 if marks[i] else 0
            heapq.heappush(found, (cost + left + 1, audit + "R", i + 1, roles + wanted, (*out, (full, text))))
            if role[:1] == wanted or role[:1] == "s" and roles == "":
                heapq.heappush(found, (cost + left, audit + "K", i + 1, roles + role[0], (*out, (role, text))))


def plain(conversations):
    out = []
    for name, rows in conversations.items():
        rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        turns, numbers = [x[1:] for x in rows], {t for t, _, _ in rows if t is not None}
        cost, audit, repaired = cheapest(turns)
        marks = list(faults(turns))
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        out.append((str(name), max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                    *[marks.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, digest))
    return sorted(out)


def repaired(spark, conversations):
    rows = [(name, *turn, "p", "k") for name, turns in conversations.items() for turn in turns]
    random.Random(3).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = conversation_repair.with_digest(*conversation_repair.repair(table)).collect()
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    return sorted((str(x.conv_id), *[x[c] for c in columns]) for x in got)


@pytest.mark.parametrize("seed", [1, 2])
def test_repairs_equal_a_plain_search(spark, seed):
    r = random.Random(seed)
    texts = ["Yes.", "No!", "Why?  ", "and then", " ", "", "More.\n", None, "…"]
    conversations = {}
    for name in range(150):
        turns = sorted(r.sample(range(14), r.randrange(1, 10)))
        conversations[name] = [(t, r.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                                r.choice(texts) if r.random() < 0.5 else f"Sentence {t}.") for t in turns]
    assert repaired(spark, conversations) == plain(conversations)


def test_odd_conversations(spark):
    fine = [(0, "user", "Hello?"), (1, "assistant", "Yes.")]
    conversations = {
        1: fine, 2: fine, None: fine, 3: [(None, "user", "First."), (None, "user", "First."), (5, "assistant", "Last.")],
        4: [(None, "system", "Only.")], 5: [(7, "", ""), (7, "", "")], 6: [(i, "assistant" if i % 2 else "user", f"{i}" + "." * (i % 7 > 0)) for i in range(3000)],
        7: [(0, "user", "x" * 200_000 + "."), (9, "user", "y")]}
    assert repaired(spark, conversations) == plain(conversations)


def test_edits_of_every_turn(spark):
    rows = [(1, 0, "assistant", "Hello?", "", ""), (1, 1, "assistant", "Yes.", "", ""), (1, 2, "user", "Bye.", "", ""), (1, 3, "assistant", " ", "", "")]
    report, turns = conversation_repair.repair(spark.createDataFrame(rows, SCHEMA))
    assert [(x.cost, x.audit) for x in report.collect()] == [(5, "RKDD")]
    assert [(x.role, x.text, x.edit) for x in turns.orderBy("place", "part").collect()] == [("user", "Hello?", "U"), ("assistant", "Yes.", "K")]


def test_empty_table(spark):
    report, turns = conversation_repair.repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == 0
