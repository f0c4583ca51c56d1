"""Cheapest repairs of conversations with blank, repeated, cut-off or misplaced turns.

Every conversation is written as one letter a turn, its role and fault.  Conversations with the
same letters share one plan, and plans are made from the end: sorted by their reversed letters,
neighbours share their longest common ending, so the cost of every ending is computed once for
each state of the role grammar, however many conversations have it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floe.llm.popular import join_facts
from floe.llm.staging import stage

SPACES = " \t\n\x0b\f\r"
# Costs of the edits, and of leaving a cut-off turn in place.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# States are the roles that a conversation may have reached: nothing yet, system, user, assistant.
# From each, the state after a new or renamed turn, and the letter of that turn's role.
STATES = range(4)
AFTER, ROLE = (2, 2, 3, 2), "uuau"
ACCEPTED = (0, 3)
# The letter of a turn that has to go, and the roles that may follow in a state.
GONE = "x"
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
NEVER = 1 << 60


class Ending(NamedTuple):
    """For every state before the last turns of a conversation: the least cost from there, and the first edit that has it."""

    cost: tuple[int, ...]
    edit: tuple[str, ...]


def _with_insertions(options: list[list[tuple[int, str]]]) -> Ending:
    """The cheapest option of each state, where a turn may first be inserted; of equal ones the least letter.

    Different edits have different letters, so the first one decides which list of edits comes first.
    """
    cost = [min(o)[0] for o in options]
    for _ in STATES:
        cost = [min(c, INSERT + cost[AFTER[q]]) for q, c in enumerate(cost)]
    return Ending(tuple(cost), tuple(min([e for c, e in options[q] if c == cost[q]] + ["I"] * (INSERT + cost[AFTER[q]] == cost[q])) for q in STATES))


END = _with_insertions([[(0 if q in ACCEPTED else NEVER, "")] for q in STATES])


def before(turn: str, rest: Ending) -> Ending:
    """The ending that begins with ``turn`` and goes on with ``rest``."""
    options = [[(DELETE + rest.cost[q], "D")] for q in STATES]
    if turn != GONE:
        left = CUT_OFF if turn.isupper() else 0
        for q in STATES:
            options[q].append((REROLE + left + rest.cost[AFTER[q]], "R"))
            if (q, turn.lower()) in KEPT:
                options[q].append((left + rest.cost[KEPT[q, turn.lower()]], "K"))
    return _with_insertions(options)


def plan(letters: str, endings: list[Ending]) -> tuple[int, str, list[str]]:
    """Cost, edits and steps of a conversation; ``endings[n]`` is that of its last ``n`` turns.

    A step has a letter for every turn that takes the place of one turn: ``K`` kept, ``D``
    deleted, ``U`` or ``A`` renamed, ``u`` or ``a`` inserted.
    """
    state, place, edits, steps = 0, 0, [], [""]
    while edit := endings[len(letters) - place].edit[state]:
        edits.append(edit)
        if edit == "I":
            steps[-1] += ROLE[state]
            state = AFTER[state]
            continue
        steps[-1] += ROLE[state].upper() if edit == "R" else edit
        state = state if edit == "D" else AFTER[state] if edit == "R" else KEPT[state, letters[place].lower()]
        place += 1
        steps.append("")
    last = steps.pop()
    steps[-1] += last
    return endings[len(letters)].cost[0], "".join(edits), steps


def _planned(signatures: DataFrame) -> DataFrame:
    """``signature``, ``copies``, ``cost``, ``audit`` and ``steps``; endings are shared between neighbours in the order of reversed letters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous, endings = "", [END]
        for batch in batches:
            plans = []
            for letters in batch.column("signature").to_pylist():
                backward = letters[::-1]
                same = next((i for i, (x, y) in enumerate(zip(backward, previous, strict=False)) if x != y), min(len(backward), len(previous)))
                del endings[same + 1:]
                for turn in backward[same:]:
                    endings.append(before(turn, endings[-1]))
                plans.append(plan(letters, endings))
                previous = backward
            cost, audit, steps = zip(*plans, strict=True) if plans else ([], [], [])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cost, pa.int64()), pa.array(audit, pa.string()), pa.array(steps, pa.list_(pa.string()))],
                                             names=["signature", "copies", "cost", "audit", "steps"])

    backward = F.reverse("signature")
    return (signatures.repartitionByRange(backward).sortWithinPartitions(backward)
            .mapInArrow(run, "signature string, copies long, cost long, audit string, steps array<string>"))


def _turn_key(role: Column, text: Column) -> Column:
    return F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)))


def _turns(turns: DataFrame) -> DataFrame:
    """``conv`` (the id, in a struct so that null ids can be joined), ``turn``, ``role``, ``text`` and ``key`` (of role and text)."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    return turns.select(F.struct(F.col("conv_id").alias("id")).alias("conv"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"), _turn_key(role, text).alias("key"))


def _marked(turns: DataFrame) -> DataFrame:
    """Every turn without its text: its ``place`` in the conversation, ``role``, ``key``, ``fault`` and ``letter``."""
    seen = F.rtrim("text", F.lit(SPACES))
    last = F.right(seen, F.lit(1))
    light = turns.select("conv", "turn", "role", "key", (seen == "").alias("is_blank"), (~last.isin(".", "!", "?")).alias("is_cut_off"))
    order = [F.col("turn").asc_nulls_first(), "role", "key"]
    whole, same = Window.partitionBy("conv").orderBy(*order), Window.partitionBy("conv", "key").orderBy(*order)
    fault = (F.when(F.col("is_blank"), "blank").when(F.row_number().over(same) > 1, "duplicate").when(F.col("is_cut_off"), "truncated"))
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    pair = F.concat(F.lag(known).over(whole), known)
    return (light.withColumn("fault", fault).withColumn("place", F.row_number().over(whole))
            .withColumn("is_new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(whole)))
            .withColumn("is_illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)))
            .select("conv", "turn", "place", "role", "key", "fault", "is_new_turn", "is_illegal",
                    F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(known))
                    .otherwise(known).alias("letter")))


def _edited(marked: DataFrame, turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, in the order of ``place`` and ``part``."""
    edits = (plans.select("conv", F.posexplode("steps").alias("at", "step")).select("conv", (F.col("at") + 1).alias("place"), "step")
             .join(marked.select("conv", "place", "role", "key"), ["conv", "place"])
             .select("conv", "place", "role", "key", F.posexplode(F.split("step", "")).alias("part", "edit")).where("edit NOT IN ('D', '')"))
    name = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    inserted = F.col("edit").isin("u", "a")
    # Of equal turns only the first can stay, so one text for each key is enough.
    texts = turns.select("conv", "key", "text").dropDuplicates(["conv", "key"])
    edits = edits.select("conv", "place", "part", name.alias("role"), "key", "edit")
    return (edits.where(~inserted).join(texts, ["conv", "key"]).drop("key")
            .unionByName(edits.where(inserted).drop("key").withColumn("text", F.lit(""))))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report for every conversation, and the turns of the repaired ones.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.  Turns
    are taken in the order of ``turn``, nulls first, equal ones by role.  A null role or text
    counts as one blank, and turns with a null ``conv_id`` are one conversation.

    A turn has at most one fault: blank, a duplicate of an earlier turn, or truncated (it does
    not end in ``.``, ``!`` or ``?``).  A repaired conversation has no turn at all, or perhaps a
    system turn and then pairs of user and assistant.  Blank and duplicate turns are deleted.
    Other turns may be kept, renamed or deleted, and empty ones inserted, at the least total cost.

    The report has ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and
    ``audit``: the edits K, R, D and I in order.  The turns have ``conv_id``, ``place`` and
    ``part`` (their order), ``role``, ``text`` and ``edit``.
    """
    turns = _turns(turns)
    marked = stage(_marked(turns), "marked_turns")
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("is_new_turn"), F.lit(0)).alias("gaps")
    conversations = stage(marked.groupBy("conv").agg(
        gaps, *faults, F.count_if("is_illegal").alias("illegal"),
        F.expr("listagg(letter, '') WITHIN GROUP (ORDER BY place)").alias("signature")), "conversations")
    plans = stage(_planned(conversations.groupBy("signature").agg(F.count("*").alias("copies"))), "repair_plans")
    planned = stage(join_facts(conversations, plans, "signature"), "planned_conversations")
    report = planned.select("conv.id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit").withColumnRenamed("id", "conv_id")
    edited = _edited(marked, turns, planned).select(F.col("conv.id").alias("conv_id"), "place", "part", "role", "text", "edit")
    return report, edited


def with_digest(report: DataFrame, edited: DataFrame) -> DataFrame:
    """``report`` with ``repaired_sha256``, a digest of each repaired conversation as lines of ``role:text``."""
    lines = edited.select("conv_id", "place", "part", F.concat("role", F.lit(":"), "text").alias("line"))
    whole = lines.groupBy("conv_id").agg(F.sha2(F.expr("listagg(line, '\n') WITHIN GROUP (ORDER BY place, part)"), 256).alias("repaired_sha256"))
    return (report.join(whole.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))))
