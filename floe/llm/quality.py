"""Quality rules run as a short-circuit cascade.

Every rule is a SQL condition that rejects a document.  A bounded sample shows how
long each rule takes and how much it rejects; the rules then run in falling order of
rejection per second inside one CASE expression, which stops at the first rule that
rejects.  The order changes only the time taken and which rule is named first, never
whether a document is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floe.llm.columns import let, read_corpus, text_or_empty, words_of
from floe.session import job


# Room for the position of a word: texts hold under 2^30 words, as a string holds under 2^31 bytes.
POSITION_BITS = 30
SAMPLE_BYTES, REPEATS = 1 << 16, 10


@dataclass(frozen=True)
class Rule:
    """A named condition; it sees the text and the text's statistics."""

    name: str
    rejects: Callable[[Column, Column], Column]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice.

    Each window becomes one long: 34 bits of its hash, then 30 bits of its position.
    Sorted, equal windows become neighbours, and their words are then compared.  If windows
    with different words share their bits, the windows are sorted by their words instead.
    """
    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    keys = F.transform(starts, lambda w, i: F.shiftleft(F.xxhash64(w, words[i + 1], words[i + 2]), POSITION_BITS)
                       .bitwiseOR(i.cast("long")))

    def position(key: Column) -> Column:
        return key.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")

    def by_words() -> Column:
        def same(x: Column, y: Column) -> Column:
            return (x.a == y.a) & (x.b == y.b) & (x.c == y.c)

        windows = F.transform(starts, lambda w, i: F.struct(w.alias("a"), words[i + 1].alias("b"), words[i + 2].alias("c"), i.alias("at")))
        found = let(F.sort_array(windows), lambda s: F.filter(s, lambda x, i: F.coalesce(same(x, F.get(s, i + 1)), F.lit(False)) | (
            (i > 0) & F.coalesce(same(x, F.get(s, i - 1)), F.lit(False)))))
        return F.size(F.array_distinct(F.flatten(F.transform(found, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

    def covered(k: Column) -> Column:
        near = F.filter(k, lambda key, i: F.shiftright(key, POSITION_BITS) == F.shiftright(F.get(k, i + 1), POSITION_BITS))
        after = F.filter(k, lambda key, i: (i > 0) & (
            F.shiftright(key, POSITION_BITS) == F.shiftright(F.get(k, i - 1), POSITION_BITS)))
        pairs = F.transform(F.arrays_zip(near.alias("x"), after.alias("y")),
                            lambda p: F.struct(position(p.x).alias("x"), position(p.y).alias("y")))

        def equal(p: Column) -> Column:
            return (words[p.x] == words[p.y]) & (words[p.x + 1] == words[p.y + 1]) & (words[p.x + 2] == words[p.y + 2])

        return let(pairs, lambda found: F.when(F.forall(found, equal), F.size(F.array_distinct(F.flatten(F.transform(
            found, lambda p: F.array(p.x, p.x + 1, p.x + 2, p.y, p.y + 1, p.y + 2)))))).otherwise(by_words()))

    return let(F.sort_array(keys), covered)


def text_statistics(text: Column) -> Column:
    """Word, symbol and repetition counts of a text, as a struct of longs."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    return let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))


def fails_base(stats: Column) -> Column:
    """Too short, or more than half of the words repeat."""
    return (stats.n_words < 50) | (100 * stats.n_repeat_words > 50 * stats.n_words)


RULES = (
    Rule("short_or_repetitive", lambda text, s: fails_base(s)),
    Rule("symbols", lambda text, s: 5 * s.n_symbols > s.n_words),
    Rule("word_length", lambda text, s: (s.word_chars < 2 * s.n_words) | (s.word_chars > 20 * s.n_words)),
    Rule("repeated_lines", lambda text, s: 3 * s.n_dup_lines > s.n_lines),
    Rule("capitals", lambda text, s: 2 * F.char_length(F.regexp_replace(text, "[^A-ZÀ-ÖØ-Þ]+", "")) > s.word_chars),
    Rule("exclamation", lambda text, s: 4 * F.regexp_count(text, F.lit("!")) > s.n_words),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample_rows: int = 500) -> list[Rule]:
    """Rules in falling order of rejection per second, measured on at most ``sample_rows`` texts of up to ``SAMPLE_BYTES``.

    Each rule reads the sample ``REPEATS`` times, and the time that a rule without work takes is
    left out.  An empty sample gives the rules in the order given.
    """
    rows = docs.select(text_or_empty(text).alias("text")).where(F.octet_length("text") <= SAMPLE_BYTES).sample(0.2, seed=7).take(sample_rows)
    if not rows:
        return list(rules)
    sample = docs.sparkSession.createDataFrame(rows, "text string").repartition(1)
    sample = sample.select("text", text_statistics(F.col("text")).alias("stats")).persist()
    try:
        sample.count()
        repeated = sample.select("text", "stats", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))).alias("time"))

        def measure(rejects: Column) -> tuple[int, float]:
            began = time.perf_counter()
            return repeated.agg(F.count_if(rejects)).first()[0], time.perf_counter() - began

        idle = min(measure(F.col("time") < 0)[1] for _ in range(2))
        gain = {}
        for rule in rules:
            rejected, seconds = measure((F.col("time") > 0) & rule.rejects(F.col("text"), F.col("stats")))
            gain[rule.name] = rejected / max(seconds - idle, 0.001)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda r: -gain[r.name])


def quality_cascade(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text: str = "text",
                    sample_rows: int = 500) -> DataFrame:
    """Per document: its id, statistics, ``rejected_by`` (null: none) and ``kept``.

    A null text counts as empty, and an empty text is rejected as too short.  Null ids
    and repeated rows pass through, one result for each row; other columns are left out.
    An empty table gives an empty result.
    """
    ordered = order_rules(docs, rules, text, sample_rows)
    stated = docs.select(F.col(id_col), text_or_empty(text).alias("text"))
    stated = stated.select(id_col, "text", text_statistics(F.col("text")).alias("stats"))
    verdict = F.lit(None).cast("string")
    for rule in reversed(ordered):
        verdict = F.when(rule.rejects(F.col("text"), F.col("stats")), F.lit(rule.name)).otherwise(verdict)
    return (stated.select(id_col, "stats", verdict.alias("rejected_by"))
            .select(id_col, "stats.*", "rejected_by", F.col("rejected_by").isNull().alias("kept")))


@job
def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and the keep-or-reject verdict of every document."""
    scored = quality_cascade(read_corpus(spark, data_dir, "documents"))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), "kept", "rejected_by")
