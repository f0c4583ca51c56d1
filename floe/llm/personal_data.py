"""Personal data found by patterns, checksums and context, in SQL functions only.

A pattern proposes spans, a validator confirms them (Luhn for card numbers, mod 97 for
bank account numbers), and words next to a span raise or lower its score.  Spans of the
strict kinds stay whatever their score; the loose kinds need a score of ``ACCEPT``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floe.llm.columns import let, read_corpus, text_or_empty
from floe.session import job

ACCEPT = 0.7
BLOCK = 512
# Matches of one kind that context may reach back over; each is at least seven characters long.
NEAR_MATCHES = 5


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs`` is a cheap pattern that every text with a match contains.  ``score`` is what
    a confirmed match starts with; ``near`` are words that raise it by 0.3, and the words of
    ``AGAINST`` lower it by 0.3.
    """

    name: str
    pattern: str
    needs: str
    valid: Callable[[Column], Column]
    strict: bool
    score: float
    near: str


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod97(value: Column) -> Column:
    """Whether an account number's digits, first four characters last and A to Z as 10 to 35, leave 1 modulo 97."""
    compact = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(moved, "(?!^)(?!$)"), F.lit(0), step) == 1


# A look-behind or \G (the end of the last match) keeps a search from starting anew inside
# a run it has already read, so a long run costs time in proportion to its length.
KINDS = (
    Kind("email", "(?:\\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++", "@",
         lambda v: F.lit(True), True, 0.8, "mail|contact|write"),
    Kind("ip", "(?<![0-9])[0-9]++\\.[0-9]++\\.[0-9]++\\.[0-9]++", "[0-9]\\.[0-9]",
         lambda v: F.rlike(v, F.lit("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")),
         True, 0.6, "\\bip\\b|address|host|server"),
    Kind("card", "(?<![0-9])[0-9](?:[\\x20-]?[0-9])++", "[0-9][\\x20-]?[0-9]",
         lambda v: let(_digits(v), lambda d: F.length(d).between(12, 19) & F.call_function("luhn_check", d)),
         True, 0.9, "card|visa|credit|debit|payment"),
    Kind("phone", "\\+[0-9][\\x20().0-9-]+[0-9]", "\\+[0-9]",
         lambda v: F.length(_digits(v)).between(9, 15), True, 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", "(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\\x20?[A-Z0-9]{4}){2,7}(?:\\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         "[A-Z]{2}[0-9]{2}", _mod97, False, 0.9, "iban|account|bank"),
    Kind("social_number", "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-[0-9]",
         lambda v: ~F.rlike(v, F.lit("^(000|666|9)|-00-|-0000$")), False, 0.5, "\\bssn\\b|social|security"),
)
AGAINST = "version|order|isbn|sku|serial|invoice"


def _running_totals(sizes: Column) -> Column:
    """Totals before each element.  Blocks keep the cost near linear in very long arrays."""
    def short(a: Column) -> Column:
        grow = F.aggregate(a, F.array(F.lit(0)), lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)))
        return F.slice(grow, 1, F.size(a))

    starts = F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / BLOCK).cast("int"))
    blocks = F.transform(starts, lambda b: F.slice(sizes, b * BLOCK + 1, BLOCK))
    return let(blocks, lambda bs: let(
        short(F.transform(bs, lambda b: F.aggregate(b, F.lit(0), lambda s, x: s + x))),
        lambda before: F.flatten(F.transform(bs, lambda b, i: F.transform(short(b), lambda x: x + before[i])))))


def _spans(text: Column, order: int, kind: Kind) -> Column:
    """Confirmed matches of one kind as an array of (start, order, end, kind, score), in code points."""
    def build(gaps: Column, found: Column) -> Column:
        sizes = F.transform(found, lambda v, i: F.char_length(gaps[i]) + F.char_length(v))

        def behind(i: Column) -> Column:
            joined = F.concat(*[F.concat(F.coalesce(F.get(gaps, i - k), F.lit("")), F.lit(" ")) for k in range(NEAR_MATCHES, 0, -1)])
            return F.when(F.char_length(gaps[i]) < 40, F.concat(joined, gaps[i])).otherwise(gaps[i])

        def span(v: Column, i: Column, before: Column) -> Column:
            start = before[i] + F.char_length(gaps[i])
            # A short gap holds fewer than 40 characters, so the matches and gaps before it belong to the context too.
            context = F.lower(F.concat_ws(" ", F.right(behind(i), F.lit(40)), F.left(gaps[i + 1], F.lit(20))))
            score = (F.lit(kind.score) + F.when(F.rlike(context, F.lit(kind.near)), 0.3).otherwise(0.0)
                     - F.when(F.rlike(context, F.lit(AGAINST)), 0.3).otherwise(0.0))
            return F.struct(start.alias("start"), F.lit(order).alias("order"), (start + F.char_length(v)).alias("end"),
                            F.lit(kind.name).alias("kind"), F.least(F.lit(1.0), score).alias("score"),
                            kind.valid(v).alias("valid"))

        spans = let(_running_totals(sizes), lambda before: F.transform(found, lambda v, i: span(v, i, before)))
        return F.filter(spans, lambda s: s.valid if kind.strict else s.valid & (s.score >= ACCEPT))

    found = F.when(F.rlike(text, F.lit(kind.needs)), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)))
    return let(found, lambda f: F.when(F.size(f) > 0, let(F.split(text, kind.pattern), lambda gaps: build(gaps, f))))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Per document its id and ``spans``: an array of (start, order, end, kind, score, valid) by start, then kind.

    A null text counts as empty and has no spans.  Each input row gives one row, repeated
    rows and null ids included; other columns are left out.  Spans of different kinds may
    overlap.
    """
    docs = docs.select(F.col(id_col), text_or_empty(text).alias("text"))
    per_kind = [F.coalesce(_spans(F.col("text"), i, k), F.array().cast(
        "array<struct<start:int,order:int,end:int,kind:string,score:double,valid:boolean>>")) for i, k in enumerate(kinds)]
    return docs.select(id_col, F.sort_array(F.concat(*per_kind)).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")


def _as_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


@job
def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(read_corpus(spark, data_dir, "documents"))
    strict = [k.name for k in KINDS if k.strict]
    return found.select(
        "doc_id",
        *[_count(k).alias(f"n_{k}") for k in strict],
        F.sha2(_as_text(F.filter("spans", lambda s: s.kind.isin(strict))), 256).alias("base_sha256"),
        _as_text(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s.score).alias("scores"))
