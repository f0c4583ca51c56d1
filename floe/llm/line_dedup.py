"""Lines that many documents share, kept in one of them, in SQL functions only.

Lines travel as 128-bit hashes, range-partitioned by (hash, document) and sorted by
position, so a line that a third of all documents hold spreads over several ranges.  Each
range streams its sorted rows into one row per line and document.  The result for a
document is a compressed bitmap of its dropped lines; the text itself is read once more
only to apply it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floe.llm.columns import let, read_corpus, text_or_empty
from floe.llm.popular import join_facts
from floe.llm.staging import stage
from floe.session import job

BLANKS = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _ascii_lower(text: Column) -> Column:
    """A to Z in lower case.  ``lower`` is much faster and does the same where all other characters are
    ASCII or the small letters from ß to ÿ."""
    return F.when(F.rlike(text, F.lit("^[\\x00-\\x7F\\xDF-\\xFF]*$")), F.lower(text)).otherwise(
        F.translate(text, CAPITALS, CAPITALS.lower()))


def _text_key(text: Column) -> Column:
    """Tells apart rows that repeat one document id with different texts."""
    return F.xxhash64(text)


def dropped_line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_docs: int = 5,
                         min_chars: int = 40) -> DataFrame:
    """Per document that loses lines: ``id``, ``text_key`` and ``bitmap``.

    The bitmap is an array of (word, bits): bit b of word w stands for line 64 w + b, and
    words without a dropped line are left out.  A line counts by its text without white
    space at its ends and with A to Z in lower case.  A line of at least ``min_chars``
    characters in at least ``min_docs`` documents stays only in the greatest document id;
    a null id counts as the least one.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text).alias("text"))
    lines = (rows.select("id", _text_key(F.col("text")).alias("text_key"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .withColumn("line", F.btrim("line", F.lit(BLANKS))).where(F.char_length("line") >= min_chars)
             .select(F.unhex(F.md5(_ascii_lower(F.col("line")))).alias("hash"), "id", "text_key", "pos"))
    held = stage(lines.repartitionByRange("hash", "id").sortWithinPartitions("hash", "id", "pos")
                 .groupBy("hash", "id").agg(F.collect_list(F.struct("text_key", "pos")).alias("places")), "lines")
    shared = stage(held.groupBy("hash").agg(F.count("*").alias("n_docs"), F.max("id").alias("keeper"))
                   .where(F.col("n_docs") >= min_docs), "shared-lines")
    lost = (join_facts(held, shared, "hash", "n_docs").where(~F.col("id").eqNullSafe(F.col("keeper")))
            .select("id", F.explode("places").alias("place")).select("id", "place.*"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("pos") % 64)
    return (lost.groupBy("id", "text_key", F.floor(F.col("pos") / 64).cast("int").alias("word"))
            .agg(F.bit_or(bit).alias("bits"))
            .groupBy("id", "text_key").agg(F.collect_list(F.struct("word", "bits")).alias("bitmap")))


def _positions(bitmap: Column) -> Column:
    def of_word(w: Column) -> Column:
        bits = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda b: F.getbit(w.bits, b) == 1)
        return F.transform(bits, lambda b: w.word * 64 + b)

    return F.flatten(F.transform(bitmap, of_word))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_docs: int = 5,
                      min_chars: int = 40) -> DataFrame:
    """``row`` (all columns of the input row as a struct), ``kept_text``, ``n_lines`` and ``n_dropped``.

    Each input row gives one row.  A null or empty text is one empty line.  Remaining lines
    keep their order; a document that loses every line has an empty text.
    """
    bitmaps = dropped_line_bitmaps(docs, id_col, text, min_docs, min_chars)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), text_or_empty(text).alias("own_text"))
    joined = rows.join(bitmaps, F.col("own_id").eqNullSafe(F.col("id")) & (_text_key(F.col("own_text")) == F.col("text_key")), "left")

    def keep(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), _positions(F.col("bitmap")))
        return F.struct(F.array_join(F.transform(left, lambda i: lines[i]), "\n").alias("text"), F.size(left).alias("n"))

    n_lines = F.size(F.split("own_text", "\n")).cast("long")
    return (joined.withColumn("kept", F.when(F.col("bitmap").isNotNull(), let(F.split("own_text", "\n"), keep)))
            .select("row", F.coalesce("kept.text", "own_text").alias("kept_text"), n_lines.alias("n_lines"),
                    (n_lines - F.coalesce(F.col("kept.n").cast("long"), n_lines)).alias("n_dropped")))


@job
def document_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the digest of the remaining text of every document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
