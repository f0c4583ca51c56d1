"""Similarity join on word n-grams: MinHash bands propose pairs, full n-gram sets decide.

Equal texts are one node of the graph, however many rows hold them.  Texts with an equal band
are a bucket, and every pair in a bucket is compared.  Large buckets are cut into parts, and
each task compares one part with another by a product of matrices.  It returns a row for each
text, with its number of links and a text of its class, so pairs never become rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floe.llm.columns import read_corpus, text_key, text_or_empty
from floe.llm.components import components
from floe.llm.hashing import BASE, gram_hashes, mix, word_hashes
from floe.llm.staging import stage
from floe.session import job

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
ROWS = 6
# A part of a bucket holds about so many texts and bytes at most.
PART_TEXTS, PART_BYTES = 1024, 8 << 20
COLUMNS = 4096
FILTER_WORDS = 1 << 18


def band_count(similarity: float, rows: int, recall: float) -> int:
    """Bands of ``rows`` hashes needed for a pair of that similarity to share one with chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def _bands(texts: pa.StringArray, words: int, bands: int, rows: int) -> np.ndarray:
    """The band hashes of each text, a row of zeros for a text without words."""
    r = np.random.default_rng(17)
    factor = r.integers(1 << 62, size=bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    grams, at = gram_hashes(*word_hashes(texts), words)
    filled = np.flatnonzero(np.diff(at))
    out = np.zeros((len(texts), bands), np.uint64)
    if len(filled):
        for i, f in enumerate(factor):
            least = np.minimum.reduceat(grams * f, at[filled])
            out[filled, i // rows] = mix(out[filled, i // rows] * np.uint64(BASE) + least + np.uint64(i))
    return out


def _with_bands(texts: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """``key``, ``id`` and ``bands`` (empty for a text without words) from ``key``, ``id`` and ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                found = _bands(part.column("text").cast(pa.string()), words, bands, rows)
                sizes = np.where(found.any(axis=1), bands, 0)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                values = pa.array(found[sizes > 0].ravel().view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column("key"), part.column("id"), pa.ListArray.from_arrays(offsets, values)],
                                                 names=["key", "id", "bands"])

    return texts.select("key", "id", "text").mapInArrow(run, f"key binary, id {texts.schema['id'].dataType.simpleString()}, bands array<long>")


def _shared(values: np.ndarray, owner: np.ndarray, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many different values each owner has, and how many each of ``one`` has in common with each of ``other``."""
    n = int(max(one.max(), other.max())) + 1
    kinds, kind = np.unique(values, return_inverse=True)
    owner, kind = np.divmod(np.unique(owner * max(len(kinds), 1) + kind), max(len(kinds), 1))
    sizes = np.bincount(owner, minlength=n)
    several = np.bincount(kind, minlength=len(kinds)) > 1
    owner, kind = owner[several[kind]], (np.cumsum(several) - 1)[kind[several[kind]]]
    order = np.argsort(kind, kind="stable")
    owner, kind = owner[order], kind[order]
    both = np.zeros((len(one), len(other)))
    for start in range(0, int(several.sum()), COLUMNS):
        a, b = np.searchsorted(kind, [start, start + COLUMNS])
        has = np.zeros((n, int(kind[b - 1]) - start + 1), np.float32)
        has[owner[a:b], kind[a:b] - start] = 1
        both += has[one] @ has[other].T
    return sizes, both


def _roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column the least row that links lead to; a column without a link gets the number of rows."""
    n = len(linked)
    rows = np.arange(n)
    while True:
        columns = np.where(linked, rows[:, None], n).min(axis=0)
        least = np.minimum(rows, np.where(linked, columns, n).min(axis=1))
        if (least == rows).all():
            return rows, columns
        rows = least


def _compared(blocks: DataFrame, words: int, similarity: float) -> DataFrame:
    """``key``, ``root`` and ``n_links`` for every text of a block that has links there.

    A block is the texts of two parts, ``low`` and ``high``, of the bucket ``band``.  Texts are
    linked if their full n-gram sets reach ``similarity``.  A link counts only in the first of
    the buckets that its two texts share.
    """
    def run(block: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        band, low, high = (x.as_py() for x in block)
        part = table["part"].to_numpy()
        one, other = np.flatnonzero(part == low), np.flatnonzero(part == high)
        key = table["key"].combine_chunks()
        if not len(one) or not len(other) or len(part) < 2:
            return pa.table([key[:0], key[:0], pa.array([], pa.int64())], names=["key", "root", "n_links"])
        grams, at = gram_hashes(*word_hashes(table["text"].combine_chunks().cast(pa.string())), words)
        sizes, both = _shared(grams, np.repeat(np.arange(len(part)), np.diff(at)), one, other)
        linked = both >= similarity * (sizes[one][:, None] + sizes[other] - both) - 1e-9
        bands = table["bands"].combine_chunks()
        values, owner = bands.flatten().to_numpy(), np.repeat(np.arange(len(part)), bands.value_lengths().to_numpy())
        linked &= _shared(values[values < band], owner[values < band], one, other)[1] == 0
        if low == high:
            np.fill_diagonal(linked, False)
            member, n = one, linked.sum(axis=1)
            # A text is both a row and a column here, which joins the two.
            np.fill_diagonal(linked, True)
            root = _roots(linked)[0]
        else:
            member, n = np.concatenate([one, other]), np.concatenate([linked.sum(axis=1), linked.sum(axis=0)])
            root = np.concatenate(_roots(linked))
        member, root, n = member[n > 0], root[n > 0], n[n > 0]
        return pa.table([key.take(pa.array(member)), key.take(pa.array(one[root])), pa.array(n.astype(np.int64))], names=["key", "root", "n_links"])

    return blocks.groupBy("band", "low", "high").applyInArrow(run, "key binary, root binary, n_links long")


def _blocks(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Every text of a bucket, once for each part of the bucket that its own part is compared with."""
    parts = (members.join(texts.select("key", F.octet_length("text").alias("size")), "key").groupBy("band")
             .agg(F.least(F.count("*"), F.ceil(F.greatest(F.count("*") / PART_TEXTS, F.sum("size") / PART_BYTES))).alias("parts")))
    placed = members.join(parts, "band").withColumn("part", F.pmod(F.xxhash64("key"), F.greatest("parts", F.lit(1))))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest("parts", F.lit(1)) - 1)).alias("with")
    return (placed.select("band", "key", "part", others)
            .select("band", "key", "part", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"))
            .join(texts, "key"))


def _labelled(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds ``label``, the class of each ``key``; a text without a link is its own class."""
    return texts.join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("label", F.coalesce("label", "key"))


def _buckets(bands: DataFrame) -> DataFrame:
    """The texts, two or more, that share a ``band``; of several buckets with the same texts only one stays."""
    same = [F.bit_xor(F.xxhash64("key", F.lit(seed))).alias(f"texts_{seed}") for seed in (1, 2)]
    several = bands.groupBy("band").agg(F.count("*").alias("n"), *same).where("n > 1")
    return bands.join(several.groupBy("n", "texts_1", "texts_2").agg(F.min("band").alias("band")).select("band"), "band")


def _likely(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``keys``, so that their texts need no shuffle.

    Every key sets one of ``64 * FILTER_WORDS`` bits, which are broadcast.  Their number is fixed:
    with very many keys more rows pass, and none is ever lost.
    """
    place = F.pmod(F.xxhash64("key"), F.lit(64 * FILTER_WORDS))
    bits = keys.select(place.alias("place")).groupBy(F.floor(F.col("place") / 64).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))).alias("bits"))
    found = rows.withColumn("place", place).withColumn("word", F.floor(F.col("place") / 64)).join(F.broadcast(bits), "word")
    return found.where(F.getbit("bits", (F.col("place") % 64).cast("int")) == 1).select(rows.columns)


def similar_text_classes(docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = WORDS,
                         similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``id``, ``key`` (of the text), ``class_key``, ``class_id``, ``n_copies`` and ``n_links`` for every row.

    Texts are linked if their sets of ``words``-word n-grams have at least that Jaccard
    similarity; a shorter text is one n-gram.  A class is a set of texts joined by links and
    ``class_id`` its least document id (null only if all its ids are); ``class_key`` also tells
    classes apart whose rows repeat an id.  ``n_copies`` counts
    the other rows with the same text, ``n_links`` the different texts similar to it.  A null text counts as empty, and empty texts are copies of each other.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text).alias("text")).withColumn("key", text_key(F.col("text")))
    signed = stage(_with_bands(rows, words, band_count(similarity, ROWS, recall), ROWS), "bands")
    bands = signed.groupBy("key").agg(F.first("bands").alias("bands")).select("key", F.explode("bands").alias("band"))
    members = stage(_buckets(bands), "buckets")
    wanted = members.groupBy("key").agg(F.collect_list("band").alias("bands"))
    texts = stage(_likely(rows.select("key", "text"), members).dropDuplicates(["key"]).join(wanted, "key"), "texts")
    similar = stage(_compared(_blocks(members, texts), words, similarity), "similar")
    labels = components(similar.where("key != root").select(F.col("key").alias("a"), F.col("root").alias("b")))

    copies = signed.groupBy("key").agg(F.min("id").alias("least"), F.count("*").alias("n"))
    degree = similar.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    labelled = _labelled(copies, labels).join(degree, "key", "left")
    classes = labelled.groupBy("label").agg(F.min("least").alias("class_id"))
    nodes = labelled.join(classes, "label").select("key", F.col("label").alias("class_key"), "class_id", "n",
                                                   F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return signed.select("key", "id").join(nodes, "key").select("id", "key", "class_key", "class_id", (F.col("n") - 1).alias("n_copies"), "n_links")


def keep_one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with, of every class of similar texts, only one row: that with the least id."""
    kept = (similar_text_classes(docs, id_col, text).groupBy("class_key")
            .agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first")).select("first.id", "first.key"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), text_key(text_or_empty(text)).alias("own_key"))
    return (rows.join(kept, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("key")), "left_semi")
            .dropDuplicates(["own_id", "own_key"]).select("row.*"))


@job
def document_similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate texts that every document belongs to."""
    classes = similar_text_classes(read_corpus(spark, data_dir, "documents"))
    return classes.select(F.col("id").alias("doc_id"), "class_id", "n_copies", "n_links")
