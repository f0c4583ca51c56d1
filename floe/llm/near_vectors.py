"""Near-duplicate vectors: spherical caps propose pairs, cosines in double precision decide.

A filter is a direction; a vector passes it if its cosine with that direction is within a
margin of the best it has with any.  Directions are all combinations of a few short random codes, one for each block of
a randomly rotated vector, so the filters that a vector passes are listed without trying all.
Vectors that pass the same filter are a bucket.  Each task compares one part of a bucket with
another by a product of matrices and returns a row for each vector, never one for each pair.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floe.llm.columns import read_corpus
from floe.llm.components import components
from floe.llm.popular import join_facts
from floe.llm.staging import stage
from floe.session import job

SIMILARITY = 0.93
RECALL = 0.995
# Filters for each vector of the table, so that unrelated vectors seldom share one.
FILTERS_PER_VECTOR = 8
# The longest code of a block; more filters take more blocks.  Shorter vectors than SHORT are one block.
CODE, SHORT = 4096, 16
# A part of a bucket holds about so many vectors; a task compares this many with as many others at once.
PART, TILE = 8192, 1024
TRIALS = 2000


class Caps(NamedTuple):
    """Filters for vectors of one length: a rotation, a code for each block of dimensions, and how far below the best score passes."""

    rotation: np.ndarray
    codes: list[np.ndarray]
    margin: float


def listed(vectors: np.ndarray, caps: Caps) -> tuple[np.ndarray, np.ndarray]:
    """Row and filter of every vector that passes a filter, ordered by row, then filter.

    Codes are chosen block by block; a choice is dropped as soon as even the best codes of the
    remaining blocks could not lift it into the margin.
    """
    turned = vectors @ caps.rotation
    blocks = np.split(turned, np.cumsum([c.shape[1] for c in caps.codes])[:-1], axis=1)
    scores = [b @ c.T for b, c in zip(blocks, caps.codes, strict=True)]
    ahead = np.cumsum([s.max(axis=1) for s in scores[::-1]], axis=0)[::-1]
    row, code, total = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
    for i, score in enumerate(scores):
        needed = ahead[0][row] - caps.margin - total - (ahead[i + 1][row] if i + 1 < len(scores) else 0)
        at, choice = np.nonzero(score[row] >= needed[:, None] - 1e-12)
        row, code, total = row[at], code[at] * len(caps.codes[i]) + choice, total[at] + score[row[at], choice]
    return row, code


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@functools.lru_cache(maxsize=8)
def caps(size: int, filters: int, similarity: float, recall: float) -> Caps:
    """About ``filters`` filters for vectors of ``size`` numbers.

    The margin is the least at which a share ``recall`` of random pairs, turned apart
    by exactly the angle of ``similarity``, pass a common filter.  Closer pairs do more often.
    """
    r = np.random.default_rng(5)
    blocks = 1 if size < SHORT else max(2, math.ceil(math.log(filters, CODE)))
    length = min(CODE, math.ceil(filters ** (1 / blocks)))
    rotation = np.linalg.qr(r.standard_normal((size, size)))[0]
    codes = [_unit(r.standard_normal((length, len(part)))) / math.sqrt(blocks) for part in np.array_split(np.arange(size), blocks)]
    one = _unit(r.standard_normal((TRIALS, size)))
    aside = r.standard_normal((TRIALS, size))
    aside = _unit(aside - (aside * one).sum(axis=1, keepdims=True) * one) if size > 1 else 0 * aside
    other = similarity * one + math.sqrt(1 - similarity ** 2) * aside
    margin = 0.0
    while True:
        found = Caps(rotation, codes, margin)
        seen = [row * length ** blocks + code for row, code in (listed(one, found), listed(other, found))]
        both = np.unique(np.intersect1d(*seen, assume_unique=True) // length ** blocks)
        if len(both) >= recall * TRIALS:
            return found
        margin += 0.005


def _signed(vectors: DataFrame, filters: int, similarity: float, recall: float) -> DataFrame:
    """``key``, ``id``, ``label``, ``unit`` (the vector as bytes, scaled to length one) and ``caps`` of every row.

    The key stands for label and direction.  It is null for vectors that can have no links.
    """
    def sign(labels: list, lists: list) -> tuple[list, list]:
        units, passed = [None] * len(lists), [[]] * len(lists)
        sizes = {}
        for i, (label, numbers) in enumerate(zip(labels, lists, strict=True)):
            if label is not None and numbers and None not in numbers:
                sizes.setdefault(len(numbers), []).append(i)
        for size, places in sizes.items():
            x = np.array([lists[i] for i in places], np.float64)
            # Scaling by the greatest number first keeps squares from overflowing or vanishing.
            most = np.abs(x).max(axis=1)
            sound = np.isfinite(most) & (most > 0)
            places, x = np.array(places)[sound], _unit(x[sound] / most[sound, None])
            if not len(x):
                continue
            row, code = listed(x, caps(size, filters, similarity, recall))
            for i, u, found in zip(places, x, np.split(code, np.searchsorted(row, np.arange(1, len(x)))), strict=True):
                units[i], passed[i] = u.tobytes(), found.tolist()
        return units, passed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                units, passed = sign(part.column("label").to_pylist(), part.column("vector").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("label"), pa.array(units, pa.binary()), pa.array(passed, pa.list_(pa.int64()))],
                    names=["id", "label", "unit", "caps"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    signed = vectors.select("id", "label", "vector").mapInArrow(run, f"id {kinds['id']}, label {kinds['label']}, unit binary, caps array<long>")
    return signed.withColumn("key", F.when(F.col("unit").isNotNull(), F.unhex(F.md5(F.concat(
        F.encode(F.col("label").cast("string"), "UTF-8"), F.lit(b"\0"), "unit")))))


def _buckets(nodes: DataFrame) -> DataFrame:
    """``bucket`` and ``key`` of the vectors, two or more, that pass the same filter and have the same label and length.

    Of several buckets with the same vectors only one stays.
    """
    passed = (nodes.select("key", "label", F.octet_length("unit").alias("length"), F.explode("caps").alias("cap"))
              .select("key", F.xxhash64("label", "length", "cap").alias("bucket")))
    same = [F.bit_xor(F.xxhash64("key", F.lit(seed))).alias(f"keys_{seed}") for seed in (1, 2)]
    several = passed.groupBy("bucket").agg(F.count("*").alias("n"), *same).where("n > 1")
    return passed.join(several.groupBy("n", "keys_1", "keys_2").agg(F.min("bucket").alias("bucket")).select("bucket"), "bucket")


def _blocks(members: DataFrame, nodes: DataFrame, part: int) -> DataFrame:
    """Every vector of a bucket, once for each part of the bucket that its own part is compared with."""
    parts = members.groupBy("bucket").agg(F.ceil(F.count("*") / part).alias("parts"))
    placed = members.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("key"), "parts"))
    return (placed.select("bucket", "key", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("with"))
            .select("bucket", "key", "part", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"))
            .join(nodes, "key"))


def _earlier(buckets: list[np.ndarray], bucket: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the vectors in a block are in which earlier bucket, as pairs of vector and bucket number."""
    owner = np.repeat(np.arange(len(buckets)), [len(b) for b in buckets])
    values = np.concatenate(buckets)
    owner, values = owner[values < bucket], values[values < bucket]
    return owner, np.unique(values, return_inverse=True)[1]


def _linked_classes(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
    """The least place of ``n`` that links between ``rows`` and ``columns`` lead to, for each place."""
    root = np.arange(n)
    while True:
        before = root.copy()
        root[columns] = np.minimum(root[columns], np.where(linked, root[rows][:, None], n).min(axis=0))
        root[rows] = np.minimum(root[rows], np.where(linked, root[columns], n).min(axis=1))
        if (root == before).all():
            return root


def _compared(blocks: DataFrame, similarity: float) -> DataFrame:
    """``key``, ``root`` (a vector of its class) and ``n_links``, one or more rows for every vector with links in a block.

    A link counts in the first bucket that its two vectors share.
    """
    def run(block: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        bucket, low, high = (x.as_py() for x in block[:3])
        part, copies = table["part"].to_numpy(), table["copies"].to_numpy()
        x = np.frombuffer(b"".join(table["unit"].to_pylist()), np.float64).reshape(len(table), -1)
        owner, earlier = _earlier([np.array(b, np.int64) for b in table["buckets"].to_pylist()], bucket)
        one, other = np.flatnonzero(part == low), np.flatnonzero(part == high)
        found = [np.empty((3, 0), np.int64)]

        def seen(rows: np.ndarray) -> np.ndarray:
            place = np.full(len(table), -1)
            place[rows] = np.arange(len(rows))
            inside = place[owner] >= 0
            out = np.zeros((len(rows), int(earlier.max(initial=-1)) + 1), np.float32)
            out[place[owner[inside]], earlier[inside]] = 1
            return out

        for i in range(0, len(one), TILE):
            rows = one[i:i + TILE]
            rows_seen = seen(rows)
            for j in range(i if low == high else 0, len(other), TILE):
                columns = other[j:j + TILE]
                linked = (x[rows] @ x[columns].T >= similarity) & (rows[:, None] != columns)
                if linked.any():
                    linked &= rows_seen @ seen(columns).T == 0
                if linked.any():
                    links = np.zeros(len(table), np.int64)
                    links[rows] = linked @ copies[columns]
                    if low != high or i != j:
                        links[columns] = copies[rows] @ linked
                    members = np.flatnonzero(links)
                    found.append(np.stack([members, _linked_classes(linked, rows, columns, len(table))[members], links[members]]))
        member, root, links = np.concatenate(found, axis=1)
        key = table["key"].combine_chunks()
        return pa.table([key.take(pa.array(member)), key.take(pa.array(root)), pa.array(links)], names=["key", "root", "n_links"])

    # Label and length keep vectors apart whose buckets have the same hash by chance.
    return (blocks.withColumn("length", F.octet_length("unit")).groupBy("bucket", "low", "high", "label", "length")
            .applyInArrow(run, "key binary, root binary, n_links long"))


def near_vector_classes(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label",
                        similarity: float = SIMILARITY, recall: float = RECALL, part: int = PART) -> DataFrame:
    """``id``, ``n_links`` (other rows linked to it), ``component_id`` (least id reached by links) and ``kept`` for every row.

    Two rows are linked if their labels are equal and not null and the cosine of their vectors
    is at least ``similarity``.  No pair below it is linked; of pairs exactly at it a share
    ``recall`` is found, and nearly all of those well above.  Only vectors of equal length
    are compared.  A vector that is null, empty or zero, or holds a null, NaN or infinity, has no
    links and is kept.  Of a component with only null ids all rows are kept.  Repeated rows
    are linked with each other; other columns are left out.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    filters = FILTERS_PER_VECTOR * max(rows.count(), 1024)
    signed = stage(_signed(rows, filters, similarity, recall), "signed_vectors")
    nodes = stage(signed.where("key IS NOT NULL").groupBy("key").agg(
        F.first("label").alias("label"), F.first("unit").alias("unit"), F.first("caps").alias("caps"),
        F.min("id").alias("least"), F.count("*").alias("copies")), "vectors")
    members = stage(_buckets(nodes), "vector_buckets")
    in_buckets = members.groupBy("key").agg(F.collect_list("bucket").alias("buckets"))
    wanted = stage(nodes.select("key", "label", "unit", "copies").join(in_buckets, "key"), "compared_vectors")
    near = stage(_compared(_blocks(members, wanted, part), similarity), "near_vectors")
    labels = components(near.where("key != root").select(F.col("key").alias("a"), F.col("root").alias("b")))

    degree = near.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    labelled = (nodes.select("key", "least", "copies").join(degree, "key", "left").join(labels.withColumnRenamed("node", "key"), "key", "left")
                .withColumn("component", F.coalesce("label", "key")))
    least = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    facts = labelled.join(least, "component").select(
        "key", "copies", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = join_facts(signed.where("key IS NOT NULL").select("id", "key"), stage(facts, "vector_classes"), "key")
    alone = signed.where("key IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return (linked.select("id", "n_links", "component_id").unionByName(alone)
            .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))))


@job
def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and classes of near-duplicates among the embeddings."""
    return near_vector_classes(read_corpus(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")
