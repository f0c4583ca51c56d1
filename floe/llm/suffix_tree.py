"""Language-model scores by a probabilistic suffix tree over the bytes of UTF-8.

A context (the one to six bytes before a place) is kept as a state only if what follows it
differs from what its shorter suffix predicts by more than chance.  The next byte's
distribution in a state is smoothed with that of the shorter one, and each byte is scored in
the longest state that ends there.  Every character of every script takes part, and the
number of states grows with the text.  A plain word-frequency score comes with it.

A place is one number: the next byte, then the bytes before it from the nearest to the
farthest.  All places where a byte follows a state are then an interval of numbers, and the
tree becomes a table of intervals, each with what it adds to the log-probability.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floe.llm.columns import read_corpus, text_key, text_or_empty
from floe.llm.hashing import word_hashes
from floe.llm.popular import join_facts
from floe.llm.staging import stage
from floe.session import job

# Six bytes are six Latin letters or two Chinese characters; with the next byte they fit into one long.
DEPTH = 6
# UTF-8 has no byte from F8 on: END stands before and after a text, ANY for whatever follows a context.
END, ANY = 0xF8, 0xF9
SMOOTHING = 4.0
# A state needs so many sightings, and for every byte seen after it so much more likelihood (twice
# its logarithm) than its shorter suffix gives: a chi-square value exceeded by chance once in 1,000 times.
SIGHTINGS = 16
DIVERGENCE = 10.83
# Intervals that a task holds at once; a larger tree is applied in several passes.
BLOCK_INTERVALS = 4_000_000
PLACES = 1 << 22
FREQUENT_WORDS = 200_000


def _places(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all texts, A to Z as a to z and the end of each text included, and where each text's places begin."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.empty(0, np.uint8)
    sizes = np.diff(ends)
    # ``DEPTH`` ends between two texts: the first of them closes the text before.  Eight bytes can be read from every place.
    line = np.full(len(raw) + DEPTH * len(texts) + 8, END, np.uint8)
    inside = np.arange(len(raw)) + np.repeat(DEPTH * np.arange(1, len(texts) + 1), sizes)
    line[inside] = np.where((raw >= 65) & (raw <= 90), raw + 32, raw)
    # Read as one little-endian number, the bytes up to the next one have that next byte on top.
    code = np.ndarray(len(line) - 7, "<u8", line, strides=(1,))
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    wanted = np.arange(begins[-1]) + np.repeat((DEPTH - 1) * np.arange(len(texts)), sizes + 1)
    return code[wanted] & np.uint64((1 << 8 * (DEPTH + 1)) - 1), begins


def _count_words(texts: DataFrame) -> DataFrame:
    """``value`` and ``n``: how often the word with each hash comes up in the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                hashes = word_hashes(batch.column(0).slice(start, 512).cast(pa.string()), lower=True)[0]
                values, n = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n.astype(np.int64))], names=["value", "n"])

    return texts.mapInArrow(run, "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))


def _count_places(texts: DataFrame) -> DataFrame:
    """``place`` and ``n`` for all places of the texts; tasks add up long stretches before anything is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            values, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n.astype(np.int64))], names=["place", "n"])

        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                held.append(_places(batch.column(0).slice(start, 1024).cast(pa.string()))[0])
                size += len(held[-1])
                if size >= PLACES:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return texts.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))


def _nearest(place: Column, depth: int) -> Column:
    """``place`` with only the next byte and ``depth`` bytes before it."""
    return place.bitwiseAND(F.lit(-1 << (8 * (DEPTH - depth))))


def learn(texts: DataFrame) -> DataFrame:
    """The tree of all rows of ``text``: ``start``, ``depth`` and ``adds`` for each interval.

    An interval holds the places that agree with ``start`` in the next byte and ``depth``
    bytes before it.  The natural logarithm of a byte's chance is what all intervals add that
    hold its place, or its place with ``ANY`` as the next byte.
    """
    counts = [stage(_count_places(texts), "places")]
    for depth in range(DEPTH - 1, -1, -1):
        shorter = counts[0].groupBy(_nearest(F.col("place"), depth).alias("place")).agg(F.sum("n").alias("n"))
        counts.insert(0, stage(shorter, f"places_{depth}"))
    total = counts[0].agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    every = texts.sparkSession.range(END + 1).select(F.shiftleft("id", 8 * DEPTH).alias("place"))
    chance = (F.coalesce("n", F.lit(0)) + 0.5) / (total + 0.5 * (END + 1))
    known = stage(every.join(counts[0], "place", "left").select(
        "place", chance.alias("chance"), F.log(chance).alias("value"), F.lit(0.0).alias("passed")), "states_0")
    tree = known.select(F.col("place").alias("start"), F.lit(0).alias("depth"), F.col("value").alias("adds"))
    for depth in range(1, DEPTH + 1):
        # At most 249 bytes follow a context, so each of these groups is small.
        after = (counts[depth].withColumn("shorter", _nearest(F.col("place"), depth - 1))
                 .join(known.withColumnRenamed("place", "shorter"), "shorter")
                 .groupBy(F.col("place").bitwiseAND(F.lit((1 << 8 * DEPTH) - 1)).alias("context"))
                 .agg(F.sum("n").alias("seen"), F.first("passed").alias("passed"), F.sum(F.col("n") * F.log(F.col("n") / F.col("chance"))).alias("fit"),
                      F.collect_list(F.struct("place", "n", "chance", "value")).alias("next"))
                 .where(F.col("seen") >= SIGHTINGS)
                 .withColumn("kept", 2 * (F.col("fit") - F.col("seen") * F.log("seen")) > DIVERGENCE * F.size("next"))
                 .withColumn("passes", F.when(F.col("kept"), F.log(SMOOTHING / (F.col("seen") + SMOOTHING))).otherwise(0.0)))
        rows = after.select("context", "seen", "kept", "passes", (F.col("passed") + F.col("passes")).alias("passed"), F.explode("next").alias("x"))
        chance = F.when(F.col("kept"), (F.col("x.n") + SMOOTHING * F.col("x.chance")) / (F.col("seen") + SMOOTHING)).otherwise(F.col("x.chance"))
        # What a byte unseen in a state loses there is kept apart, in the interval of ANY.
        value = F.when(F.col("kept"), F.log(chance) - F.col("passed")).otherwise(F.col("x.value"))
        # Places outside states are only needed by longer contexts.
        states = stage((rows if depth < DEPTH else rows.where("kept")).select("context", "kept", "passes", "passed", "x.place", chance.alias("chance"), value.alias("value"),
                                   (value - F.col("x.value")).alias("adds")), f"states_{depth}")
        known = states.select("place", "chance", "value", "passed")
        kept = states.where("kept")
        contexts = kept.groupBy("context").agg(F.first("passes").alias("adds"))
        tree = (tree.unionByName(kept.select(F.col("place").alias("start"), F.lit(depth).alias("depth"), "adds"))
                .unionByName(contexts.select(F.col("context").bitwiseOR(F.lit(ANY << 8 * DEPTH)).alias("start"),
                                             F.lit(depth).alias("depth"), "adds")))
    return stage(tree, "tree")


Steps = tuple[np.ndarray, np.ndarray]


def as_steps(intervals: pa.Table) -> Steps:
    """The sum of all intervals as a step function: where each step begins, and its value."""
    start = intervals["start"].to_numpy().view(np.uint64)
    adds = intervals["adds"].to_numpy()
    stop = start + (np.uint64(1) << (8 * (DEPTH - intervals["depth"].to_numpy())).astype(np.uint64))
    at, step = np.unique(np.concatenate([start, stop]), return_inverse=True)
    change = np.bincount(step, np.concatenate([adds, -adds]), len(at))
    return np.concatenate([np.zeros(1, np.uint64), at]), np.concatenate([[0.0], np.cumsum(change)])


def tree_scores(texts: pa.StringArray, steps: Steps) -> np.ndarray:
    """log10 of each text's probability, its end included, as far as the intervals in ``steps`` add to it."""
    at, value = steps
    place, begins = _places(texts)
    each = np.empty(len(place))
    for start in range(0, len(place), PLACES):
        # Most places come up many times.  Each different one is looked up once, in order, which keeps to near memory.
        coded = pa.array(place[start:start + PLACES]).dictionary_encode()
        order = np.argsort(coded.dictionary.to_numpy())
        once = coded.dictionary.to_numpy()[order]
        context = once & np.uint64((1 << 8 * DEPTH) - 1) | np.uint64(ANY << 8 * DEPTH)
        adds = np.empty(len(once))
        adds[order] = value[np.searchsorted(at, once, "right") - 1] + value[np.searchsorted(at, context, "right") - 1]
        each[start:start + PLACES] = adds[coded.indices.to_numpy()]
    return np.add.reduceat(each, begins[:-1]) / np.log(10) if len(texts) else np.empty(0)


def _further_scores(texts: DataFrame, blocks: list[Broadcast[Steps]]) -> DataFrame:
    """``key``, ``copies`` and ``further``, what the intervals of ``blocks`` add to the score, for each different text."""
    def one_pass(steps: Broadcast[Steps]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 1024):
                    part = batch.slice(start, 1024)
                    yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(tree_scores(part.column("text").cast(pa.string()), steps.value))],
                                                     names=["key", "further"])

        return (texts.select("text", text_key(F.col("text")).alias("key")).mapInArrow(run, "key binary, further double")
                .groupBy("key").agg(F.first("further").alias("further"), F.count("*").alias("copies")))

    passes = functools.reduce(DataFrame.unionByName, map(one_pass, blocks))
    return passes.groupBy("key").agg(F.sum("further").alias("further"), F.first("copies").alias("copies"))


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``training``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for every row.

    Learns from the rows where ``training`` holds (null: it does not).  Tokens are the words
    with A to Z in lower case, and one end of text.  ``base_score`` adds up log10 of each
    token's add-half frequency.  A null text counts as empty: only its end is scored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), text_or_empty(text).alias("text"))
    known = rows.where("training").select("text")
    tree = learn(known)
    blocks = max(1, -(-tree.count() // BLOCK_INTERVALS))

    def block(number: int) -> Broadcast[Steps]:
        part = tree.where(F.pmod(F.xxhash64("start", "depth"), F.lit(blocks)) == number)
        return spark.sparkContext.broadcast(as_steps(part.toArrow()))

    steps = block(0)
    counts = stage(_count_words(known), "words")
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = known.count()
    total, kinds = words + ends, distinct + (ends > 0)
    scale = float(np.log10(total + 0.5 * (kinds + 1)))
    # Frequent words, a bounded number, are looked up in the tasks; only rare ones are joined.
    often = counts.orderBy(F.desc("n"), "value").limit(FREQUENT_WORDS).toPandas().sort_values("value")
    frequent = spark.sparkContext.broadcast((often["value"].to_numpy(np.int64), np.log10(often["n"].to_numpy(np.float64) + 0.5)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, logs = frequent.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                texts = part.column("text").cast(pa.string())
                hashes, begins = word_hashes(texts, lower=True)
                hashes = hashes.view(np.int64)
                place = np.minimum(np.searchsorted(values, hashes), max(len(values) - 1, 0))
                found = values[place] == hashes if len(values) else np.zeros(len(hashes), bool)
                log = np.concatenate([[0.0], np.cumsum(np.where(found, logs[place], 0.0) if len(values) else np.zeros(len(hashes)))])
                n_found = np.concatenate([[0], np.cumsum(found)])
                rare = pa.ListArray.from_arrays((begins - n_found[begins]).astype(np.int32), pa.array(hashes[~found]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("key"), part.column("training"), pa.array(np.diff(begins)), pa.array(np.diff(n_found[begins])),
                     pa.array(np.diff(log[begins])), pa.array(tree_scores(texts, steps.value)), rare],
                    names=["id", "key", "training", "words", "known", "log", "score", "rare"])

    kind = rows.schema["id"].dataType.simpleString()
    looked = rows.withColumn("key", text_key(F.col("text"))).mapInArrow(
        run, f"id {kind}, key binary, training boolean, words long, known long, log double, score double, rare array<long>")
    looked = stage(looked.withColumn("row", F.monotonically_increasing_id()), "looked-up")
    if blocks > 1:
        added = stage(_further_scores(rows.select("text"), [block(i) for i in range(1, blocks)]), "further-scores")
        looked = stage(join_facts(looked, added, "key").withColumn("score", F.col("score") + F.col("further")).drop("further", "copies"), "scored")
    rest = (looked.select("row", F.explode("rare").alias("value")).join(counts, "value", "left").groupBy("row")
            .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log"), F.count("n").alias("rare_known")))
    end_log = float(np.log10(ends + 0.5))
    return looked.drop("rare").join(rest, "row", "left").select(
        "id", "training", (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log") + F.coalesce("rare_log", F.lit(0.0)) + end_log - (F.col("words") + 1) * scale).alias("base_score"), "score")


@job
def document_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and word-frequency scores of every document, learned from four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = score_texts(read_corpus(spark, data_dir, "documents"), ~held_out)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
