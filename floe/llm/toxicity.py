"""Toxicity scores: boosted trees over dense text features, calibrated by isotonic regression.

The lexicon is learned too: word beginnings that stand in toxic texts far more often than
chance allows.  Training reads a bounded sample of labelled rows; scoring is one pass of
SQL functions and the fitted trees over all texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floe.llm.columns import let, read_corpus, text_or_empty
from floe.session import job

TRAINING_ROWS = 10_000
LEXICON_SIZE = 200
FLAG_AT = 0.7
# Pronouns of the second person in English, French, German and Spanish.
SECOND_PERSON = ("you", "your", "yours", "tu", "toi", "vous", "votre", "du", "dich", "dein", "ihr", "usted", "ustedes", "tú")
FEATURES = ("strong_words", "strong_rate", "weak_words", "weak_rate", "near_second_person", "capitals", "exclamations",
            "punctuation", "obfuscated")


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings: ``strong`` ones mark a text by themselves, ``weak`` ones by their number."""

    strong: tuple[str, ...] = ()
    weak: tuple[str, ...] = ()


@dataclass(frozen=True)
class ToxicityModel:
    """``trees`` is None where no labelled text was toxic, or all were."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def _beginnings(text: Column) -> Column:
    """Distinct word beginnings of three to eight letters, and whole words up to twelve."""
    words = F.array_distinct(F.split(F.lower(text), "[^\\p{L}]+"))
    cut = F.transform(F.sequence(F.lit(3), F.lit(8)), lambda n: F.transform(words, lambda w: F.substr(w, F.lit(1), n)))
    whole = F.filter(words, lambda w: F.char_length(w) <= 12)
    return F.filter(F.array_distinct(F.concat(F.flatten(cut), whole)), lambda w: F.char_length(w) >= 3)


def learn_lexicon(labelled: DataFrame, size: int = LEXICON_SIZE) -> Lexicon:
    """Word beginnings whose share of toxic texts no chance explains, at most ``size`` of them.

    The likelihood ratio of a beginning has to exceed what the best of all the beginnings
    seen would reach by luck.  It is strong where nine in ten of its texts are toxic, and weak
    where toxic texts are merely three times as frequent as elsewhere.
    """
    total, toxic = labelled.agg(F.count("*"), F.sum("label")).first()
    if not toxic or toxic == total:
        return Lexicon()
    counts = (labelled.select("label", F.explode(_beginnings(F.col("text"))).alias("word"))
              .groupBy("word").agg(F.sum("label").alias("a"), F.count("*").alias("n")))
    share = toxic / total
    p = F.col("a") / F.col("n")
    ratio = 2 * (F.col("a") * F.log(p / share)
                 + F.when(F.col("a") < F.col("n"), (F.col("n") - F.col("a")) * F.log((1 - p) / (1 - share))).otherwise(0))
    tried = counts.count()
    found = (counts.withColumn("ratio", ratio).withColumn("p", p)
             .where((p >= min(3 * share, 0.9)) & (F.col("ratio") > 2 * math.log(max(tried, 2)) + 6))
             .orderBy(F.desc("ratio"), F.desc(F.char_length("word")), "word").limit(size).collect())

    def distinct(words: list[str]) -> tuple[str, ...]:
        """Of words that begin with one another, the first."""
        chosen: list[str] = []
        for word in words:
            if not any(word.startswith(c) or c.startswith(word) for c in chosen):
                chosen.append(word)
        return tuple(chosen)

    return Lexicon(distinct([r.word for r in found if r.p >= 0.9]), distinct([r.word for r in found if r.p < 0.9]))


def _begins_with(words: tuple[str, ...]) -> str:
    """A pattern for words that begin with one of ``words``; the first letters rule most words out at once."""
    return f"\\b(?=[{''.join(sorted({w[0] for w in words}))}])(?:{'|'.join(words)})"


def text_features(text: Column, lexicon: Lexicon) -> Column:
    """The dense features of one text as a struct of doubles.  Rates are per character."""
    chars = F.greatest(F.char_length(text), F.lit(1))
    # Longer beginnings come first, so a strong word is never read as a weak one that begins it.
    listed = tuple(sorted(lexicon.strong + lexicon.weak, key=lambda w: (-len(w), w)))

    def rate(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / chars

    def of(low: Column, found: Column) -> Column:
        strong = F.size(F.filter(found, lambda w: w.isin(*lexicon.strong)))
        weak = F.size(found) - strong
        near = (F.regexp_count(low, F.lit(_begins_with(SECOND_PERSON) + "\\b(?:\\P{L}+\\p{L}+){0,3}\\P{L}+" + _begins_with(listed)))
                if listed else F.lit(0))
        values = (strong, strong / chars, weak, weak / chars, F.when(F.size(found) > 0, near).otherwise(0),
                  rate("[A-ZÀ-ÖØ-Þ]"), rate("!"), rate("[?.,;:]"), rate("[@$*0-9](?<=[A-Za-z].)[A-Za-z]"))
        return F.struct(*[v.cast("double").alias(name) for name, v in zip(FEATURES, values, strict=True)])

    return let(F.lower(text), lambda low: let(
        F.regexp_extract_all(low, F.lit(_begins_with(listed)), F.lit(0)) if listed else F.array().cast("array<string>"),
        lambda found: of(low, found)))


def _with_vector(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Adds ``features``; the other columns of ``rows`` keep names of this module's own."""
    rows = rows.withColumn("dense", text_features(F.col("text"), lexicon)).select(*[c for c in rows.columns if c != "text"], "dense.*")
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).drop(*FEATURES)


def _margin(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("margin", vector_to_array("rawPrediction")[1]) \
        .drop("features", "rawPrediction", "probability", "prediction")


def fit(labelled: DataFrame, training_rows: int = TRAINING_ROWS, rounds: int = 15) -> ToxicityModel:
    """Learn from ``text`` and ``label`` (0 or 1); rows with another label are left out.

    Reads all rows if there are at most ``training_rows``, else a sample of about that many,
    drawn by the hash of the text.  Three quarters fit lexicon and trees, the rest the calibration.
    """
    rows = labelled.select(text_or_empty("text").alias("text"), F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    total = rows.count()
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    rows = rows.withColumn("draw", draw).where(F.col("draw") < 1_000_000 * training_rows / max(total, training_rows)).persist()
    try:
        fitting = rows.where(F.col("draw") % 4 != 3).select("text", "label")
        known, toxic = fitting.agg(F.count("*"), F.sum("label")).first()
        if not toxic or toxic == known:
            return ToxicityModel(Lexicon(), None, None, float(bool(toxic)))
        lexicon = learn_lexicon(fitting)
        vectors = _with_vector(rows, lexicon).repartition(2).persist()
        trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=rounds, maxDepth=3, seed=11).fit(
            vectors.where(F.col("draw") % 4 != 3))
        held = _margin(trees, vectors).where(F.col("draw") % 4 == 3).select(F.col("label").cast("double"), "margin")
        held = held if held.agg(F.count_distinct("label")).first()[0] == 2 else _margin(trees, vectors).select(
            F.col("label").cast("double"), "margin")
        calibration = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(held)
        vectors.unpersist()
        return ToxicityModel(lexicon, trees, calibration, toxic / known)
    finally:
        rows.unpersist()


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``row`` (all columns of the input row as a struct) and ``score`` from 0 to 1, a row for each row.

    A null text counts as empty and is scored like one.  Without trees every score is the
    one label seen, or 0 where none was.
    """
    rows = docs.select(F.struct("*").alias("row"), text_or_empty(text).alias("text"))
    if model.trees is None:
        return rows.select("row", F.lit(model.base_rate).alias("score"))
    scored = model.calibration.transform(_margin(model.trees, _with_vector(rows, model.lexicon)))
    return scored.select("row", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def fold(id_col: str = "doc_id") -> Column:
    """0, 1 or 2 by document id; fold 1 is never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3


def fit_on_labels(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The model of the labelled documents outside the held-out fold."""
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label")).where(fold() != 1)
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text").where(fold() != 1)
    return fit(docs.join(labels, "doc_id"))


@job
def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out from learning."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return score_texts(docs, fit_on_labels(spark, data_dir)).select(
        "row.doc_id", F.coalesce(F.expr("crc32(cast(cast(row.doc_id as string) as binary)) % 3 = 1"), F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= FLAG_AT).cast("int").alias("predicted"))
