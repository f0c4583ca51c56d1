"""From raw documents to token ids: toxic texts, shared lines, near-duplicates and benchmark passages go first.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that the next one
works on, with the columns of the ``documents`` table; the last returns token ids.  ``run``
writes every stage's result to shared storage and reads it back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floe.llm import byte_pairs, decontaminate, line_dedup, similar_texts, toxicity
from floe.llm.columns import read_corpus, text_or_empty
from floe.llm.staging import stage
from floe.session import job


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the model learned from ``labels`` does not flag."""
    scored = toxicity.score_texts(docs, toxicity.fit_on_labels(spark, data_dir))
    return scored.where(F.col("score") < toxicity.FLAG_AT).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each without the lines that other documents keep; ``n_chars`` follows the text."""
    kept = line_dedup.drop_shared_lines(docs)
    changed = {"text": F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("row.text")),
               "n_chars": F.when(F.col("n_dropped") > 0, F.char_length("kept_text").cast("long")).otherwise(F.col("row.n_chars"))}
    return kept.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return similar_texts.keep_one_of_each_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    keyed = docs.select(similar_texts.text_key(text_or_empty("text")).alias("key"), "text")
    found = decontaminate.benchmark_passages(keyed, read_corpus(spark, data_dir, "benchmark"), id_col="key").select("row_id").distinct()
    rows = docs.select(F.struct("*").alias("row"), similar_texts.text_key(text_or_empty("text")).alias("key"))
    return rows.join(found, F.col("key") == F.col("row_id"), "left_anti").select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"), "ids", F.decode("bytes", "UTF-8").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("similar_texts", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("tokens", tokenise),
]


@job
def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), f"pipeline/{name}")
    return docs
