"""How two tokenizers cut the same corpus: which of their tokens end together, and how often.

Every distinct text is tokenised and aligned once, however many rows hold it.  Its links count
once for each of those rows, and its measures are joined back to the rows by text.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floe.llm.byte_pairs import SPLIT
from floe.llm.columns import read_corpus, text_or_empty
from floe.llm.popular import join_facts
from floe.llm.similar_texts import text_key
from floe.llm.staging import stage
from floe.session import job

ALIGNED = ("key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "links array<struct<pair:long,n:long>>")


def _byte_of_character() -> dict[str, int]:
    """The usual one-character names of bytes: visible Latin-1 characters name themselves, others follow from U+0100."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_encoding(file: bytes) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer file in JSON, without its special tokens.

    The file's merges must be listed in the order of the ids that they make, as is usual, since
    ids then serve as ranks.
    """
    content = json.loads(file)
    vocabulary = content["model"]["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:], strict=False)):
        raise ValueError("the merges are not in the order of their ids")
    special, byte = {t["id"] for t in content["added_tokens"]}, _byte_of_character()
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if i not in special}
    return tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    names = [model.id_to_piece(i) for i in range(len(model))]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]


class Tokenizers(NamedTuple):
    """Two tokenizers, with the length in bytes of every token."""

    a: tiktoken.Encoding
    b: sentencepiece.SentencePieceProcessor
    b_bytes: list[bytes]
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    labels: np.ndarray


@functools.lru_cache(maxsize=1)
def load(byte_level: bytes, pieces: bytes) -> Tokenizers:
    """Tokenizers from the content of a byte-level BPE file (JSON) and of a piece model."""
    a, b = byte_level_encoding(byte_level), sentencepiece.SentencePieceProcessor(model_proto=pieces)
    a_sizes = np.zeros(a.max_token_value + 1, np.int64)
    for i, token in enumerate(a.token_byte_values()):
        a_sizes[a.encode_single_token(token)] = len(token)
    b_bytes = piece_bytes(b)
    most = max(len(a_sizes), len(b_bytes))
    labels = np.array([f"{i}{mark}" for mark in ",|;" for i in range(most)], object)
    return Tokenizers(a, b, b_bytes, a_sizes, np.array([len(p) for p in b_bytes]), labels)


class Alignment(NamedTuple):
    """Token ids of both sides, and for every link the place of its token on each side."""

    a: np.ndarray
    b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


NOTHING = Alignment(*[np.empty(0, np.int64)] * 4)


def align(text: str, tokenizers: Tokenizers) -> Alignment:
    """The tokens of a space and ``text`` on both sides and the links between tokens that end at the same byte.

    Empty if the text is, or if either side's tokens do not spell the text.
    """
    if not text:
        return NOTHING
    whole = " " + text
    a = tokenizers.a.encode_to_numpy(whole, disallowed_special=()).astype(np.int64)
    b = tokenizers.b.encode(text)
    if b"".join(map(tokenizers.b_bytes.__getitem__, b)) != whole.encode() or tokenizers.a.decode_bytes(a.tolist()) != whole.encode():
        return NOTHING
    b = np.array(b, np.int64)
    a_ends, b_ends = np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b])
    place = np.searchsorted(b_ends, a_ends)
    link_a = np.flatnonzero(b_ends[place] == a_ends)
    return Alignment(a, b, link_a, place[link_a])


def groups_text(found: Alignment, labels: np.ndarray) -> str:
    """The groups between common ends, such as ``1,2|7;3|8,9``: ids of the first side, then of the second."""
    most = len(labels) // 3
    codes = np.empty(len(found.a) + len(found.b), np.int64)
    a_last, b_last = np.zeros(len(found.a), np.int64), np.zeros(len(found.b), np.int64)
    a_last[found.link_a], b_last[found.link_b] = 1, 1
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    b_before = np.concatenate([[0], found.link_b + 1])
    codes[np.arange(len(found.a)) + b_before[a_group]] = found.a + most * a_last
    codes[np.arange(len(found.b)) + found.link_a[b_group] + 1] = found.b + 2 * most * b_last
    return "".join(labels[codes].tolist())[:-1]


def _aligned(texts: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """Measures, and the number of links of each pair of ids, for every distinct text; a pair is ``a << 32 | b``."""
    files = texts.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def measure(key: bytes, text: str, copies: int, tokenizers: Tokenizers) -> tuple:
        found = align(text, tokenizers)
        pairs, n = np.unique(found.a[found.link_a] << 32 | found.b[found.link_b], return_counts=True)
        digest = hashlib.sha256(groups_text(found, tokenizers.labels).encode()).hexdigest() if len(found.a) else ""
        return key, copies, len(found.a), len(found.b), len(found.link_a), len(found.link_a), digest, (pairs, n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load(*files.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = [measure(*row, tokenizers) for row in zip(*[c.to_pylist() for c in part.columns], strict=True)]
                *columns, links = zip(*rows, strict=True)
                offsets = np.cumsum([0, *(len(p) for p, _ in links)], dtype=np.int32)
                pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*links, strict=True)], ["pair", "n"])
                kinds = [pa.binary(), *[pa.int64()] * 5, pa.string()]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns, kinds), pa.ListArray.from_arrays(offsets, pairs)],
                                                 names=["key", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    return texts.select("key", "text", "copies").mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a``, ``b``, ``n`` (links of that pair of ids in all rows) and ``is_best`` (no other ``a`` has more with this ``b``)."""
    pairs = aligned.select("copies", F.inline("links")).groupBy("pair").agg(F.sum(F.col("n") * F.col("copies")).alias("n"))
    pairs = pairs.select(F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "n")
    best = pairs.groupBy("b").agg(F.max("n").alias("most"))
    return pairs.join(best, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("is_best"))


def _weighed(aligned: DataFrame, counts: pa.Table) -> DataFrame:
    """Adds ``n_best`` and ``count_sum`` to every text, in place of its links."""
    pairs = counts["a"].to_numpy() << 32 | counts["b"].to_numpy()
    order = np.argsort(pairs)
    shared = aligned.sparkSession.sparkContext.broadcast(
        (pairs[order], counts["n"].to_numpy()[order], counts["is_best"].to_numpy()[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total, best = shared.value
        for batch in batches:
            links = batch.column("links")
            pair, n = (x.to_numpy() for x in links.flatten().flatten())
            place = np.searchsorted(known, pair)
            ends = np.cumsum([0, *links.value_lengths().to_numpy()])
            sums = [np.concatenate([[0], np.cumsum(x)])[ends] for x in (n * best[place], n * total[place])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(np.diff(s)) for s in sums)],
                                             names=[*batch.schema.names[:-1], "n_best", "count_sum"])

    return aligned.mapInArrow(run, ALIGNED.rpartition(", ")[0] + ", n_best long, count_sum long")


def align_corpus(docs: DataFrame, byte_level: bytes, pieces: bytes, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row the tokens and links of its text, weighed by how often the linked ids are linked in all rows.

    ``byte_level`` (side a) and ``pieces`` (side b) are the contents of the two tokenizer
    files.  Returns ``id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links to
    the first side's id that this second id is linked to most often, ties included),
    ``count_sum`` (over links, how often their ids are linked) and ``groups_sha256``.

    A null or empty text, or one that the tokens of either side do not spell, has zeros and an
    empty digest.  Repeated rows and null ids give a row each; other columns are left out.

    Of two ids that are linked, one's bytes end with the other's.  So there are at most as
    many pairs as both vocabularies have bytes, about half a million, which is what makes the
    counts small enough to send to every task.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text).alias("text"))
    texts = rows.groupBy("text").agg(F.count("*").alias("copies")).withColumn("key", text_key(F.col("text")))
    aligned = stage(_aligned(texts, byte_level, pieces), "aligned_texts")
    weighed = stage(_weighed(aligned, pair_counts(aligned).toArrow()), "weighed_texts")
    return join_facts(rows.select("id", text_key(F.col("text")).alias("key")), weighed, "key").drop("key", "copies")


def read_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


@job
def document_token_alignment(spark: SparkSession, data_dir: str, byte_level_path: str | None = None,
                             pieces_path: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document.

    The paths default to the byte-level and the piece vocabulary in the folder TOKENIZER_DIR.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = [read_file(given or os.path.join(folder, name)) for given, name in
             [(byte_level_path, "byte_bpe_50k.json"), (pieces_path, "piece_bpe_32k.model")]]
    return align_corpus(read_corpus(spark, data_dir, "documents"), *files).withColumnRenamed("id", "doc_id")
