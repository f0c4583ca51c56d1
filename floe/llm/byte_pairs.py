"""Byte-level BPE: texts to token ids and back to bytes.

Long texts are cut into overlapping chunks that are pre-tokenised in parallel.  Two
neighbouring chunks are stitched at the first place where both see a pre-token boundary;
from there on they agree.  The pieces between such places are encoded on their own and
their ids joined in order.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floe.llm.columns import read_corpus, text_or_empty
from floe.session import job

# The published split pattern of this family of vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16
OVERLAP = 1 << 10


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def read_ranks(path: str) -> bytes:
    """The rank file's content (under 1 MB for 50,000 tokens), read by the driver and sent to the tasks."""
    with open(path, "rb") as f:
        return f.read()


def _map_column(df: DataFrame, column: str, kind: str, ranks: bytes,
                convert: Callable[[tiktoken.Encoding, pa.Array], pa.Array]) -> DataFrame:
    """Replace one column by ``convert`` of it, batch by batch."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    place = df.columns.index(column)
    names = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            # Slices keep a batch of long texts from being held several times over.
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                columns = list(part.columns)
                columns[place] = convert(encoding, columns[place])
                yield pa.RecordBatch.from_arrays(columns, names=names)

    fields = ", ".join(f"`{f.name}` {kind if f.name == column else f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(run, fields)


def _encode(encoding: tiktoken.Encoding, texts: pa.Array) -> pa.Array:
    ids = [encoding.encode_to_numpy(t, disallowed_special=()) for t in texts.to_pylist()]
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32) if ids else np.empty(0, np.int32))


def _decode(encoding: tiktoken.Encoding, ids: pa.Array) -> pa.Array:
    return pa.array([encoding.decode_bytes(i) for i in ids.to_pylist()], pa.binary())


def _boundaries(chunk: int, overlap: int) -> Callable[[tiktoken.Encoding, pa.Array], pa.Array]:
    """Offsets of pre-token starts that follow a visible character, in the chunk's first and last ``overlap``.

    Text cut at such a place splits the same way as in one piece: no pattern looks back,
    and only white space looks ahead.
    """
    def find(_: tiktoken.Encoding, texts: pa.Array) -> pa.Array:
        pattern = regex.compile(SPLIT)
        out = []
        for text in texts.to_pylist():
            at = [m.start() for m in pattern.finditer(text) if m.start() and not text[m.start() - 1].isspace()]
            out.append([p for p in at if p < overlap or p >= chunk])
        return pa.array(out, pa.list_(pa.int32()))
    return find


def _stitched_pieces(texts: DataFrame, ranks: bytes, chunk: int, overlap: int) -> DataFrame:
    """``id``, ``text_key``, ``copies``, ``piece`` and ``text`` of texts longer than one chunk."""
    starts = F.sequence(F.lit(0), F.floor((F.char_length("text") - 1) / chunk).cast("int"))
    chunks = (texts.groupBy("id", "text").agg(F.count("*").cast("int").alias("copies"))
              .select("id", F.sha2("text", 256).alias("text_key"), "copies", F.posexplode(F.transform(
                  starts, lambda i: F.substr("text", i * chunk + 1, F.lit(chunk + overlap)))).alias("n", "text"))
              .repartition("text_key", "n"))
    seen = _map_column(chunks.withColumn("at", F.col("text")), "at", "array<int>", ranks, _boundaries(chunk, overlap))
    document = Window.partitionBy("id", "text_key").orderBy("n")
    own_tail = F.transform(F.filter("at", lambda p: p >= chunk), lambda p: p - chunk)
    cut = F.array_min(F.array_intersect(F.lag(own_tail).over(document), F.filter("at", lambda p: p < overlap)))
    placed = (seen.withColumn("cut", cut)
              .withColumn("end", F.coalesce(F.lead("cut").over(document), F.lit(0)) + chunk)
              .withColumn("piece", F.count("cut").over(document)))
    start = F.coalesce("cut", F.lit(0))
    # Chunks that never agree stay joined in one piece.
    part = F.struct("n", F.substr("text", start + 1, F.col("end") - start).alias("text"))
    return (placed.groupBy("id", "text_key", "copies", "piece").agg(F.sort_array(F.collect_list(part)).alias("parts"))
            .select("id", "text_key", "copies", "piece", F.array_join("parts.text", "").alias("text")))


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text: str = "text", chunk: int = CHUNK,
           overlap: int = OVERLAP) -> DataFrame:
    """``id`` and ``ids`` (array<int>) for every row, as one pass over each whole text would give.

    A null or empty text has no ids.  Repeated rows and null ids give a row each; other
    columns are left out.  No special tokens are recognised.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text).alias("text"))
    fits = F.char_length("text") <= chunk
    short = _map_column(rows.where(fits), "text", "array<int>", ranks, _encode).withColumnRenamed("text", "ids")
    pieces = _map_column(_stitched_pieces(rows.where(~fits), ranks, chunk, overlap), "text", "array<int>", ranks, _encode)
    long = (pieces.groupBy("id", "text_key", "copies").agg(F.sort_array(F.collect_list(F.struct("piece", "text"))).alias("p"))
            .select("id", F.flatten("p.text").alias("ids"), F.explode(F.sequence(F.lit(1), "copies")))
            .select("id", "ids"))
    return short.unionByName(long)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with a column ``bytes``: the joined bytes of its ``ids``.  The bytes need not be valid UTF-8."""
    return _map_column(encoded.withColumn("bytes", F.col("ids")), "bytes", "binary", ranks, _decode)


def ids_as_text(ids: Column) -> Column:
    return F.array_join(ids.cast("array<string>"), ",")


@job
def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of every document.

    ``ranks_path`` defaults to the multilingual vocabulary in the folder TOKENIZER_DIR.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = decode(encode(read_corpus(spark, data_dir, "documents"), ranks), ranks)
    return coded.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(ids_as_text(F.col("ids")), 256).alias("ids_sha256"),
                        F.sha2("bytes", 256).alias("decoded_sha256"))
