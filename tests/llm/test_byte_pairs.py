"""Ids against one pass over the whole text, and the round trip to bytes."""

import os
import random

import pytest

from floe.llm import byte_pairs

SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_chunks_give_the_ids_of_the_whole_text(spark, ranks):
    r = random.Random(4)
    parts = ["word", " ", "  ", "\n\n", "'s", "é", "12", "!?", "\U0001F600", "　", "x" * 30, " " * 25, "the", "<|endoftext|>"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(200))) for _ in range(150)]
    texts += [None, "", " " * 400, "a" * 400, "a b" * 300, "a b" * 300]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "null id " * 20, "x"), (1, "again", "x"), (1, "again", "x")]
    coded = byte_pairs.encode(spark.createDataFrame(rows, SCHEMA), ranks, chunk=64, overlap=16)
    encoding = byte_pairs._encoding(ranks)
    expected = sorted((str(i), encoding.encode_ordinary(t or "")) for i, t, _ in rows)
    assert sorted((str(r.id), r.ids) for r in coded.collect()) == expected
    back = sorted((str(r.id), bytes(r.bytes)) for r in byte_pairs.decode(coded, ranks).collect())
    assert back == sorted((str(i), (t or "").encode()) for i, t, _ in rows)


def test_empty_table(spark, ranks):
    assert byte_pairs.encode(spark.createDataFrame([], SCHEMA), ranks).count() == 0
