"""Token alignment against plain loops over the tokens that each library gives."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from floe.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made-up texts with white space, broken words, other scripts and the names of special tokens.
TEXTS = [None, "", " ", "Plain words, twice.", "Plain words, twice.", "  two  blanks\n\n\tand a tab ", "a▁b", "naïve 東京 🙂🙂 ŷ", "\x00\x7f",
         "<|endoftext|> <s> </s> <unk> <0x41>", "x" * 300, "words " * 3000, "Plain words, twice."]


def plain(texts):
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}

    def sides(text):
        if not text:
            return [], []
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for i in second.encode(text):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") and len(piece) == 6 else piece.replace("▁", " ").encode()))
        spelt = (" " + text).encode()
        return (a, b) if b"".join(x for _, x in a) == spelt == b"".join(x for _, x in b) else ([], [])

    out, counts = [], Counter()
    for text in texts:
        a, b = sides(text)
        groups, links, one, other, i, j, at_a, at_b = [], [], [], [], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at_a <= at_b:
                one.append(a[i][0])
                at_a += len(a[i][1])
                i += 1
            else:
                other.append(b[j][0])
                at_b += len(b[j][1])
                j += 1
            if at_a == at_b:
                groups.append(",".join(map(str, one)) + "|" + ",".join(map(str, other)))
                links.append((one[-1], other[-1]))
                one, other = [], []
        counts.update(links)
        out.append((len(a), len(b), groups, links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(n_a, n_b, len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if n_a else "",
             sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)) for n_a, n_b, groups, links in out]


def aligned(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, key string, copies int").repartition(3)
    return token_alignment.align_corpus(table, *map(token_alignment.read_file, FILES))


def test_measures_equal_plain_loops(spark):
    rows = [(i if i else None, t, "k", 5) for i, t in enumerate(TEXTS)]
    got = aligned(spark, [*rows, rows[3]]).collect()
    expected = plain([*TEXTS, TEXTS[3]])
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert sorted((x.id or 0, *[x[c] for c in columns]) for x in got) == sorted(
        (i, *e) for i, e in zip([*range(len(TEXTS)), 3], expected, strict=True))
    assert expected[6][0] == 0 and expected[9][0] > 0


def test_real_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").where("length(text) < 3000").limit(60).collect()
    got = aligned(spark, [(i, d.text, None, None) for i, d in enumerate(docs)]).orderBy("id").collect()
    assert [(x.n_a, x.n_b, x.n_groups, x.n_links, x.groups_sha256, x.n_best, x.count_sum) for x in got] == plain([d.text for d in docs])


def test_empty_table(spark):
    assert aligned(spark, []).count() == 0
