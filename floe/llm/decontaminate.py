"""Benchmark passages in documents, found by the q-gram lemma and confirmed by alignment.

A passage of m bytes that occurs with at most e edits shares at least m - q + 1 - q e of its
q-grams with the text there, all within a band of e + 1 diagonals.  Regions that reach this
count are aligned; all others cannot match.  Items too short for that are looked up as they
are.  The benchmark travels to the tasks in blocks
of bounded size, one pass over the documents for each block, and no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floe.llm.columns import read_corpus, text_or_empty
from floe.session import job

Q = 8
EDITS = 0.08
SEGMENT = 160
# Segments for quotes: any quote of 1.5 times this length holds a whole one.
QUOTED = 100
LEAST = 32
BLOCK_BYTES = 5 << 20
FILTER_BITS = 24


def _folded(data: np.ndarray) -> np.ndarray:
    """A to Z as a to z, and every white space byte as a blank."""
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    return np.where((data >= 9) & (data <= 13), 32, data).astype(np.uint8)


def _grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, packed in one number."""
    g = data.astype(np.uint64)
    for step in (1, 2, 4):
        g = g[:-step] | (g[step:] << np.uint64(8 * step)) if len(g) > step else g[:0]
    return g


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


def edits_allowed(size: int) -> int:
    return int(EDITS * size)


def shared_grams(size: int) -> int:
    """Q-grams that a match of a passage of ``size`` bytes shares with the text at least."""
    return size - Q + 1 - Q * edits_allowed(size)


def _segments(size: int) -> list[tuple[int, int]]:
    """Segments of 160 to 320 bytes side by side, and shorter ones that overlap by half."""
    n = max(1, size // SEGMENT)
    cuts = [size * i // n for i in range(n + 1)]
    last = max(0, size - QUOTED)
    return sorted({*zip(cuts, cuts[1:], strict=False), *((a, min(size, a + QUOTED)) for a in [*range(0, last, QUOTED // 2), last])})


def _in_word(data: np.ndarray) -> np.ndarray:
    return ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))


@dataclass(frozen=True)
class ShortItems:
    """Short items, looked up by their first ``width`` bytes: eight, or all of a shorter item."""

    width: int
    items: np.ndarray
    sizes: np.ndarray
    # Up to eight bytes from each of four offsets, which cover an item; rows are in order of the first.
    offsets: np.ndarray
    parts: np.ndarray
    edges: np.ndarray
    present: np.ndarray

    @classmethod
    def of(cls, width: int, rows: list[tuple[object, bytes]]) -> ShortItems:
        sizes = np.array([len(t) for _, t in rows])
        offsets = np.minimum(np.arange(4) * Q, np.maximum(sizes - Q, 0)[:, None])
        parts = np.array([[int.from_bytes(t[a:a + Q], "little") for a in at] for (_, t), at in zip(rows, offsets.tolist(), strict=True)], np.uint64)
        edges = np.array([_in_word(np.frombuffer(t, np.uint8)[[0, -1]]) for _, t in rows])
        order = np.argsort(parts[:, 0], kind="stable")
        items = np.empty(len(rows), object)
        items[:] = [i for i, _ in rows]
        present = np.zeros(1 << FILTER_BITS, bool)
        present[_slot(parts[:, 0])] = True
        return cls(width, items[order], sizes[order], offsets[order], parts[order], edges[order], present)

    def find(self, data: np.ndarray, grams: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, object, int]]:
        """(text, item, end) of the first place of every item in every text, not as a part of a longer word.

        ``data`` is folded, and ``grams`` has an entry for each of its places.
        """
        mask = np.uint64((1 << 8 * self.width) - 1)
        places = np.flatnonzero(self.present[_slot(grams & mask)])
        head = grams[places] & mask
        first = np.searchsorted(self.parts[:, 0], head, "left")
        count = np.searchsorted(self.parts[:, 0], head, "right") - first
        row = np.repeat(first - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        place = np.repeat(places, count)
        text = np.searchsorted(ends, place, "right") - 1
        stop = place + self.sizes[row]
        good = stop <= ends[text + 1]
        for k in range(1, 4):
            good[good] = (grams[place[good] + self.offsets[row[good], k]] & mask) == self.parts[row[good], k]
        row, place, text, stop = row[good], place[good], text[good], stop[good]
        word = _in_word(np.append(data, 0))
        inside = (self.edges[row, 0] & (place > ends[text]) & word[place - 1]) | (self.edges[row, 1] & (stop < ends[text + 1]) & word[stop])
        row, text, stop = row[~inside], text[~inside], stop[~inside]
        _, at = np.unique(text * len(self.items) + row, return_index=True)
        for i in at.tolist():
            yield int(text[i]), self.items[row[i]], int(stop[i] - ends[text[i]])


@dataclass(frozen=True)
class Passages:
    """Segments of benchmark items with an index of their q-grams, and the items too short for that."""

    items: np.ndarray
    texts: list[bytes]
    grams: np.ndarray
    owner: np.ndarray
    offset: np.ndarray
    present: np.ndarray
    short: list[ShortItems]

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Passages:
        """Items are cut into segments, so that a part of an item is found too."""
        items, texts, short = [], [], {}
        for item, text in rows:
            data = _folded(np.frombuffer((text or "").encode(), np.uint8)).tobytes()
            if 0 < len(data) < LEAST:
                short.setdefault(min(Q, len(data)), []).append((item, data))
            elif data:
                for a, b in _segments(len(data)):
                    items.append(item)
                    texts.append(data[a:b])
        all_grams = [_grams(np.frombuffer(t, np.uint8)) for t in texts]
        grams = np.concatenate([np.empty(0, np.uint64), *all_grams])
        owner = np.repeat(np.arange(len(texts)), [len(g) for g in all_grams])
        offset = np.concatenate([np.empty(0, np.int64), *[np.arange(len(g)) for g in all_grams]])
        order = np.argsort(grams, kind="stable")
        present = np.zeros(1 << FILTER_BITS, bool)
        present[_slot(grams)] = True
        return cls(np.array(items, object), texts, grams[order], owner[order], offset[order], present,
                   [ShortItems.of(width, found) for width, found in sorted(short.items())])


def alignment(passage: bytes, region: bytes, most: int) -> tuple[int, int] | None:
    """The least edits between ``passage`` and any part of ``region``, and where that part ends; None if over ``most``."""
    at = region.find(passage)
    if at >= 0:
        return 0, at + len(passage)
    text, places = np.frombuffer(region, np.uint8), np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for i, c in enumerate(passage, 1):
        new = np.empty_like(row)
        new[0] = i
        new[1:] = np.minimum(row[:-1] + (text != c), row[1:] + 1)
        row = np.minimum.accumulate(new - places) + places
        if row.min() > most:
            return None
    end = int(row.argmin())
    return int(row[end]), end


def find_passages(data: np.ndarray, ends: np.ndarray, passages: Passages) -> Iterator[tuple[int, int, int, int]]:
    """(text, segment, end, edits) of every segment found in the texts that ``ends`` cuts ``data`` into."""
    if not passages.texts or len(data) < Q:
        return
    data = _folded(data)
    grams = _grams(data)
    known = np.flatnonzero(passages.present[_slot(grams)])
    first = np.searchsorted(passages.grams, grams[known], "left")
    count = np.searchsorted(passages.grams, grams[known], "right") - first
    known, first, count = known[count > 0], first[count > 0], count[count > 0]
    # Cut into pieces of this reach, a match of any segment has a piece with at least ``need`` known
    # grams.  All known grams that may belong to the same match are kept, others cannot matter.
    sizes = sorted({*map(len, passages.texts)})
    reach, span = sizes[0] + edits_allowed(sizes[0]), sizes[-1] + edits_allowed(sizes[-1])
    need = max(1, min(math.ceil(shared_grams(n) / math.ceil((n + edits_allowed(n)) / reach)) for n in sizes))
    if len(known) < need:
        return
    starts = known[:len(known) - need + 1][known[need - 1:] - known[:len(known) - need + 1] <= reach]
    if not len(starts):
        return
    after = np.searchsorted(starts, known)
    near = (known - starts[np.maximum(after - 1, 0)] <= span) & (after > 0) | (starts[np.minimum(after, len(starts) - 1)] - known <= span) & (after < len(starts))
    known, first, count = known[near], first[near], count[near]
    hits = np.repeat(first - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
    segment = passages.owner[hits]
    diagonal = np.repeat(known, count) - passages.offset[hits] + (1 << 20)
    # Bands overlap by half, so the diagonals of one match lie within one of them.
    half = edits_allowed(max(map(len, passages.texts))) + 1
    band = diagonal // half
    key = np.concatenate([segment, segment]) << 40 | np.concatenate([band, band - 1])
    keys, shared = np.unique(key, return_counts=True)
    sizes = np.array([len(t) for t in passages.texts])
    keys = keys[shared >= np.array([shared_grams(n) for n in sizes])[keys >> 40]]
    for k in keys.tolist():
        s, start = k >> 40, (k & ((1 << 40) - 1)) * half - (1 << 20)
        most = edits_allowed(int(sizes[s]))
        begin, stop = max(0, start - most), min(len(data), start + 2 * half + int(sizes[s]) + most)
        for text in range(int(np.searchsorted(ends, begin, "right")) - 1, int(np.searchsorted(ends, stop, "left"))):
            a, b = max(begin, int(ends[text])), min(stop, int(ends[text + 1]))
            if b - a >= sizes[s] - most and (found := alignment(passages.texts[s], data[a:b].tobytes(), most)):
                yield text, s, a + found[1] - int(ends[text]), found[0]


def find_short(data: np.ndarray, ends: np.ndarray, passages: Passages) -> Iterator[tuple[int, object, int]]:
    """(text, item, end) of every short item found in the texts that ``ends`` cuts ``data`` into."""
    if passages.short and len(data):
        data = _folded(data)
        grams = _grams(np.concatenate([data, np.zeros(Q - 1, np.uint8)]))
        for items in passages.short:
            yield from items.find(data, grams, ends)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text",
                       item_col: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``row_id``, ``item``, ``n_segments``, ``edits`` (the fewest) and ``ends_at`` for every row and benchmark item found in it.

    An item, or a segment of at least 100 bytes of a longer one, is found if it occurs with
    edits of at most 8 % of its bytes; case and the kind of white space do not count.  So every
    exact quote of 150 bytes is found.  Items under 32 bytes must occur without edits, and not
    within a longer word.  ``ends_at`` is a byte offset.  Null
    texts and items count as empty; repeated rows are reported for each row.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).alias("item"), text_or_empty(item_text).alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    rows = docs.select(F.col(id_col).alias("row_id"), text_or_empty(text).alias("text"))
    kind, item_kind = rows.schema["row_id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()

    def search(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast([(r.item, r.text) for r in part])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages.of(shared.value)
            for batch in batches:
                for start in range(0, batch.num_rows, 128):
                    ids, texts = (c.slice(start, 128) for c in batch.columns)
                    raw = [t.encode() for t in texts.to_pylist()]
                    ends = np.cumsum([0, *map(len, raw)])
                    data = np.frombuffer(b"".join(raw), np.uint8)
                    found: dict[tuple[int, object], dict[int, tuple[int, int]]] = {}
                    for text_no, item, end in find_short(data, ends, passages):
                        found[text_no, item] = {-1: (0, end)}
                    for text_no, s, end, edits in find_passages(data, ends, passages):
                        best = found.setdefault((text_no, passages.items[s]), {})
                        best[s] = min(best.get(s, (edits, end)), (edits, end))
                    if found:
                        least = [min(x.values()) for x in found.values()]
                        yield pa.RecordBatch.from_arrays(
                            [ids.take(pa.array([t for t, _ in found])), pa.array([i for _, i in found]),
                             pa.array([len(x) for x in found.values()], pa.int32()), pa.array([e for e, _ in least], pa.int32()),
                             pa.array([p for _, p in least], pa.int64())], names=["row_id", "item", "n_segments", "edits", "ends_at"])

        return rows.mapInArrow(run, f"row_id {kind}, item {item_kind}, n_segments int, edits int, ends_at long")

    result = search(0)
    for block in range(1, blocks):
        result = result.unionByName(search(block))
    return result


@job
def document_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    found = benchmark_passages(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
    return found.select(F.col("row_id").alias("doc_id"), F.col("item").alias("item_id"), "n_segments", "edits", "ends_at")
