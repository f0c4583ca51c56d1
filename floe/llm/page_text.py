"""Main text of web pages by a linear-chain conditional random field over their text blocks.

A page is a sequence of leaf blocks, each with features from its ancestors' tags and class
names and from its text.  The field labels every block as main text or not; Viterbi finds
the best sequence.  It is trained on labelled pages; ``sample_pages`` builds a bounded set
of them in many common layouts.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floe.llm.columns import read_corpus, text_or_empty
from floe.session import job

INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr br img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript svg iframe object".split())
# What can stand in a head; anything else ends one whose end tag was left out.
IN_HEAD = frozenset("html head title base basefont bgsound link meta noframes noscript script style template".split())
# A new element of these kinds ends an open one of its own group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Block:
    """Text between two block-level tags, with its features."""

    text: str
    features: list[str] = field(default_factory=list)


class _Blocks(HTMLParser):
    """Splits a page into blocks.  Unclosed and stray tags are taken as browsers do."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        # How many open elements give each mark, so that a block's features need no walk over its ancestors.
        self.marks: Counter[str] = Counter()
        self.hidden = 0
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[Block] = []

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            own = next((tag for tag, _ in reversed(self.open) if tag not in INLINE), "none")
            links = min(3, int(4 * self.linked / max(len(text), 1)))
            self.blocks.append(Block(text, [*sorted(self.marks), f"own:{own}", f"links:{links}", f"size:{min(7, int(math.log2(len(text))))}",
                                            f"stop:{text[-1] in '.!?:;'}", f"sign:{text[0] in '©®'}"]))
        self.parts, self.linked = [], 0

    def _end_head(self) -> None:
        """Close an open head, unless a template in it can hold anything."""
        if self.hidden and not any(t == "template" for t, _ in self.open):
            while any(t == "head" for t, _ in self.open):
                self._close("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
        else:
            self.flush()
            if (ends := CLOSES.get(tag)) and any(t in ends for t, _ in self.open):
                self._close(next(t for t, _ in reversed(self.open) if t in ends), {"ul", "ol", "table", "div", "article", "section"})
        if tag not in VOID:
            words = {w for k, v in attrs if k in ("class", "id", "role") and v for w in re.split(r"[^a-z]+", v.lower()) if w}
            marks = () if tag in INLINE else (f"in:{tag}", *(f"name:{w}" for w in words))
            self.open.append((tag, marks))
            for mark in marks:
                self.marks[mark] += 1
            self.hidden += tag in HIDDEN

    def _close(self, tag: str, barrier: Iterable[str] = ()) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.hidden -= sum(t in HIDDEN for t, _ in self.open[i:])
                for mark in (m for _, marks in self.open[i:] for m in marks):
                    self.marks[mark] -= 1
                    if not self.marks[mark]:
                        del self.marks[mark]
                del self.open[i:]
                return
            if self.open[i][0] in barrier:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._end_head()
        if not self.hidden:
            self.parts.append(data)
            if any(tag == "a" for tag, _ in self.open[-4:]):
                self.linked += len(data)


def page_blocks(html: str) -> list[Block]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


@dataclass
class ChainField:
    """Weights of the two-label chain: for main text per feature, and for each change of label."""

    weights: dict[str, float]
    change: list[list[float]]

    def scores(self, blocks: list[Block]) -> list[float]:
        get = self.weights.get
        return [sum(get(f, 0.0) for f in b.features) for b in blocks]

    def decode(self, blocks: list[Block]) -> list[int]:
        """The likeliest labels (1: main text), by Viterbi."""
        best, back = [0.0, 0.0], []
        for i, s in enumerate(self.scores(blocks)):
            step = []
            new = []
            for y in (0, 1):
                came = [best[x] + (self.change[x][y] if i else 0.0) for x in (0, 1)]
                x = int(came[1] > came[0])
                step.append(x)
                new.append(came[x] + (s if y else 0.0))
            best = new
            back.append(step)
        labels, y = [], int(best[1] > best[0])
        for step in reversed(back):
            labels.append(y)
            y = step[y]
        return labels[::-1]


def _log_add(a: float, b: float) -> float:
    m = max(a, b)
    return m + math.log(math.exp(a - m) + math.exp(b - m))


def train(pages: list[tuple[list[Block], list[int]]], rounds: int = 12, rate: float = 0.3, decay: float = 1e-3, seed: int = 5) -> ChainField:
    """Maximise the labels' likelihood by stochastic gradient steps with adapted sizes."""
    model = ChainField(defaultdict(float), [[0.0, 0.0], [0.0, 0.0]])
    seen: dict[object, float] = defaultdict(lambda: 1e-6)

    def step(key: object, gradient: float) -> float:
        seen[key] += gradient * gradient
        return rate * gradient / math.sqrt(seen[key])

    order = [p for p in pages if p[0]]
    r = random.Random(seed)
    for _ in range(rounds):
        r.shuffle(order)
        for blocks, labels in order:
            s, c, n = model.scores(blocks), model.change, len(blocks)
            ahead = [[0.0, s[0]]]
            for i in range(1, n):
                ahead.append([_log_add(ahead[-1][0] + c[0][y], ahead[-1][1] + c[1][y]) + (s[i] if y else 0.0) for y in (0, 1)])
            behind = [[0.0, 0.0]]
            for i in range(n - 1, 0, -1):
                behind.append([_log_add(c[x][0] + behind[-1][0], c[x][1] + s[i] + behind[-1][1]) for x in (0, 1)])
            behind.reverse()
            total = _log_add(*ahead[-1])
            changes = [[0.0, 0.0], [0.0, 0.0]]
            for i, b in enumerate(blocks):
                gradient = labels[i] - math.exp(ahead[i][1] + behind[i][1] - total)
                for f in b.features:
                    model.weights[f] += step(f, gradient - decay * model.weights[f])
                if i:
                    for x in (0, 1):
                        for y in (0, 1):
                            p = math.exp(ahead[i - 1][x] + c[x][y] + (s[i] if y else 0.0) + behind[i][y] - total)
                            changes[x][y] += (labels[i - 1] == x and labels[i] == y) - p
            for x in (0, 1):
                for y in (0, 1):
                    c[x][y] += step((x, y), changes[x][y])
    return ChainField(dict(model.weights), model.change)


# Names that sites give to the parts of a page; each entry is (tag, class).
MAIN = [("article", ""), ("article", "post"), ("main", ""), ("div", "article-body"), ("div", "post-content"), ("div", "entry content"),
        ("section", "story"), ("div", "main text")]
ASIDE = {
    "menu": [("nav", ""), ("div", "menu"), ("ul", "navigation nav"), ("div", "breadcrumb"), ("nav", "toc")],
    "header": [("header", ""), ("div", "header top"), ("div", "masthead banner")],
    "footer": [("footer", ""), ("div", "footer bottom"), ("div", "copyright legal")],
    "sidebar": [("aside", ""), ("div", "sidebar"), ("div", "widget related"), ("section", "recommended more"), ("div", "tags share social")],
    "notice": [("div", "cookie notice"), ("div", "consent banner"), ("div", "alert newsletter popup"), ("div", "modal privacy")],
    "advert": [("div", "ad"), ("div", "ads advert"), ("div", "sponsored promo"), ("aside", "advertisement")],
    "form": [("form", ""), ("form", "search"), ("div", "login subscribe form")],
    "comments": [("section", "comments"), ("div", "comment"), ("ol", "comment list replies"), ("div", "discussion responses")]}


def sample_pages(n: int = 400, seed: int = 9) -> Iterator[tuple[str, set[str]]]:
    """``n`` made-up pages and, for each, the texts of its main blocks.

    Words are random letters, so that no language's words are learned, only structure.
    """
    r = random.Random(seed)

    def sentence(least: int, most: int) -> str:
        words = ["".join(r.choice("aeioubcdfglmnprst") for _ in range(r.randrange(2, 9))) for _ in range(r.randrange(least, most))]
        return " ".join(words).capitalize() + r.choice([".", ".", ".", "", "!", "?"])

    def wrap(place: tuple[str, str], inner: str) -> str:
        tag, name = place
        return f'<{tag}{f" class={chr(34)}{name}{chr(34)}" if name else ""}>{inner}</{tag}>'

    def other(kind: str) -> str:
        if kind == "menu" or r.random() < 0.2:
            inner = "<ul>" + "".join(f'<li><a href="#">{sentence(1, 4)}</a></li>' for _ in range(r.randrange(2, 7))) + "</ul>"
        elif kind == "form":
            inner = f"<label>{sentence(1, 4)}</label><input><button>{sentence(1, 3)}</button>"
        else:
            inner = "".join(r.choice(["<p>{}</p>", "{}", "<div>{}</div>", "<h3>{}</h3>", "<li>{}"]).format(sentence(2, 40))
                            for _ in range(r.randrange(1, 5)))
        return wrap(r.choice(ASIDE[kind]), inner)

    for _ in range(n):
        main, body = set(), []
        for i in range(r.randrange(1, 9)):
            text = sentence(1, 90)
            main.add(text)
            form = "<h1>{}</h1>" if i == 0 else r.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}</b><br>", "<h2>{}</h2>", "<blockquote>{}</blockquote>",
                                                        "<ul><li>{}</li></ul>", "<table><tr><td>{}</td></tr></table>", "<pre>{}</pre>", "<div>{}</div>"])
            body.append(form.format(text))
            if r.random() < 0.12:
                body.append(other(r.choice(["advert", "sidebar", "notice", "form"])))
        if r.random() < 0.2:
            body.append(other("comments"))
        before = [other(k) for k in ("notice", "header", "menu", "advert") if r.random() < 0.6]
        after = [other(k) for k in ("comments", "sidebar", "form", "advert", "footer") if r.random() < 0.5]
        page = "".join(before) + wrap(r.choice(MAIN), "".join(body)) + "".join(after)
        yield f"<html><head><title>{sentence(2, 6)}</title></head><body>{page}</body></html>", main


def trained_on_samples(n: int = 400, seed: int = 9) -> ChainField:
    """The field fitted to ``n`` labelled sample pages."""
    pages = []
    for html, main in sample_pages(n, seed):
        blocks = page_blocks(html)
        pages.append((blocks, [int(b.text in main) for b in blocks]))
    return train(pages)


def main_text(html: str, model: ChainField) -> str:
    blocks = page_blocks(html)
    return "\n\n".join(b.text for b, y in zip(blocks, model.decode(blocks), strict=True) if y)


def extract_main_text(pages: DataFrame, model: ChainField, html: str = "html") -> DataFrame:
    """``row`` (all columns of the input row as a struct) and ``text``, a row for each row.

    A null or empty page, or one without main text, gives an empty text.
    """
    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(lambda x: main_text(x, model))

    return pages.select(F.struct("*").alias("row"), extract(text_or_empty(html)).alias("text"))


@job
def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract_main_text(read_corpus(spark, data_dir, "pages"), trained_on_samples())
    return found.select("row.page_id", "row.url", "text").withColumn("n_chars", F.char_length("text").cast("long"))
