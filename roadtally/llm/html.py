"""The main text of web pages, separated from everything around it by a minimum cut.

A page is read as blocks of text.  A classifier says how much each looks like
the article or like its surroundings, from the markup around it and from its
text.  That is the cost of labelling it the other way: the capacity of its edge
to one of two terminals.  Blocks that follow each other, and even more so those
of one parent element, are joined by edges that cost something to cut.  The
maximum flow between the terminals then gives the cheapest labelling of all
blocks together, so a short line amid paragraphs stays with them.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.common import read_table

# Pages that the classifier learns from, about.
TRAINING_PAGES = 20_000

# Elements that begin and end a block of text, those whose text isn't shown as text, and those without an end.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HIDDEN_TAGS = frozenset("audio button canvas datalist iframe math noscript object script select style svg template textarea title video".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new one of the same set ends, as far as the enclosing element allows.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}
ENCLOSING = frozenset("dl menu ol table tbody tfoot thead ul".split())

# Elements, and words in class, id and role, that stand around an article.
AROUND_TAGS = frozenset("aside dialog footer menu nav".split())
AROUND_WORDS = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies dialog disclaimer footer gdpr login menu modal nav navbar navigation newsletter notice notification pagination popup promo "
    "promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_TAGS = frozenset("article main".split())
ARTICLE_WORDS = frozenset("article entry main post story".split())
WORDS = re.compile("[a-z]+")
# What the markup says about a block, and how strongly.
UNKNOWN, ARTICLE, FORM, AROUND = range(4)
MARKUP = {UNKNOWN: 0.0, ARTICLE: 5.0, FORM: -2.0, AROUND: -9.0}

# What can be said about a text, with the blocks (around an article, of an article) assumed to be like that before any are read.
ASSUMED = {
    "no links": (4, 9), "some links": (3, 3), "mostly links": (9, 1),
    "up to 3 words": (6, 1), "up to 10 words": (5, 3), "up to 30 words": (3, 5), "over 30 words": (1, 8),
    "ends a sentence": (3, 9), "ends openly": (9, 3), "heading": (1, 2), "list or table": (6, 2), "other element": (5, 8),
}
# The most that texts can say, and the costs of separating neighbours, and blocks of one parent.
TEXT_LIMIT, NEIGHBOURS, SAME_PARENT = 3.0, 0.5, 1.5
# Costs are rounded to this part of one, as flows are exact in whole numbers.
UNIT = 1000


class Block(NamedTuple):
    text: str
    markup: int
    parent: int
    features: tuple[str, ...]


class Element(NamedTuple):
    tag: str
    number: int
    markup: int


def markup_of(outer: int, tag: str, attrs: list[tuple[str, str | None]]) -> int:
    """What an element within ``outer`` says about its text."""
    if tag == "main":
        return ARTICLE
    if outer == AROUND or tag in ("html", "body"):
        return outer
    words = {w for name, value in attrs if name in ("class", "id", "role") and value for w in WORDS.findall(value.lower())}
    if tag in AROUND_TAGS or words & AROUND_WORDS:
        return AROUND
    if outer != ARTICLE and (tag == "header" or ("header" in words and not words & ARTICLE_WORDS)):
        return AROUND
    if tag == "form":
        return AROUND if outer == ARTICLE else FORM
    return ARTICLE if tag in ARTICLE_TAGS or words & ARTICLE_WORDS else outer


def features_of(text: str, tag: str, linked: int, size: int) -> tuple[str, ...]:
    words = text.count(" ") + 1
    return (
        "no links" if not linked else "mostly links" if 2 * linked > size else "some links",
        "up to 3 words" if words <= 3 else "up to 10 words" if words <= 10 else "up to 30 words" if words <= 30 else "over 30 words",
        "ends a sentence" if text.rstrip("\"'”»)")[-1:] in tuple(".!?…。") else "ends openly",
        "heading" if tag[0] == "h" and tag[1:].isdigit() else "list or table" if tag in ("li", "dt", "dd", "td", "th", "caption") else "other element",
    )


class PageReader(HTMLParser):
    """Reads a page into blocks, with ends of elements implied where they are missing."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open, self.counts, self.number = [Element("", 0, UNKNOWN)], Counter(), 0
        self.parts: list[str] = []
        self.linked = self.size = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            at = len(self.open) - 1
            while at and self.open[at].tag not in BLOCK_TAGS:
                at -= 1
            # Paragraphs, items and headings belong to the element around them.
            own = self.open[at]
            parent = self.open[at - 1] if at else own
            self.blocks.append(Block(text, self.open[-1].markup, parent.number, features_of(text, own.tag or "body", self.linked, self.size)))
        self.parts, self.linked, self.size = [], 0, 0

    def close_last(self, tags: tuple[str, ...], outer: frozenset[str]) -> None:
        """Closes the innermost open element of ``tags`` and all in it, unless one of ``outer`` is in between."""
        if any(self.counts[tag] for tag in tags):
            at = len(self.open) - 1
            while self.open[at].tag not in tags:
                if self.open[at].tag in outer:
                    return
                at -= 1
            for element in self.open[at:]:
                self.counts[element.tag] -= 1
            del self.open[at:]

    def close(self) -> None:
        super().close()
        self.end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self.close_last(("p",), frozenset())
            self.close_last(SIBLINGS.get(tag, ()), ENCLOSING)
        elif tag in ("br", "img"):
            self.parts.append(" ")
        if tag not in VOID_TAGS:
            self.number += 1
            self.counts[tag] += 1
            self.open.append(Element(tag, self.number, markup_of(self.open[-1].markup, tag, attrs)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Outside foreign elements, a slash doesn't end an element.
        self.handle_starttag(tag, attrs)
        if self.counts["svg"] or self.counts["math"]:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.end_block()
        # The end of an inline element doesn't end the blocks in it.
        self.close_last((tag,), frozenset() if is_block else BLOCK_TAGS)

    def handle_data(self, data: str) -> None:
        if not any(self.counts[tag] for tag in HIDDEN_TAGS & self.counts.keys()):
            self.parts.append(data)
            self.size += len(data)
            self.linked += len(data) if self.counts["a"] else 0


def page_blocks(html: str) -> list[Block]:
    reader = PageReader()
    reader.feed(html)
    # A tag or comment that the page doesn't finish shows nothing.
    if reader.rawdata.startswith("<"):
        reader.rawdata = ""
    reader.close()
    return reader.blocks


def max_flow_side(terminals: list[int], edges: list[tuple[int, int, int]]) -> set[int]:
    """The nodes on the source's side of a minimum cut.

    Node i has an edge of capacity ``terminals[i]`` from the source, or, if
    that is negative, to the sink; ``edges`` (a, b, capacity) go both ways.
    """
    source, sink = len(terminals), len(terminals) + 1
    ends, room, out = [], [], [[] for _ in range(sink + 1)]

    def join(a: int, b: int, there: int, back: int) -> None:
        for start, end, capacity in ((a, b, there), (b, a, back)):
            out[start].append(len(ends))
            ends.append(end)
            room.append(capacity)

    for i, capacity in enumerate(terminals):
        if capacity:
            join(*((source, i) if capacity > 0 else (i, sink)), abs(capacity), 0)
    for a, b, capacity in edges:
        join(a, b, capacity, capacity)
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] and ends[e] not in level:
                    level[ends[e]] = level[a] + 1
                    queue.append(ends[e])
        if sink not in level:
            return level.keys() - {source}
        # Flows along shortest paths until each is blocked.
        left, path, a = [iter(edges_of) for edges_of in out], [], source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(i for i, e in enumerate(path) if not room[e])
                a = ends[path[full] ^ 1]
                left[a] = iter([path[full], *left[a]])
                del path[full:]
            step = next((e for e in left[a] if room[e] and level.get(ends[e]) == level[a] + 1), None)
            if step is not None:
                path.append(step)
                a = ends[step]
            elif path:
                a = ends[path.pop() ^ 1]
            else:
                break


def article_blocks(blocks: list[Block], weights: dict[str, float]) -> list[bool]:
    """Which blocks belong to the article, given what each feature says for it."""
    costs = []
    for block in blocks:
        says = sum(weights[f] for f in block.features)
        costs.append(round(UNIT * (MARKUP[block.markup] + max(-TEXT_LIMIT, min(TEXT_LIMIT, says)))))
    near: list[list[tuple[int, int]]] = [[] for _ in blocks]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        for j, cost in ((i - 1, NEIGHBOURS), (last.get(block.parent, -1), SAME_PARENT)):
            if j >= 0:
                near[i].append((j, round(UNIT * cost)))
                near[j].append((i, round(UNIT * cost)))
        last[block.parent] = i
    # A block whose own cost exceeds that of all its edges is settled, and adds to the costs of those that it touches.
    settled: dict[int, bool] = {}
    waiting = list(range(len(blocks)))
    while waiting:
        i = waiting.pop()
        if i not in settled and abs(costs[i]) > sum(c for j, c in near[i] if j not in settled):
            settled[i] = costs[i] > 0
            for j, cost in near[i]:
                if j not in settled:
                    costs[j] += cost if settled[i] else -cost
                    waiting.append(j)
    open_blocks = [i for i in range(len(blocks)) if i not in settled]
    place = {i: n for n, i in enumerate(open_blocks)}
    edges = [(place[i], place[j], cost) for i in open_blocks for j, cost in near[i] if j < i and j in place]
    side = max_flow_side([costs[i] for i in open_blocks], edges) if open_blocks else set()
    return [settled[i] if i in settled else place[i] in side for i in range(len(blocks))]


def train(pages: DataFrame) -> dict[str, float]:
    """What each feature of a text says for the article, as a log-likelihood ratio.

    Blocks whose markup tells what they are serve as labels.  About
    ``TRAINING_PAGES`` pages, chosen by a hash of the page, are enough for the
    few features; each task returns counts.
    """
    share = min(1.0, TRAINING_PAGES / max(pages.count(), 1))
    chosen = pages.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for html in filter(None, batch.html):
                counts.update((f, b.markup == ARTICLE) for b in page_blocks(html) if b.markup in (ARTICLE, AROUND) for f in b.features)
        yield pd.DataFrame([(f, label, n) for (f, label), n in counts.items()], columns=["feature", "label", "n"])

    counts = {(f, label): n for f, assumed in ASSUMED.items() for label, n in enumerate(assumed)}
    for feature, label, n in chosen.select("html").mapInPandas(count, "feature string, label boolean, n long").groupBy("feature", "label").agg(F.sum("n")).collect():
        counts[feature, int(label)] += n
    # Every block has one feature of each of the first kind, so these give the number of blocks.
    blocks = [sum(counts[f, label] for f in ("no links", "some links", "mostly links")) for label in range(2)]
    return {f: math.log(counts[f, 1] / blocks[1]) - math.log(counts[f, 0] / blocks[0]) for f in ASSUMED}


def main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of each row of ``pages`` (page_id, url, html).

    The text has the blocks of the article in page order, an empty line
    between them and single spaces within.  A null page, or one without an
    article, has an empty text.
    """

    @F.pandas_udf("string")
    def text(pages_html: pd.Series) -> pd.Series:
        def extract(html: str | None) -> str:
            blocks = page_blocks(html or "")
            return "\n\n".join(b.text for b, kept in zip(blocks, article_blocks(blocks, weights)) if kept)

        return pages_html.map(extract)

    return pages.select("page_id", "url", text("html").alias("text"))


def page_texts(spark, data_dir: str) -> DataFrame:
    """Main text of every page, and its length."""
    pages = read_table(spark, data_dir, "pages")
    return main_text(pages, train(pages)).select("*", F.length("text").cast("long").alias("n_chars"))
