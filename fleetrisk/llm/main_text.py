"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is a row of text blocks. Evidence from a block's own markup, links and
length says how costly it is to take it for boilerplate or for content; blocks
next to each other, in the page or under one parent, are costly to part. The
cheapest division of the page follows from a maximum flow.

An element whose name, class, id or role speaks of boilerplate counts against all
text inside it. Such marks also stand on wrappers of whole pages, so a mark weighs
less the less text the page has elsewhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm.min_cut import source_side
from fleetrisk.llm.text_arrays import slices

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose contents are never text of the page.
HIDDEN = frozenset("script style template noscript title textarea select option button svg math iframe object head".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE = frozenset("nav footer aside form menu dialog".split())
CONTENT = frozenset("article main".split())
#: Class, id and role of these say what else the page has, not what they are.
UNMARKED = frozenset("html body article main".split())
#: Elements that end an open paragraph or item of the same kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Words in class, id or role that mark boilerplate.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|byline|captcha|comments?|consent|cookies?|disqus|footer|gdpr|login|menu|modal|nav\w*|newsletter|notice|"
    r"pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-]|\d)",
    re.IGNORECASE,
)
#: What a mark costs: more than the longest text in an article and its neighbours speak for.
MARKED = 24
#: What it adds to stand in an article.
IN_CONTENT = 6
#: Text in an article counts so many times when a page is searched for text outside a mark.
CONTENT_WEIGHT = 4
#: What a block's length must say for it to be content, on a page with paragraphs.
LEAST_LENGTH = 3
NEXT_TO = 2
SAME_PARENT = 2


@dataclass
class Mark:
    """A marked element: the mark around it, whether it is never a wrapper unless an article is inside, and the weight of its text without and with inner marks."""

    around: int
    certain: bool
    has_article: bool = False
    own: int = 0
    whole: int = 0


@dataclass
class Block:
    parent: int
    content: bool
    mark: int
    pieces: list[str] = field(default_factory=list)
    linked: int = 0


class _Page(HTMLParser):
    """Collects the blocks of one page. Open elements are kept as (name, number, whether in an article, innermost mark)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [("", 0, False, 0)]
        # Where each kind of element, and any block, stands in the list of open ones.
        self.places: dict[str, list[int]] = {}
        self.block_places = [0]
        self.marks = [Mark(0, False)]
        self.elements = 0
        self.hidden = 0
        self.links = 0
        self.blocks: list[Block] = []
        self.fresh = True

    def handle_starttag(self, tag, attrs):
        if tag in EMPTY:
            if tag == "hr":
                self.fresh = True
            elif tag == "br":
                self.handle_data(" ")
            return
        if tag in BLOCKS:
            self.fresh = True
            self._close("p")
        for name in SIBLINGS.get(tag, ()):
            if self.open[-1][0] == name:
                self._close(name)
        _, _, content, mark = self.open[-1]
        named = tag not in UNMARKED and any(value and name in ("class", "id", "role") and MARKS.search(value) for name, value in attrs)
        certain = tag in BOILERPLATE - {"form"} or (tag == "header" and not content)
        if named or certain or tag == "form":
            self.marks.append(Mark(mark, certain))
            mark = len(self.marks) - 1
        elif tag in CONTENT:
            content = self.marks[mark].has_article = True
        self.elements += 1
        self.places.setdefault(tag, []).append(len(self.open))
        if tag in BLOCKS:
            self.block_places.append(len(self.open))
        self.open.append((tag, self.elements, content, mark))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.fresh = True
        self._close(tag)

    def parse_marked_section(self, i, report=1):
        """Declarations such as ``<![if x]>`` are comments in HTML; returns where they end."""
        return self.rawdata.find(">", i) + 1 or -1

    def _close(self, tag: str) -> None:
        """Close elements up to the innermost ``tag``, if there is one; a paragraph doesn't reach out of its block."""
        places = self.places.get(tag)
        if not places or (tag == "p" and self.block_places[-1] > places[-1]):
            return
        for name, *_ in self.open[places[-1] :]:
            self.hidden -= name in HIDDEN
            self.links -= name == "a"
            if name in BLOCKS:
                self.block_places.pop()
            if name != tag:
                self.places[name].pop()
        # The innermost of its kind is the only one that closes.
        del self.open[places.pop() :]

    def handle_data(self, data):
        if self.hidden:
            return
        if self.fresh:
            if not data.strip():
                return
            at = self.block_places[-1]
            self.blocks.append(Block(self.open[max(at - 1, 0)][1], *self.open[-1][2:]))
            self.fresh = False
        self.blocks[-1].pieces.append(data)
        if self.links:
            self.blocks[-1].linked += len(data)


def _mark_costs(marks: list[Mark], blocks: list[Block], texts: list[str]) -> list[int]:
    """What each mark costs the text inside it.

    From the largest element to the smallest, each is compared with the text found
    outside all marks so far. One that holds most of the page is a wrapper; its
    mark costs little, and its own text is text outside marks for the others.
    """
    for block, text in zip(blocks, texts, strict=True):
        marks[block.mark].own += max(len(text) - block.linked, 0) * (CONTENT_WEIGHT if block.content else 1)
    for mark in marks:
        mark.whole = mark.own
    for mark in reversed(marks[1:]):
        marks[mark.around].whole += mark.whole
        marks[mark.around].has_article |= mark.has_article
    costs = [0] * len(marks)
    free = marks[0].own
    for k in sorted(range(1, len(marks)), key=lambda k: -marks[k].whole):
        mark = marks[k]
        cost = min(MARKED, 4 * MARKED * free // (free + mark.whole)) if mark.whole and (mark.has_article or not mark.certain) else MARKED
        costs[k] = max(costs[mark.around], cost)
        if costs[k] < MARKED // 2:
            free += mark.own
    return costs


def _length(text: str) -> int:
    """How much a block's length speaks for content; a full sentence says a little more."""
    return min((text.count(" ") + 1) // 2, 12) + (text[-1] in ".!?:;\"'”»…。")


def _preferences(blocks: list[Block], texts: list[str], costs: list[int]) -> list[int]:
    """How much each block looks like content: its surroundings, its length and its share of links.

    Text has to be long enough for its page: where nothing unmarked has the length
    of a usual paragraph, shorter text is the article.
    """
    plain = [_length(t) for b, t in zip(blocks, texts, strict=True) if 2 * b.linked < len(t) and not b.mark]
    # The longest of them outweighs what it costs to part it from boilerplate on both sides.
    least = min(LEAST_LENGTH, max(plain) - 2 * NEXT_TO - 1) if plain else LEAST_LENGTH
    return [IN_CONTENT * b.content - costs[b.mark] + _length(t) - least - 8 * b.linked // len(t) for b, t in zip(blocks, texts, strict=True)]


def main_text(html: str) -> str:
    """The text of the blocks on the content side, one a line."""
    page = _Page()
    cut = html.rfind("<")
    page.feed(html[:cut] if re.fullmatch(r"<[a-zA-Z/!][^>]*|<", html[max(cut, 0) :]) else html)
    page.close()
    blocks, texts = [], []
    for block in page.blocks:
        if text := " ".join("".join(block.pieces).split()):
            blocks.append(block)
            texts.append(text)
    links: dict[tuple[int, int], int] = {}
    last: dict[int, int] = {}
    for k, block in enumerate(blocks):
        if k:
            links[k - 1, k] = NEXT_TO
        if block.parent in last:
            pair = (last[block.parent], k)
            links[pair] = links.get(pair, 0) + SAME_PARENT
        last[block.parent] = k
    costs = _mark_costs(page.marks, blocks, texts)
    content = source_side(_preferences(blocks, texts, costs), links)
    return "\n".join(t for t, kept in zip(texts, content, strict=True) if kept)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``page_id, url, html``.

    The whole page is read, broken markup included. Character references are
    decoded, white space inside a block becomes one space, and blocks stand one a
    line in page order. A null or empty page, and one without content, gives an
    empty text. Equal pages give equal texts.
    """
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, dataset_root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{dataset_root}/pages.parquet"))
