"""The main text of web pages, as the maximum-scoring run of their tokens.

A page is a sequence of words and tags. Words score above zero and tags below, each
by the element it stands in, with weights learned from pages that mark their own
article. Menus, adverts and the like are taken out with their tags, so that they do not
split an article. One scan finds the contiguous region of the rest with the highest sum.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermart.llm.batches import in_small_batches
from tendermart.sources.tables import table_path

# Pages that the weights are learned from, and the longest that is used.
LABELLED_PAGES = 500
LABELLED_CHARS = 200_000
ARTICLE_TAGS = ("article", "main")

# Elements whose text is no text of the page.
HIDDEN = frozenset("script style template noscript svg math iframe object select button textarea head title".split())
# Elements that can stand in a head; any other one ends it, since its end tag may be left out.
HEAD_TAGS = frozenset("base head html link meta noscript script style template title".split())
# Elements that are not part of an article, and names in class, id or role that say so: such
# a word alone, or with words that only add its place or shape. `has-sidebar` is no sidebar.
ASIDE_TAGS = frozenset("nav footer aside form dialog menu".split())
_ASIDE = (
    r"(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo(?:tion)?s?|banners?|nav(?:bar|igation)?|menus?|breadcrumbs?|"
    r"sidebars?|aside|footers?|comments?|disqus|respond|repl(?:y|ies)|related|recommend(?:ed|ations?)|"
    r"share|sharing|social|cookies?|consent|notices?|alerts?|popups?|modals?|subscribe|subscription|newsletter|signup|"
    r"login|search|widgets?|pagination|pager|toolbar|copyright|contentinfo|complementary)")
_BEFORE = r"(?:(?:site|page|main|global|primary|secondary|top|bottom|left|right|header|post|article|entry|story|blog)-)*"
_AFTER = (r"(?:area|bar|block|body|bottom|box|buttons?|container|form|group|inner|items?|left|links?|list|panel|right|section|"
          r"slot|top|unit|wrap|wrapper|posts|articles|stories|[0-9]+)")
ASIDE_NAMES = re.compile(rf"{_BEFORE}{_ASIDE}(?:-(?:{_ASIDE}|{_AFTER}))*")
# Headers are part of an article if they stand in one.
HEADER_NAMES = re.compile(rf"{_BEFORE}(?:headers?|masthead)(?:-{_AFTER})*")
# Elements that end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup p pre section summary "
    "table tbody tfoot thead tr ul".split())
# Elements inside which text is scored by their name and class.
CONTAINERS = frozenset("article aside body details dialog div footer form header main menu nav section".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

# Scores of what the labelled pages do not show, and bounds for what they do.
WORD, ASIDE_WORD, TAG = 1.0, -0.3, -0.3
LEAST_SEEN = 20


def count_words(text: str) -> int:
    return text.count(" ") + 1 if text else 0


class Element:
    """A container, and what its names say."""

    def __init__(self, tag: str, names: str, parent: Element | None) -> None:
        names = names.lower()
        whole = [re.sub(r"[_-]+", "-", name) for name in names.split()]
        self.tag = tag
        self.name = " ".join([tag, *sorted(set(re.split(r"[\s_-]+", names)) - {""})])
        self.named_aside = any(map(ASIDE_NAMES.fullmatch, whole))
        self.header = tag == "header" or any(map(HEADER_NAMES.fullmatch, whole))
        self.parent = parent
        self.words = 0
        self.holds_article = tag == "body"
        self.inside = tag in ARTICLE_TAGS or (parent is not None and parent.inside)
        self.aside = False

    def around(self) -> Iterator[Element]:
        """The elements around it, from the inside out."""
        element = self.parent
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    containers: tuple[str, ...]  # names of the elements around it; of those around the whole article, only the innermost
    inside: bool  # an article
    aside: bool
    tags: int  # before it, in the same element
    text: str  # empty where an element starts or ends after tags alone; then only the innermost container is named


class PageTokens(HTMLParser):
    """Reads a page into blocks of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._found: list[tuple[Element | None, int, str]] = []
        self._elements: list[Element] = []
        self._open: list[Element] = []
        self._hidden: list[str] = []
        self._text: list[str] = []
        self._tags = 0

    def read(self, html: str) -> list[Block]:
        self.feed(html)
        self.close()
        self._end_block()
        self._find_asides()
        blocks = []
        for element, tags, text in self._found:
            if element is None:
                blocks.append(Block((), False, False, tags, text))
                continue
            outer = [other.name for other in element.around() if not other.holds_article] if text else []
            blocks.append(Block((*reversed(outer), element.name), element.inside, element.aside, tags, text))
        return blocks

    def _find_asides(self) -> None:
        """What is around the longest <article> and the longest <main> is no aside, whatever its name."""
        for element, _, text in self._found:
            if element:
                element.words += count_words(text)
        for element in reversed(self._elements):
            if element.parent:
                element.parent.words += element.words
        for tag in ARTICLE_TAGS:
            found = (e for e in self._elements if e.tag == tag and e.words
                     and (tag == "main" or not e.named_aside))  # a comment may be an <article>
            longest = max(found, key=lambda element: element.words, default=None)
            for element in longest.around() if longest else ():
                element.holds_article |= element.tag not in ARTICLE_TAGS
        for element in self._elements:
            own = element.tag in ASIDE_TAGS or element.named_aside or (element.header and not element.inside)
            element.aside = (own and not element.holds_article and element.tag not in ARTICLE_TAGS) or (
                element.parent is not None and element.parent.aside)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self._end_head()
        if tag in HIDDEN:
            self._hidden.append(tag)
        if tag == "body":
            self._hidden.clear()
        if tag in BLOCKS:
            self._end_block()
        elif tag in ("br", "td", "th"):
            self._text.append(" ")
        if tag in CONTAINERS and tag not in VOID:
            self._end_tags()
            names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            self._open.append(Element(tag, names, self._open[-1] if self._open else None))
            self._elements.append(self._open[-1])
        self._tags += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in self._hidden:
            del self._hidden[len(self._hidden) - 1 - self._hidden[::-1].index(tag):]
        if tag in BLOCKS:
            self._end_block()
        self._tags += 1
        for place in range(len(self._open) - 1, -1, -1):
            if self._open[place].tag == tag:
                self._end_tags()
                del self._open[place:]
                break

    def _end_head(self) -> None:
        if self._hidden[-1:] == ["head"]:
            self._hidden.pop()

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._end_head()
        if not self._hidden:
            self._text.append(data)

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self._found.append((self._open[-1] if self._open else None, self._tags, text))
            self._tags = 0

    def _end_tags(self) -> None:
        """Leave the tags so far to the element that they stand in."""
        if self._tags:
            self._found.append((self._open[-1] if self._open else None, self._tags, ""))
            self._tags = 0


def _block_score(block: Block, weights: dict[str, float]) -> float:
    """The score of a word: the lowest that any element around it gives."""
    return min([WORD, *(weights.get(name, WORD) for name in block.containers)])


def _without_asides(blocks: list[Block]) -> list[Block]:
    """The blocks with text that are no asides, each with all tags since the one before that are in none."""
    kept, tags = [], 0
    for block in blocks:
        if not block.aside:
            tags += block.tags
            if block.text:
                kept.append(block._replace(tags=tags))
                tags = 0
    return kept


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best region, joined by line ends; empty for a page without text."""
    best, best_sum, start, running = (0, 0), 0.0, 0, 0.0
    blocks = _without_asides(PageTokens().read(html or ""))
    scores = [_block_score(block, weights) for block in blocks]
    for i, (score, block) in enumerate(zip(scores, blocks)):
        running += weights.get("", TAG) * block.tags
        if running <= 0:
            start, running = i, 0.0
        running += score * count_words(block.text)
        if running > best_sum:
            best, best_sum = (start, i + 1), running
    first, last = best
    while first > 0 and blocks[first - 1].containers == blocks[first].containers:  # short blocks at the edges of the same element
        first -= 1
    while 0 < last < len(blocks) and blocks[last].containers == blocks[last - 1].containers:
        last += 1
    return "\n".join(blocks[i].text for i in range(first, last) if scores[i] > 0)


def learn_weights(pages: DataFrame, sample: int = LABELLED_PAGES) -> dict[str, float]:
    """Word scores by container, and the score of a tag under "", from at most `sample`
    pages that mark one element as their article.

    A container's score is the log-odds of its words being inside the article, within
    the bounds of an aside and an ordinary word. Tags weigh as many words as keep the
    mean text outside the articles from scoring.
    """
    labelled = pages.select("html").where((F.length("html") <= LABELLED_CHARS)
                                          & (F.regexp_count("html", F.lit(r"(?i)<(?:article|main)\b")) == 1))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for html in batch["html"]:
                for block in PageTokens().read(html):
                    rows.append((block.containers[-1] if block.containers else "", block.inside,
                                 count_words(block.text), block.tags))
            yield pd.DataFrame(rows, columns=["container", "inside", "words", "tags"])

    counted = labelled.orderBy(F.xxhash64("html")).limit(sample).mapInPandas(
        count, "container string, inside boolean, words long, tags long")
    weights, outside_words, outside_tags = {}, 0, 0
    for row in counted.groupBy("container").agg(
            F.sum(F.when(F.col("inside"), F.col("words")).otherwise(0)).alias("inner"), F.sum("words").alias("words"),
            F.sum(F.when(F.col("inside"), 0).otherwise(F.col("tags"))).alias("tags")).collect():
        outer = row.words - row.inner
        outside_words, outside_tags = outside_words + outer, outside_tags + row.tags
        if row.container and row.words >= LEAST_SEEN:
            weights[row.container] = min(WORD, max(ASIDE_WORD, math.log((row.inner + 1) / (outer + 1))))
    if outside_tags:
        weights[""] = -min(1.0, max(-TAG, outside_words / outside_tags / 10))
    return weights


def with_main_text(pages: DataFrame, weights: dict[str, float], html: str = "html", out: str = "text") -> DataFrame:
    """Add `out`: the main text of each page, from the whole page. A null page has none."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page, weights) for page in batch], dtype=object)

    return in_small_batches(pages).withColumn(out, extract(F.col(html)))


def main_text_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(table_path(base_dir, "pages")).select("page_id", "url", "html")
    return (with_main_text(pages, learn_weights(pages)).drop("html")
            .withColumn("n_chars", F.length("text").cast("long")))
