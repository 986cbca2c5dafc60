"""Main text of web pages by scoring the element tree.

Every paragraph passes points for its length and its commas to the elements
around it, fewer to farther ones, and an element's points are discounted by
the share of its text that is links.  The element with most points is the
article, together with the headings and texts beside it; menus, forms, adverts and
the like are left out wherever they stand.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstream.session import ship_package

#: A comment or declaration, or a tag with its attributes; a tag that the page's end cuts off has no ``>``, and one
#: with a quote that nothing closes ends at the first ``>``.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+(?=>|\Z)|[^>]*)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style title textarea noscript iframe template xmp".split())
DROPPED = RAW | frozenset("head nav header footer aside button select svg object dialog menu".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
#: Open elements that a new one of the same kind ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table article section div body blockquote".split())
#: Words in an element's class, id or role that name page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|comments?|commentlist|respond|disqus|repl(?:y|ies)|sidebar|widgets?|menu|nav\w*|"
    r"breadcrumbs?|footer|header|masthead|cookies?|consent|gdpr|notices?|alert|newsletter|subscri\w*|share|sharing|social|related|popup|modal|"
    r"overlay|login|signup|search|pagination|pager|complementary|contentinfo)(?:$|[\s_-])", re.I)
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|respond|disqus|repl(?:y|ies))(?:$|[\s_-])", re.I)
NEVER_FURNITURE = frozenset(["html", "body", "main", "article"])
WEIGHT = {"article": 25, "main": 10, "div": 5, "section": 5, "pre": 3, "td": 3, "blockquote": 3, "ul": -3, "ol": -3, "dl": -3, "address": -3}
#: Share of the best element's points that brings a sibling in.
SIBLING_SHARE = 0.2
#: Share of links in its text up to which any sibling of the best element comes in.
FEW_LINKS = 0.25


class _Page:
    """Elements of one page in the order they open, and its blocks of text outside page furniture.

    An element comes after the one around it, so sums over all that an element
    holds take one pass from the last element to the first, and what holds for
    all inside an element one pass the other way.
    """

    def __init__(self, source: str):
        self.parent, self.tag, self.dropped, self.block = [-1], ["html"], [False], [0]
        self.named: dict[int, str] = {}  # elements that are furniture unless they wrap the article, and their names
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.stack, self.opened, self.pieces, self.links = [0], Counter(), [], 0
        at = 0
        while found := TAG.search(source, at):
            self.add_text(source[at:found.start()])
            at = found.end()
            closing, name, attributes = found.groups()
            if not name:
                continue
            name = name.lower()
            if closing:
                self.close(name)
                continue
            self.open(name, attributes)
            if name in RAW:
                end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(source, at)
                at = end.end() if end else len(source)
                self.leave(len(self.stack) - 1)
        self.add_text(source[at:])
        self.end_block()
        if self.named:
            self.drop_furniture()

    def held(self, values: dict[int, int]) -> list[int]:
        """For each element, the sum of the values in it."""
        sums = [values.get(i, 0) for i in range(len(self.tag))]
        for i in range(len(sums) - 1, 0, -1):
            sums[self.parent[i]] += sums[i]
        return sums

    def within(self, marked: Container[int]) -> list[bool]:
        """For each element, whether it is marked or stands in one that is."""
        inside = [0 in marked]
        for i in range(1, len(self.tag)):
            inside.append(inside[self.parent[i]] or i in marked)
        return inside

    def above(self, at: int) -> Iterator[int]:
        """The element and all around it."""
        while at >= 0:
            yield at
            at = self.parent[at]

    def drop_furniture(self) -> None:
        """Leave out the blocks in named elements and forms, except where one of these wraps the article.

        It does if it holds ``<main>``, an ``<article>`` longer than all text
        outside furniture, or most of the page's text.  The last says nothing
        of comments, which are often longer than what they are about, nor of
        elements beside a ``<main>`` or ``<article>``.
        """
        lengths, counts = Counter(), Counter()
        for at, text, linked in self.blocks:
            lengths[at] += len(text) - linked
            counts[at] += 1
        inside, filled, in_named = self.held(lengths), self.held(counts), self.within(self.named)
        marked = {i for i, tag in enumerate(self.tag) if filled[i] and (tag == "main" or tag == "article" and not in_named[i])}
        holds_marked, in_marked = self.held(dict.fromkeys(marked, 1)), self.within(marked)
        wraps = {i for i, n in enumerate(holds_marked) if n}
        wraps |= {i for i, name in self.named.items() if 2 * inside[i] > inside[0] and not COMMENTS.search(name) and (not marked or holds_marked[i] or in_marked[i])}
        furniture = self.within(self.named.keys() - wraps)
        free = sum(len(text) - linked for at, text, linked in self.blocks if not furniture[at])
        # Of articles in one another that hold the same text, the innermost.
        longest = 0
        for i, tag in enumerate(self.tag):
            if tag == "article" and filled[i] and (not longest or inside[i] > inside[longest] or inside[i] == inside[longest] and longest in self.above(i)):
                longest = i
        if longest and inside[longest] > free:
            furniture = self.within(self.named.keys() - wraps - set(self.above(longest)))
        self.blocks = [block for block in self.blocks if not furniture[block[0]]]

    def add_text(self, text: str) -> None:
        if text and not self.dropped[self.stack[-1]]:
            text = html.unescape(text)
            self.pieces.append(text)
            if any(self.tag[i] == "a" for i in self.stack[-4:]):
                self.links += len(text.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append((self.block[self.stack[-1]], text, min(self.links, len(text))))
        self.pieces, self.links = [], 0

    def open(self, name: str, attributes: str) -> None:
        if name == "br":
            self.pieces.append(" ")
        if name not in INLINE:
            self.end_block()
            self.close_before(name)
        if name in VOID:
            return
        named = " ".join("".join(x) for x in NAMES.findall(attributes)) if name not in NEVER_FURNITURE else ""
        self.parent.append(self.stack[-1])
        self.tag.append(name)
        furniture = name == "form" or bool(named and FURNITURE.search(named))
        self.dropped.append(self.dropped[self.stack[-1]] or name in DROPPED or furniture and name in INLINE)
        if furniture and not self.dropped[-1]:
            self.named[len(self.tag) - 1] = named
        self.block.append(self.block[self.stack[-1]] if name in INLINE else len(self.tag) - 1)
        self.stack.append(len(self.tag) - 1)
        self.opened[name] += 1

    def leave(self, depth: int) -> None:
        """Close all open elements from a depth on."""
        self.opened.subtract(self.tag[i] for i in self.stack[depth:])
        del self.stack[depth:]

    def close_before(self, name: str) -> None:
        """End what a new block element ends without a closing tag: any open paragraph, and its own kind in lists and tables."""
        ends = ENDS.get(name, set())
        if not self.opened["p"] and not any(self.opened[tag] for tag in ends):
            return
        for depth in range(len(self.stack) - 1, 0, -1):
            tag = self.tag[self.stack[depth]]
            if tag == "p" or tag in ends:
                self.leave(depth)
            elif tag in SCOPES:
                break

    def close(self, name: str) -> None:
        if name not in INLINE:
            self.end_block()
        if not self.opened[name]:
            return
        for depth in range(len(self.stack) - 1, 0, -1):
            tag = self.tag[self.stack[depth]]
            if tag == name:
                self.leave(depth)
                return
            if name in INLINE and tag not in INLINE or name == "p" and tag in SCOPES:
                return


def main_text(source: str | None) -> str:
    """The article of a page, one line per block; empty if the page has none."""
    if not source:
        return ""
    page = _Page(source)
    points, lengths, linked_lengths = {}, Counter(), Counter()
    for at, text, linked in page.blocks:
        gain = 1 + text.count(",") + min(len(text) / 100, 3)
        at = page.parent[at] if page.tag[at] in ("p", "pre", "td", "li", "h1", "h2", "h3", "h4", "h5", "h6") else at
        lengths[at] += len(text)
        linked_lengths[at] += linked
        for at, share in zip(page.above(at), (1, 2, 6, 9)):
            points[at] = points.get(at, WEIGHT.get(page.tag[at], 0)) + gain / share
    chars, links = page.held(lengths), page.held(linked_lengths)
    if not points:
        return ""
    score = {at: x * (1 - links[at] / chars[at]) for at, x in points.items()}
    best = max(score, key=lambda at: (score[at], -at))
    most = score[best]
    at = best
    while at > 0:  # an article is taken whole
        if page.tag[at] == "article":
            best = at
            break
        at = page.parent[at]
    while page.tag[best] != "article" and page.parent[best] >= 0 and chars[page.parent[best]] == chars[best]:  # a mere shell
        best = page.parent[best]
    around = page.parent[best]
    kept = {best} | {at for at, x in score.items() if page.parent[at] == around and around >= 0 and x >= max(10, SIBLING_SHARE * score.get(best, most))}
    if page.tag[best] != "article" and around >= 0:
        whole, in_links = Counter(), Counter()
        for at, text, linked in page.blocks:
            whole[at] += len(text)
            in_links[at] += linked
        whole, in_links = page.held(whole), page.held(in_links)
        kept |= {i for i, parent in enumerate(page.parent) if parent == around and whole[i] and in_links[i] <= FEW_LINKS * whole[i]}
    in_kept, beside = page.within(kept), page.tag[best] != "article"
    return "\n".join(text for at, text, linked in page.blocks if in_kept[at] or beside and at == around and linked <= FEW_LINKS * len(text))


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """All columns but the page source, with its main text as ``text_col``.

    A null or empty page, or one without an article, gives an empty text.  A
    column that is already named ``text_col`` is replaced.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(sources: pd.Series) -> pd.Series:
        return sources.map(main_text, na_action=None)

    return pages.withColumn(text_col, extract(F.coalesce(F.col(html_col), F.lit("")))).drop(*({html_col} - {text_col}))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without its menus, adverts and other furniture."""
    texts = extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
