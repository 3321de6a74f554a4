"""Main text of web pages by two passes over their blocks.

The markup is cut into blocks of text, each with its length, link density, stop-word
density and the region it lies in. The first pass decides the clear blocks: marked page
furniture (menus, sidebars, notices, comments and the like), lists of links and long text
without stop words are dropped, running text is kept. Blocks that it leaves open take the
label of the nearest decided neighbour; inside an article only neighbours in it count.

A class name that speaks of furniture among other things ("content with-sidebar") may
belong to a wrapper around the whole page. So it only raises a doubt, and the main text is
looked for at the least doubt that holds a fair share of the page's running text.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import map_texts

# Elements whose content is never text of the page.
HIDDEN = "script|style|title|template|noscript|textarea|iframe|object|svg|math|select|button|datalist|canvas|audio|video"


def _markup(attributes: str) -> re.Pattern:
    """Comments, hidden elements as a whole, and tags with the given form of attributes."""
    return re.compile(
        rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b{attributes}(?:(?<=/)>|>.*?(?:</\1\s*>|\Z))"
        rf"|<(/?)([a-z][a-z0-9:-]*)({attributes})>|<[!?][^>]*>",
        re.I | re.S,
    )


# A tag ends at the first > outside quotes.
QUOTED = _markup(r"""(?:[^>"']+|"[^"]*"|'[^']*')*+""")
# Once a quote is found that never closes, tags end at the first >.
UNQUOTED = _markup("[^>]*+")
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

# Elements inside a line of text; any other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp"
    " small span strike strong sub sup time tt u var wbr br".split()
)
VOID = frozenset("br hr img input meta link area base col embed source track wbr param".split())
FURNITURE = frozenset("nav footer aside header menu dialog head".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent"
    " gdpr notice alert popup modal overlay sidebar sidenav menu nav navbar navigation breadcrumb breadcrumbs"
    " pagination pager footer masthead topbar toolbar comment comments reply replies discussion disqus social"
    " share sharing related recommended newsletter subscribe subscription signup login widget search"
    " contentinfo complementary".split()
)
ARTICLE = frozenset(("article", "main"))
ARTICLE_WORDS = frozenset("article content post entry story main maincontent articlebody".split())

STOP_WORDS = frozenset(
    # English, German, French and Spanish words that carry no topic.
    "the of and to in a is that it for was on are as with be at by this have from or an not but which you"
    " der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er"
    " le la les de des et en un une du que qui est pour dans par sur pas au plus ne se ce avec"
    " el los las del y con por para una no su al lo como más pero sus".split()
)
MANY_LINKS = 0.5
LONG, SHORT = 140, 60
MANY_STOP_WORDS, SOME_STOP_WORDS = 0.3, 0.15
# Share of the running text from which on more doubtful regions are left out.
FAIR_SHARE = 0.1


class Region(NamedTuple):
    kind: str  # "article", "furniture" or "page"
    doubts: int  # elements around it whose class may mean furniture


@dataclass
class Block:
    text: str
    link_chars: int
    region: Region
    heading: bool

    @property
    def linked(self) -> bool:
        return self.link_chars > MANY_LINKS * len(self.text)

    @cached_property
    def running(self) -> bool:
        """Whether length and stop words show running text."""
        if len(self.text) < SHORT:
            return False
        words = self.text.lower().split()
        stops = sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words)
        return stops >= (MANY_STOP_WORDS if len(self.text) < LONG else SOME_STOP_WORDS)


def region_of(tag: str, attributes: str, outer: Region) -> Region:
    """The region that an element opens inside region `outer`."""
    if outer.kind == "furniture":
        return outer
    furniture = outer._replace(kind="furniture")
    names: set[str] = set()
    clear = False
    for match in ATTRIBUTE.finditer(attributes) if attributes else ():
        name = match[1].lower()
        value = match[2] or match[3] or match[4] or ""
        if name == "hidden" and tag not in ("body", "html"):
            return furniture
        words = set(re.findall("[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value).lower()))
        clear = clear or bool(words) and words <= FURNITURE_WORDS
        names |= words
    if tag in ("body", "html"):
        return outer
    # The heading of an article may stand in a header of its own.
    if tag in FURNITURE and not (tag == "header" and outer.kind == "article") or clear and tag not in ARTICLE:
        return furniture
    # Some pages stand in one form as a whole.
    doubts = outer.doubts + (tag == "form" or bool(names & FURNITURE_WORDS))
    if tag == "main":
        return Region("article", 0)
    article = tag in ARTICLE or doubts == outer.doubts and names & ARTICLE_WORDS
    return Region("article" if article else outer.kind, doubts)


def markup(page: str) -> Iterator[re.Match]:
    """The page's markup from left to right, in time proportional to its length."""
    pattern, last_end, at = QUOTED, page.rfind(">"), page.find("<")
    while at >= 0:
        match = None
        # Behind the last > only a comment can begin.
        if at < last_end or page.startswith("<!--", at):
            match = pattern.match(page, at)
            if not match and pattern is QUOTED and (match := UNQUOTED.match(page, at)):
                pattern = UNQUOTED
        if match:
            yield match
        at = page.find("<", match.end() if match else at + 1)


def blocks(page: str) -> list[Block]:
    found: list[Block] = []
    parts: list[str] = []
    open_tags: list[tuple[str, Region]] = []
    region, heading, in_link, link_chars, at = Region("page", 0), False, False, 0, 0

    def end_block() -> None:
        nonlocal link_chars
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, min(link_chars, len(text)), region, heading))
        parts.clear()
        link_chars = 0

    def add(text: str) -> None:
        nonlocal link_chars
        parts.append(text)
        if in_link:
            link_chars += len(text.strip())

    for match in markup(page):
        if match.start() > at:
            add(page[at : match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        closes = bool(match[2])
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not closes
        if tag in INLINE and not (tag not in VOID and match[4] and not closes and _leaves_text(region_of(tag, match[4], region), region)):
            if not closes or all(t != tag for t, _ in open_tags[-3:]):
                continue
        end_block()
        if closes:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                region = open_tags[depth][1]
                del open_tags[depth:]
        elif tag not in VOID and tag not in ("p", "li", "td", "th", "tr", "dt", "dd", "option") or (
            tag not in VOID and region_of(tag, match[4], region) != region
        ):
            open_tags.append((tag, region))
            region = region_of(tag, match[4], region)
        heading = tag in ("h1", "h2", "h3", "h4", "h5", "h6") and not closes
    if at < len(page):
        add(page[at:])
    end_block()
    return found


def _leaves_text(inner: Region, outer: Region) -> bool:
    return inner.kind == "furniture" or inner.doubts > outer.doubts


def accepted_doubts(found: list[Block]) -> int:
    """The least doubt up to which the blocks hold a fair share of the running text.

    Text in an article counts as running. A page without running text is judged by its
    other blocks, long ones first.
    """
    plain = [b for b in found if not b.linked]
    texts = (
        [b for b in plain if b.running or b.region.kind == "article" and not b.heading]
        or [b for b in plain if len(b.text) >= LONG] or plain
    )
    total, so_far = sum(len(b.text) for b in texts), 0
    for block in sorted(texts, key=lambda b: b.region.doubts):
        so_far += len(block.text)
        if so_far >= FAIR_SHARE * total:
            return block.region.doubts
    return 0


def first_labels(found: list[Block]) -> list[bool | None]:
    """First pass: True for main text, False for the rest, None if open."""
    # Without any running text the language is not one whose stop words are known.
    known = any(b.running and not b.linked for b in found)
    labels: list[bool | None] = []
    begun = False
    for i, block in enumerate(found):
        in_article = block.region.kind == "article"
        if block.linked:
            # A link may stand alone in an article. A list of them is a menu unless text comes before it.
            in_list = any(b.linked for b in found[max(0, i - 1) : i] + found[i + 1 : i + 2])
            labels.append(None if in_article and (begun or not in_list) else False)
        elif block.running or len(block.text) >= LONG and not known:
            labels.append(True)
            begun = begun or in_article
        else:
            labels.append(None if len(block.text) < LONG or block.heading or in_article else False)
    return labels


def main_text(page: str) -> str:
    """The page's main text: its blocks in order, joined by one space."""
    # Marked page furniture says nothing about the blocks beside it.
    found = [b for b in blocks(page) if b.region.kind != "furniture"]
    doubts = accepted_doubts(found)
    found = [b for b in found if b.region.doubts <= doubts]
    labels = first_labels(found)
    decided = [i for i, label in enumerate(labels) if label is not None]
    in_article = [i for i in decided if found[i].region.kind == "article"]
    kept = []
    for i, block in enumerate(found):
        label = labels[i]
        if label is None:
            # Second pass. A heading follows what comes next; between two equally near neighbours text stays.
            near = in_article if block.region.kind == "article" else decided
            at = bisect(near, i)
            near = near[at : at + 1] if block.heading and at < len(near) else near[max(0, at - 1) : at + 1]
            label = labels[min(near, key=lambda j: (abs(j - i), not labels[j]))] if near else True
        if label:
            kept.append(block.text)
    return " ".join(kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of `pages`.

    A null or empty page has an empty text. Repeated rows each get a row; other columns
    are ignored.
    """
    def each(page_id, url, page):
        text = main_text(page or "")
        return page_id, url, text, len(text)

    return map_texts(
        pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string")),
        "page_id bigint, url string, text string, n_chars bigint", lambda: each,
    )
