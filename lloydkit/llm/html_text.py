"""Extracts the main text of web pages."""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lloydkit.session import ship_package

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|noscript|template|textarea|iframe|(?:style|title)(?![^>]*/>))\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attrs>(?:[^=>]++|=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*+)?+)*+)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"(class|id|role|itemprop|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may end with their opening tag, as may all in them.
FOREIGN = frozenset(("svg", "math"))
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
#: Blocks that hold paragraphs rather than being one.
CONTAINERS = frozenset("article body div main section td".split())
#: Elements that an opening tag ends without an end tag, and those that hide them from it.
ENDS = {"option": ({"option"}, {"select"}), "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Elements that are never part of the article.
ASIDES = frozenset("nav header footer aside form menu dialog button head".split())
#: Parts of selects, formulas and drawings that are no text of the page; they end where a block begins.
UNSEEN = frozenset("option annotation annotation-xml desc metadata".split())
#: Words in a class, id or role that mark what is around an article.
BESIDE = re.compile(
    r"^(ads?|advert\w*|sponsor\w*|promo\w*|banner\w*|nav\w*|menu\w*|breadcrumb\w*|header|masthead|footer|sidebar\w*|aside|"
    r"complementary|contentinfo|search|comments?|commentlist|disqus\w*|replies|reply|respond|discussion|cookies?|consent|gdpr|"
    r"notices?|alert|popup|modal|newsletter|subscri\w*|signup|login|share|sharing|social|related|recommend\w*|widget\w*|pagination|pager)$")
#: Words that mark the article itself.
ARTICLE = re.compile(r"^(article|articlebody|main|post|entry|content|story|hentry)$")


#: Words that say what an element has or lacks beside it, not what it is.
ABOUT = frozenset("has have with without no hide show".split())


def is_beside(name: str) -> bool:
    """Whether a class or id such as ``main-sidebar`` or ``comment-list`` names a part beside the article."""
    words = re.split(r"[^a-z0-9]+", name)
    return ABOUT.isdisjoint(words) and bool(BESIDE.match(words[0]) or BESIDE.match(words[-1]))


class Element:
    """An element of the page: its place in the tree, its text so far and its points."""

    __slots__ = ("tag", "parent", "beside", "article", "link", "foreign", "points", "length", "linked", "scored", "inside", "part")

    def __init__(self, tag: str, parent: Element | None, attrs: str = "") -> None:
        names: list[str] = []
        hidden = False
        if attrs:
            for name, *values in _ATTRIBUTE.findall(attrs):
                value = next((v for v in values if v), "").lower()
                if name.lower() == "hidden" or (name.lower() == "aria-hidden" and value == "true"):
                    hidden = True
                names += value.split()
        self.tag, self.parent = tag, parent
        self.article = tag in ("article", "main") or any(ARTICLE.match(w) for name in names for w in re.split(r"[^a-z0-9]+", name))
        # A class like category-promo says little about an element whose other class is post.
        named = any(map(BESIDE.match, names)) or not any(map(ARTICLE.match, names))
        marked = tag not in ("html", "body", "article", "main") and named and any(map(is_beside, names))
        self.beside = (parent is not None and parent.beside) or hidden or tag in ASIDES or tag in UNSEEN or marked
        self.link = tag == "a" or (parent is not None and parent.link)
        self.foreign = tag in FOREIGN or (parent is not None and parent.foreign)
        self.points, self.length, self.linked, self.scored = 0.0, 0, 0, False


def text_blocks(page: str) -> tuple[list[tuple[Element, str, int]], list[Element]]:
    """The page's blocks of text in order (the element around each, its text, its characters in
    links), and all elements, parents before their children.

    Elements that the page leaves open are closed where their parents or successors demand it.
    """
    root = Element("html", None)
    stack, blocks, elements = [root], [], [root]
    run: list[str] = []
    linked = at = 0

    def close_block() -> None:
        nonlocal run, linked
        if run:
            text = " ".join(html.unescape("".join(run)).split())
            owner = next(e for e in reversed(stack) if e.tag in BLOCKS)
            if text and not owner.beside:
                blocks.append((owner, text, min(linked, len(text))))
        run, linked = [], 0

    def close(tags: set[str] | frozenset[str], barriers: set[str] | frozenset[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                del stack[i:]
                return
            if stack[i].tag in barriers:
                return

    def is_foreign(tag: str) -> bool:
        return tag in FOREIGN or (tag not in BLOCKS and stack[-1].foreign)

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].beside:
            run.append(text)
            if stack[-1].link:
                linked += len(text.strip())

    for m in _MARKUP.finditer(page, 0, page.rfind(">") + 1):
        add(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            close_block()
        elif tag == "br":
            run.append(" ")
        if m["end"]:
            if tag != "html":
                close({tag}, set() if tag in BLOCKS else BLOCKS)
        elif tag not in VOID and tag != "html" and not (m["attrs"].endswith("/") and is_foreign(tag)):
            if tag in BLOCKS:
                close(UNSEEN, BLOCKS)
                close({"p"}, CONTAINERS | {"table", "blockquote"})
            if tag in ENDS:
                close(*ENDS[tag])
            stack.append(Element(tag, stack[-1], m["attrs"]))
            elements.append(stack[-1])
    add(page[at:])
    close_block()
    return blocks, elements


def main_text(page: str | None) -> str:
    """The text of a page's article, its blocks joined by spaces.

    Every paragraph gives points to the elements around it, for its length and commas, less for
    the share of it that is links; outer elements get less. The element with the most points is
    taken, or the marked article around it, with all of its text; and so are its siblings, if they
    are marked too or not mostly links. Menus, notices, adverts, comments and the like are left out throughout.
    """
    blocks, elements = text_blocks(page or "")
    for owner, text, linked in blocks:
        at = owner if owner.tag in CONTAINERS else owner.parent
        if at is not None:
            at.points += (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
            at.scored = True
        owner.length, owner.linked = owner.length + len(text), owner.linked + linked
    for e in reversed(elements[1:]):
        e.parent.points += e.points / 2
        e.parent.scored |= e.scored
        e.parent.length, e.parent.linked = e.parent.length + e.length, e.parent.linked + e.linked
    scored = [e for e in elements if e.scored]
    if not scored:
        return " ".join(text for _, text, _ in blocks)
    best = max(scored, key=lambda e: e.points)
    at = best
    while at is not None:
        if at.article:
            best = at
        at = at.parent
    around = best if best.parent is None or best.parent.tag == "html" else best.parent
    for e in elements:
        # The child of ``around`` that an element lies in, if any.
        e.inside = e is best or (e.parent is not None and e.parent.inside)
        e.part = e if e.parent is around else e.parent and e.parent.part

    def kept(owner: Element) -> bool:
        part = owner.part
        return owner.inside or owner is around or (part is not None and (part.article or part.linked * 2 < part.length))

    return " ".join(text for owner, text, _ in blocks if kept(owner))


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page as a new column, in place of one of that name.

    Null and empty pages, and pages without text, have an empty text. Rows are read one by one.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(sources: pd.Series) -> pd.Series:
        return pd.Series([main_text(source) for source in sources], dtype=object)

    return pages.withColumn(text_col, extract(F.col(html_col)))
