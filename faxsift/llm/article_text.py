"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one per block element. Each line weighs as
many characters as it has outside links, and parts of the page that are never
the article (menus, footers, forms, adverts, comments and so on) leave empty
lines. Sums over a sliding window of lines then surge where the article begins
and dive where it ends; the lines between are its text. Markup only changes
the weights: lines in the element that its name or the largest stretch of text
marks as the article's weigh more, and when it has a name, lines elsewhere
weigh nothing.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3
SURGE_CHARS = 80

# A quoted value ends at its quote; one that is never closed ends with the tag.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>"'<]|"[^"<]*"|'[^'<]*'|["'])*+)>""",
    re.S,
)
CUT_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*+\Z")
ATTRIBUTE = re.compile(r"""(class|id|role|style|itemprop|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)

# Elements whose content is not markup, or never page text.
OPAQUE = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object", "canvas",
          "xmp", "noembed", "noframes"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "meter", "output", "picture", "progress", "q", "rp", "rt", "ruby", "s",
          "samp", "small", "source", "span", "strike", "strong", "sub", "sup", "td", "th", "time", "tt", "u", "var", "wbr"}
# Elements, roles and words in class or id that mark parts outside the article.
ASIDE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "fieldset"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "alertdialog", "dialog", "form",
               "menu", "menubar", "toolbar"}
ASIDE_WORDS = {
    "ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "adsense", "banner", "breadcrumb",
    "breadcrumbs", "comment", "comments", "commentlist", "consent", "cookie", "cookies", "copyright", "disclaimer", "disqus",
    "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
    "notification", "pager", "pagination", "paywall", "popup", "promo", "promoted", "promotion", "related", "respond",
    "recommended", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
    "subscription", "tags", "teaser", "toolbar", "topbar", "widget",
}
HEADER_WORDS = {"header", "head"}
# Parts that often hold more text than the article.
LONG_ASIDE_WORDS = {"comment", "comments", "commentlist", "disqus", "respond", "consent", "cookie", "cookies", "gdpr", "related",
                    "recommended", "footer", "copyright", "disclaimer"}
# These say that an element goes with such a part, not that it is one.
RELATION_WORDS = {"has", "with", "no", "without", "layout", "wrapper"}
ARTICLE_WORDS = {"article", "articlebody", "post", "hentry", "entry", "story", "content", "main", "maincontent"}
# A stretch of text may lie in one of these alone; the article is what is around it.
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "blockquote", "pre"}
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


@dataclass
class Line:
    """Text of one block, its characters outside links, and those inside."""
    parts: list[str] = field(default_factory=list)
    plain: int = 0
    linked: int = 0


@dataclass
class Element:
    tag: str
    # The share of the page's unlinked text that it may hold and still be an aside: 0 for none, 1 when it surely is one.
    aside: float
    rank: int  # how surely it is the article: 0 not at all, 3 an article element
    doubtful: bool  # an article element with a name like that of an aside
    first_line: int
    at: int
    read: int


def _classify(tag: str, attrs: str, in_article: bool) -> tuple[float, int, bool]:
    """``aside``, ``rank`` and ``doubtful`` of an element.

    A name such as "sidebar" marks an aside. One that only contains such a word may
    also tell a topic or a layout ("tag-search", "sidebar-right"), so it does not
    count against an article element or another name that says article.
    """
    words, role, hidden, body, named, marked = set(), "", False, False, False, False
    aside_words = ASIDE_WORDS if in_article else ASIDE_WORDS | HEADER_WORDS
    for name, *values in ATTRIBUTE.findall(attrs) if attrs else ():
        name, value = name.lower(), "".join(values)
        if name in ("class", "id"):
            for one in value.split():
                if name == "id" and in_article and (tag == "section" or len(WORD.findall(one)) > 3):
                    continue  # the address of a section, made from its heading
                split = {w.lower() for w in WORD.findall(one) if not w.isdigit()}
                if not split & RELATION_WORDS:
                    named |= one.lower() in ARTICLE_WORDS or bool(split) and split <= ARTICLE_WORDS
                    marked |= one.lower() in aside_words or bool(split) and split <= aside_words
                    words |= split | {one.lower()}
        elif name == "role":
            role = value.lower().strip()
        elif name == "style":
            hidden |= bool(re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I))
        elif name == "itemprop":
            body = value.lower() == "articlebody"
        else:
            hidden |= name == "hidden" or value.lower() == "true"
    if tag in ("html", "body"):
        return 0, 0, False
    rank = 3 if tag == "article" or body else 2 if tag == "main" or role == "main" else 1 if words & ARTICLE_WORDS else 0
    if hidden or tag in ASIDE_TAGS or tag != "main" and (role in ASIDE_ROLES or tag == "header" and not in_article):
        return 1, rank, False
    named |= body or rank == 2
    if tag == "main" or not words & aside_words or named and not marked:
        return 0, rank, False
    if tag == "article" and not marked and not in_article:
        return 0, rank, True
    return 1 if marked and not named else 0.95 if words & LONG_ASIDE_WORDS else 0.5, rank, False


def page_lines(page: str, spared: frozenset[int] = frozenset()) -> tuple[list[Line], list[tuple[int, bool, int, int]]]:
    """A page's lines, and (rank, doubtful, first line, end line) of the elements that may be or hold the article.

    Elements that begin at the offsets ``spared`` are no asides. Without any, those
    that hold too much of the page's text for an aside are found and spared.
    """
    lines, spans = [Line()], []
    stack: list[Element] = []
    opened: dict[str, int] = {}
    asides = sure_asides = links = articles = 0
    at = read = 0  # read: unlinked characters so far outside sure asides
    too_long: list[tuple[float, int, int]] = []

    def add(text: str) -> None:
        nonlocal read
        if text and not sure_asides:
            text = html.unescape(text)
            size = len("".join(text.split()))
            read += 0 if links else size
            if not asides:
                lines[-1].parts.append(text)
                lines[-1].linked += size if links else 0
                lines[-1].plain += 0 if links else size

    def close() -> None:
        nonlocal asides, sure_asides, links, articles
        gone = stack.pop()
        opened[gone.tag] -= 1
        asides -= gone.aside > 0
        sure_asides -= gone.aside == 1
        links -= gone.tag == "a"
        articles -= gone.rank == 3
        if gone.rank or gone.tag in ("td", "th") or gone.tag not in INLINE | PARAGRAPHS:
            # An empty last line belongs to what follows.
            spans.append((gone.rank, gone.doubtful, gone.first_line, len(lines) - (not lines[-1].plain + lines[-1].linked)))
        if 0 < gone.aside < 1:
            too_long.append((gone.aside, read - gone.read, gone.at))

    while found := MARKUP.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag in OPAQUE and not found["end"]:
            if not found["attrs"].endswith("/") or tag not in ("svg", "math"):
                rest = re.compile(f"</{tag}\\s*>", re.I).search(page, at)
                at = rest.end() if rest else len(page)
            continue
        if tag not in INLINE and lines[-1].plain + lines[-1].linked:
            lines.append(Line())
        elif tag in ("br", "td", "th"):
            add(" ")
        if tag in EMPTY:
            continue
        if found["end"]:
            if opened.get(tag):
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        aside, rank, doubtful = _classify(tag, found["attrs"], articles > 0)
        if aside < 1 and found.start() in spared:
            aside = 0
        rank = 0 if aside else rank
        if rank >= 2 and asides and not doubtful:
            # The article never begins inside a menu: that one was not closed.
            while asides and stack[-1].tag not in ("article", "main") and not any(e.tag == "article" for e in stack):
                close()
        if tag in ("p", "li", "a", "option") and stack and stack[-1].tag == tag:
            close()  # these do not nest
        if aside and not asides:
            lines += [Line() for _ in range(1 if tag == "aside" or articles else WINDOW_LINES)] + [Line()]
        stack.append(Element(tag, aside, rank, doubtful, len(lines) - 1, found.start(), read))
        opened[tag] = opened.get(tag, 0) + 1
        asides += aside > 0
        sure_asides += aside == 1
        links += tag == "a"
        articles += rank == 3
    add(CUT_TAG.sub("", page[at:]))
    while stack:
        close()
    spare = frozenset(start for share, held, start in too_long if held > share * read)
    return page_lines(page, spare) if spare and not spared else (lines, spans)


def text_stretches(weights: list[int], least: int) -> list[tuple[int, int]]:
    """(first, end) of the lines between each surge of the window sums to ``least`` and the dive after it."""
    found, start = [], None
    for i in range(len(weights) + 1):
        ahead = sum(weights[i:i + WINDOW_LINES])
        if start is None and ahead >= least and weights[i]:
            start = i
        elif start is not None and ahead < least and not (i < len(weights) and weights[i]):
            found.append((start, i))
            start = None
    return found


def article_span(lines: list[Line], spans: list[tuple[int, bool, int, int]]) -> tuple[int, int, int]:
    """(rank, first line, end line) of the element that holds the article.

    That is the largest one whose markup says so. Otherwise it is the smallest one around
    the largest stretch of text, and rank is 0.
    """
    sums = [0, *accumulate(line.plain + line.linked for line in lines)]
    rank, _, first, end = max(
        ((1 if doubtful and 2 * (sums[b] - sums[a]) < sums[-1] else rank, sums[b] - sums[a], a, b)
         for rank, doubtful, a, b in spans if rank and sums[b] > sums[a]), default=(0, 0, 0, len(lines)))
    if rank:
        return rank, first, end
    weights = [line.plain for line in lines]
    stretches = text_stretches(weights, least_sum(weights))
    if not stretches:
        return 0, 0, 0
    _, start, stop = max((sum(weights[a:b]), a, b) for a, b in stretches)
    while not weights[stop - 1]:
        stop -= 1
    _, first, end = min(((b - a, a, b) for *_, a, b in spans if a <= start and stop <= b), default=(0, start, stop))
    if (first, end) == (0, len(lines)):
        # Nothing but the whole page is around it, so the large stretches themselves are the limits.
        large = [(a, b) for a, b in stretches if 5 * sum(weights[a:b]) >= sum(weights[start:stop])]
        first, end = large[0][0], large[-1][1]
    return 0, first, end


def least_sum(weights: list[int]) -> int:
    """The window sum at which text surges: less on pages with little text."""
    return min(SURGE_CHARS, max(1, max(sum(weights[i:i + WINDOW_LINES]) for i in range(len(weights))) // 2))


def main_text(page: str | None) -> str:
    """The article's blocks in page order, two line breaks between them.

    The window sums decide. A block inside the article's element has the weight of
    a surge on top of its own characters, so short ones there count as text. Only
    lists of links don't, unless an article element holds them.
    """
    lines, spans = page_lines(page or "")
    rank, first, end = article_span(lines, spans)
    inside = [
        line.plain + SURGE_CHARS if first <= i < end and (line.plain > line.linked or rank == 3 and line.linked) else 0
        for i, line in enumerate(lines)
    ]
    kept = [i for a, b in text_stretches(inside, SURGE_CHARS) for i in range(a, b) if inside[i]]
    if not rank:
        # Without a name for the article, another long stretch may belong to it.
        outside = [0 if first <= i < end else line.plain for i, line in enumerate(lines)]
        largest = sum(line.plain for line in lines[first:end])
        kept += [i for a, b in text_stretches(outside, SURGE_CHARS) if 5 * sum(outside[a:b]) >= largest
                 for i in range(a, b) if outside[i]]
        kept.sort()
    blocks = [" ".join("".join(lines[i].parts).split()) for i in kept]
    return "\n\n".join(b for b in blocks if b)


def main_text_column(page: Column) -> Column:
    """``main_text`` of a column of pages."""
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return F.arrow_udf(run, "string")(page)


def extract_articles(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    Character references are decoded and white space inside a block becomes one
    space. A page that is null, empty or has no article gives an empty text.
    Repeated rows stay; other columns are ignored.
    """
    return pages.select("page_id", "url", main_text_column(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
