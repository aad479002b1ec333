"""HTML to text, title and anchors, in one tokenizer pass per page.

Spark has no HTML tokenizer, so this is the one step that runs Python inside
tasks: ``mapInArrow`` hands whole Arrow batches of (fetch_id, html) to the
standard library's ``html.parser`` and gets Arrow batches back. Everything
after it (white space, numbers, scores, links) is Spark expressions.

Rules, in document order:
- text pieces are the character data between markup; tags, comments,
  doctypes, declarations and processing instructions split pieces and give
  nothing; script, style and template contents are left out;
- character references are decoded;
- the page text is the stripped, non-empty pieces joined by one space;
- the title is the first title element's single non-empty text piece,
  stripped, else the first h1's stripped pieces joined with no separator;
- every ``a`` element with an href gives one anchor with its stripped href
  and its stripped pieces joined by one space;
- markup that the page's end cuts off is text.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Elements that never hold content, so their start tag is not kept open.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr "
    "basefont bgsound command frame image isindex keygen menuitem nextid spacer".split()
)
# Elements whose contents are not page text.
HIDDEN_ELEMENTS = frozenset(("script", "style", "template"))
# Elements whose end matters for more than the nesting.
NOTED_ELEMENTS = HIDDEN_ELEMENTS | {"a", "title", "h1"}

# Text and a complete start or end tag in its usual form: quoted attribute values, no stray characters.
PLAIN_TAG = re.compile(
    r"""([^<]*+)<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[ \t\n\r\f]+[a-zA-Z][a-zA-Z0-9_:-]*(?:="[^"]*"|='[^']*'))*)[ \t\n\r\f]*(/?)>"""
)
# Text and the markup after it, where that is such a tag, a comment, a doctype, a whole script or style, or the
# page's end. The last group holds a "<" that begins anything else.
_WS, _ATTRIBUTES = r"[ \t\n\r\f]", r"""(?:[ \t\n\r\f]++[a-zA-Z][a-zA-Z0-9_:-]*+(?:="[^"]*+"|='[^']*+'))*+"""
_RAW_ELEMENTS = "|".join(
    f"<(?i:{tag}){_ATTRIBUTES}{_WS}*+>[^<]*+(?:<(?!/(?i:{tag}))[^<]*+)*+</(?i:{tag}){_WS}*+>" for tag in ("script", "style"))
USUAL_TOKEN = re.compile(
    rf"([^<]*+)(?:<(/?)(?!(?i:script|style)\b)([a-zA-Z][a-zA-Z0-9]*+)({_ATTRIBUTES}){_WS}*+(/?)>"
    rf"|<!--(?!-?>)[^-]*+(?:-(?!-!?\s*>)[^-]*+)*+-->|<!(?i:doctype)[^>]*+>|{_RAW_ELEMENTS}|(<)|\Z)"
)
ATTRIBUTE = re.compile(r"""([a-zA-Z][a-zA-Z0-9_:-]*)=(?:"([^"]*)"|'([^']*)')""")

LINK_FIELDS = [pa.field("href", pa.string()), pa.field("anchor_text", pa.string())]
LINK_TYPE = pa.list_(pa.struct(LINK_FIELDS))
PARSED_SCHEMA = pa.schema(
    [
        ("fetch_id", pa.int64()),
        ("text", pa.string()),
        ("title", pa.string()),
        ("links", LINK_TYPE),
    ]
)
PARSED_DDL = (
    "fetch_id bigint, text string, title string, "
    "links array<struct<href:string, anchor_text:string>>"
)


class _Element:
    __slots__ = ("tag", "anchor", "is_title", "is_h1")

    def __init__(self, tag: str, anchor: list | None, is_title: bool, is_h1: bool):
        self.tag = tag
        self.anchor = anchor
        self.is_title = is_title
        self.is_h1 = is_h1


class PageParser(HTMLParser):
    """Collects text pieces, the title, the first h1 and anchors of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.pieces: list[str] = []
        self.links: list[list] = []  # [href, first piece, end piece]
        self.open: list[_Element | str] = []  # only the tag, for most elements
        self.open_tags: dict[str, int] = {}
        self.hidden = 0
        self.buffer: list[str] = []
        self.title_seen = False
        self.title_open = False
        self.title_items: list[str | None] = []  # text pieces, None for markup
        self.h1_seen = False
        self.h1_open = 0
        self.h1_pieces: list[str] = []
        self.last_end: int | None = None  # of any markup, once the whole page is known
        self.comments_end = True

    def goahead(self, end: int) -> None:
        """Read the markup that is complete, tags in their usual form without the library's many steps."""
        if not end and not self.cdata_elem:
            self.rawdata = self.rawdata[self._read_tags():]
        super().goahead(end)

    def _read_tags(self) -> int:
        """Handle text and markup up to the first that is not complete; returns where that begins."""
        raw, plain_tag, i = self.rawdata, PLAIN_TAG.match, 0
        while True:
            while tag := plain_tag(raw, i):
                text, ends, name, attributes, closed = tag.groups()
                name = name.lower()
                if name in self.CDATA_CONTENT_ELEMENTS or ends and (attributes or closed):
                    break
                if text:
                    self.buffer.append(unescape(text) if "&" in text else text)
                i = tag.end()
                if ends:
                    self.handle_endtag(name)
                    continue
                attrs = [(k.lower(), unescape(a or b)) for k, a, b in ATTRIBUTE.findall(attributes)] if name == "a" else ()
                if closed:
                    self.handle_startendtag(name, attrs)
                else:
                    self.handle_starttag(name, attrs)
            start = raw.find("<", i)
            if start < 0:
                return i
            if i < start:
                self.buffer.append(unescape(raw[i:start]))
            i = self._read_other(start)
            if i < 0:
                return start
            if self.cdata_elem:
                # Scripts and styles are left out, so only their end matters.
                closing = self.interesting.search(raw, i)
                if not closing:
                    return i
                i = self.parse_endtag(closing.start())

    def _read_other(self, i: int) -> int:
        """Let the library read one piece of markup; returns its end, or -1 if it is not complete."""
        ahead = self.rawdata[i + 1:i + 4]
        if ahead[:1].isascii() and ahead[:1].isalpha():
            return self.parse_starttag(i)
        if ahead[:1] == "/":
            return self.parse_endtag(i)
        if ahead == "!--":
            return self.parse_comment(i)
        if ahead[:1] == "?":
            return self.parse_pi(i)
        if ahead[:1] == "!":
            return self.parse_html_declaration(i)
        if ahead:
            self.handle_data("<")
            return i + 1
        return -1

    # Text is buffered so that adjacent data events form one piece.
    def handle_data(self, data: str) -> None:
        self.buffer.append(data)

    def _flush(self) -> None:
        if not self.buffer:
            return
        raw = "".join(self.buffer)
        self.buffer.clear()
        if self.hidden:
            return
        if self.title_open:
            self.title_items.append(raw)
        piece = raw.strip()
        if not piece:
            return
        self.pieces.append(piece)
        if self.h1_open:
            self.h1_pieces.append(piece)

    def _markup(self) -> None:
        self._flush()
        if self.title_open:
            self.title_items.append(None)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.buffer or self.title_open:
            self._markup()
        if tag in VOID_ELEMENTS:
            return
        self.open_tags[tag] = self.open_tags.get(tag, 0) + 1
        if tag not in NOTED_ELEMENTS:
            self.open.append(tag)
            return
        anchor = None
        if tag == "a":
            href = None
            for name, value in attrs:
                if name == "href":
                    href = value if value is not None else ""
            if href is not None:
                anchor = [href.strip(), len(self.pieces), None]
                self.links.append(anchor)
        is_title = tag == "title" and not self.title_seen
        if is_title:
            self.title_seen = True
            self.title_open = True
        is_h1 = tag == "h1" and not self.h1_seen
        if is_h1:
            self.h1_seen = True
            self.h1_open = 1
        if tag in HIDDEN_ELEMENTS:
            self.hidden += 1
        self.open.append(_Element(tag, anchor, is_title, is_h1))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.buffer:
            self._flush()
        # Elements inside the ended one end with it; each is closed once.
        while self.open_tags.get(tag):
            el = self.open.pop()
            ended = el if isinstance(el, str) else el.tag
            self.open_tags[ended] -= 1
            if el is not ended:
                self._close(el)
            if ended == tag:
                break
        if self.title_open:
            self.title_items.append(None)

    def _close(self, el: _Element) -> None:
        if el.anchor is not None:
            el.anchor[2] = len(self.pieces)
        if el.tag in HIDDEN_ELEMENTS:
            self.hidden -= 1
        if el.is_title:
            self.title_open = False
        if el.is_h1:
            self.h1_open = 0

    def handle_comment(self, data: str) -> None:
        self._markup()

    def handle_decl(self, decl: str) -> None:
        self._markup()

    def handle_pi(self, data: str) -> None:
        self._markup()

    def unknown_decl(self, data: str) -> None:
        self._markup()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![...`` sections of unknown kinds are markup up to their ``>``."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            end = self.rawdata.find(">", i)
            if end < 0:
                return -1
            self._markup()
            return end + 1

    # The library tries every "<" of an unfinished end anew, each time up to the
    # end of the page. These overrides give the same text in one step.
    def _cut_off(self, i: int) -> int:
        """Take the rest as text if no markup can end after ``i``; the position reached, else 0."""
        if self.last_end is None or i <= self.last_end:
            return 0
        if not self.cdata_elem:
            self.handle_data(unescape(self.rawdata[i:]))
        return len(self.rawdata)

    def parse_starttag(self, i: int) -> int:
        return self._cut_off(i) or super().parse_starttag(i)

    def parse_endtag(self, i: int) -> int:
        return self._cut_off(i) or super().parse_endtag(i)

    def parse_pi(self, i: int) -> int:
        return self._cut_off(i) or super().parse_pi(i)

    def parse_html_declaration(self, i: int) -> int:
        return self._cut_off(i) or super().parse_html_declaration(i)

    def parse_comment(self, i: int, report: int = 1) -> int:
        if end := self._cut_off(i):
            return end
        end = super().parse_comment(i, report) if self.comments_end else -1
        # After a comment without an end, no later one has an end either.
        self.comments_end = end >= 0
        return end

    def finish(self) -> tuple[str, str, list[dict]]:
        self.last_end = self.rawdata.rfind(">")
        self.close()
        self._flush()
        text = " ".join(self.pieces)
        items = self.title_items
        title = ""
        if len(items) == 1 and items[0]:
            title = items[0].strip()
        else:
            title = "".join(self.h1_pieces)
        links = [{"href": href, "anchor_text": " ".join(self.pieces[a:b])} for href, a, b in self.links]
        return text, title, links


def _read_usual(html: str) -> tuple[list[str], str, list[tuple[str, str]]] | None:
    """The result of ``read_page`` if all markup of the page has its usual form, else None.

    Gives what ``PageParser`` gives, in one loop that takes a fraction of its time.
    """
    pieces: list[str] = []
    links: list[list] = []  # [href, first piece, end piece]
    open_tags: list[str] = []
    open_anchors: list[list | None] = []
    open_count: dict[str, int] = {}
    title, title_seen, in_title = "", False, False
    h1_start = h1_end = None
    for token in USUAL_TOKEN.finditer(html):
        text, ends, tag, attributes, closed, other = token.groups()
        if other:
            return None
        if text:
            piece = (unescape(text) if "&" in text else text).strip()
            if piece:
                pieces.append(piece)
        if tag:
            tag = tag.lower()
        if in_title:
            if not ends or tag != "title":
                return None
            in_title = False
            title = piece if text else None
        if not tag:
            continue
        if ends:
            if attributes or closed:
                return None
        elif tag in VOID_ELEMENTS:
            continue
        else:
            open_tags.append(tag)
            open_count[tag] = open_count.get(tag, 0) + 1
            if tag in NOTED_ELEMENTS:
                if tag == "a":
                    anchor = None
                    for name, double, single in ATTRIBUTE.findall(attributes):
                        if name.lower() == "href":
                            anchor = [unescape(double or single).strip(), len(pieces), None]
                    if anchor:
                        links.append(anchor)
                    open_anchors.append(anchor)
                elif tag == "h1":
                    if h1_start is None:
                        h1_start = len(pieces)
                elif tag == "title" and not closed:
                    in_title = not title_seen
                    title_seen = True
                else:
                    return None
            if not closed:
                continue
        # Elements inside the ended one end with it; each is closed once.
        while open_count.get(tag):
            ended = open_tags.pop()
            open_count[ended] -= 1
            if ended == "a":
                if anchor := open_anchors.pop():
                    anchor[2] = len(pieces)
            elif ended == "h1" and h1_end is None and not open_count["h1"]:
                h1_end = len(pieces)
            if ended == tag:
                break
    if in_title:
        return None
    if title is None or not title_seen:
        title = "" if h1_start is None else "".join(pieces[h1_start:h1_end])
    return pieces, title, [(href, " ".join(pieces[start:end])) for href, start, end in links]


def read_page(html: str | None) -> tuple[list[str], str, list[tuple[str, str]]]:
    """Text pieces, title and anchors (href, text) of one page; empty results for no body."""
    if not html:
        return [], "", []
    if usual := _read_usual(html):
        return usual
    parser = PageParser()
    parser.feed(html)
    _, title, links = parser.finish()
    return parser.pieces, title, [(link["href"], link["anchor_text"]) for link in links]


def parse_html(html: str | None) -> tuple[str, str, list[dict]]:
    """Text, title and anchors of one page; empty results for no body."""
    pieces, title, links = read_page(html)
    return " ".join(pieces), title, [{"href": href, "anchor_text": text} for href, text in links]


def text_pieces(html: str | None) -> list[str]:
    """The pieces that make up a page's text, in document order."""
    return read_page(html)[0]


def links_array(pages: list[list[tuple[str, str]]]) -> pa.Array:
    """The anchors of several pages as one Arrow array of type ``LINK_TYPE``."""
    ends = [0, *accumulate(map(len, pages))]
    columns = [pa.array([link[i] for links in pages for link in links], pa.string()) for i in (0, 1)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=LINK_FIELDS))


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [read_page(html) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("fetch_id"),
                pa.array([" ".join(pieces) for pieces, _, _ in pages], pa.string()),
                pa.array([title for _, title, _ in pages], pa.string()),
                links_array([links for _, _, links in pages]),
            ],
            schema=PARSED_SCHEMA,
        )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse a (fetch_id, html) DataFrame into (fetch_id, text, title, links).

    Runs per partition without a shuffle; select and filter rows before
    calling it, because Spark cannot push either through the Python step.
    """
    return pages.select("fetch_id", "html").mapInArrow(_parse_batches, PARSED_DDL)


# Python workers receive the parser by value, so they need no copy of this
# package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
