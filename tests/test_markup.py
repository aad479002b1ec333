"""The HTML tokenizer pass: text, title and anchors on hand-written markup."""

from __future__ import annotations

import random
import time
from html.parser import HTMLParser

import pytest

from faxsift.functions.markup import PageParser, parse_html


# The markup below is made up for the test.


def test_text_pieces_skip_script_style_template_and_comments():
    html = (
        "<html><head><title>T</title><style>p{}</style><script>var a='</p> fax';</script></head>"
        "<body><!-- Fax: 360-555-0100 --><p>One&nbsp;two</p><template>hidden</template>"
        "<p>Three &amp; four &#x46;ax</p>"
    )
    text, title, links = parse_html(html)
    assert text == "T One two Three & four Fax"
    assert title == "T"
    assert links == []


def test_title_rules():
    assert parse_html("<title> A &amp; B </title><h1>H</h1>")[1] == "A & B"
    assert parse_html("<title>   </title><h1>H</h1>")[1] == ""
    assert parse_html("<title></title><h1>North <b>High</b></h1>")[1] == "NorthHigh"
    assert parse_html("<h1>First</h1><h1>Second</h1>")[1] == "First"
    assert parse_html("<title>A<b>B</b></title><h1>H</h1>")[1] == "H"
    assert parse_html("<p>no title</p>")[1] == ""


def test_anchors_in_document_order():
    html = '<a href=" /contact ">Contact <b>us</b></a><a name="x">no</a><a href="">empty</a><a href="mailto:a@b">m</a>'
    _, _, links = parse_html(html)
    assert links == [
        {"href": "/contact", "anchor_text": "Contact us"},
        {"href": "", "anchor_text": "empty"},
        {"href": "mailto:a@b", "anchor_text": "m"},
    ]


def test_unclosed_tags_and_missing_end():
    text, _, links = parse_html("<div><p>a<p>b<a href='/x'>c")
    assert text == "a b c"
    assert links == [{"href": "/x", "anchor_text": "c"}]


def test_empty_body():
    assert parse_html("") == ("", "", [])
    assert parse_html(None) == ("", "", [])


def test_unknown_marked_sections_are_markup():
    html = ("<title>T</title><h1>H</h1><p>a <![foo[x]]> b Fax 360-555-0100</p><![CDATA[c]]><![if !IE]>d<![endif]>"
            "<a href='/contact'>c</a><![")
    text, title, links = parse_html(html)
    assert title == "T"
    assert text.startswith("T H a") and "b Fax 360-555-0100" in text
    assert links == [{"href": "/contact", "anchor_text": "c"}]


def test_many_unclosed_tags_take_linear_time():
    start = time.process_time()
    text, _, _ = parse_html("<li>x</b>" * 20_000 + "<a href='/y'>z</a>")
    assert text.count("x") == 20_000
    assert time.process_time() - start < 2


@pytest.mark.parametrize("cut", ["<a ", "<!--", "</b", "<!-- > ", "<a href='x", "<? ", "<!x ", "&amp;<", "<script>a</script ", "</a b"])
def test_unfinished_markup_takes_linear_time(cut):
    page = "<title>T</title><p>Fax <a href='/x'>x</a></p>"

    class Plain(PageParser):
        """Leaves unfinished markup to the library."""
        _cut_off = lambda self, i: 0
        parse_comment = HTMLParser.parse_comment

    plain = Plain()
    plain.feed(page + cut * 50)
    assert parse_html(page + cut * 50) == plain.finish()
    start = time.process_time()
    parse_html(page + cut * 100_000)
    assert time.process_time() - start < 3


def test_anchors_that_are_never_closed():
    _, _, links = parse_html("<a href='1'>one <b>two</b><a href='2'>three</a> four")
    assert links == [{"href": "1", "anchor_text": "one two three four"}, {"href": "2", "anchor_text": "three"}]


def test_usual_tags_read_as_the_library_reads_them():
    class Library(PageParser):
        """Leaves all markup to the library."""
        _read_tags = lambda self: 0

    parts = ["<a href='/x?a=1&amp;b'>", '<A HREF="1" href="2">', "<a href=3>", "<a\xa0href='4'>", "</a>", "<br/>", "<p class='a'>", "</p >",
             "</p a='1'>", "<title>", "</title>", "<h1/>", "<script>if (a<b) '</p>'</script>", "<!-- <b>x</b> -->", "<![if x]>", "a < b &lt; c", "<"]
    for first in parts:
        for second in parts:
            page = f"<h1>T</h1>{first}one{second}two{first}three</a><p>four"
            library = Library()
            library.feed(page)
            assert parse_html(page) == library.finish(), page


def test_pages_of_usual_markup_equal_the_parser():
    """Random rows of tags, closed in any order."""
    rng = random.Random(3)
    parts = ["<a href='/x?a=1&amp;b'>", '<A HREF="1" href="2">', "<a href>", "<a name='q'>", "</a>", "</a>", "<br/>", "<p class='a'>", "</p>", "</div>",
             "<div>", "<div/>", "<title>", "</title>", "<title>t</title>", "<title> </title>", "<h1>", "</h1>", "<script>if (a<b) '</p>'</script>",
             "<STYLE x='1'> </style >", "<!-- - -- x --->", "<!-->", "<!DOCTYPE html>", " one ", " ", "two &amp; &lt", "<template>", "</template>"]
    for _ in range(20_000):
        page = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        parser = PageParser()
        parser.feed(page)
        assert parse_html(page) == parser.finish(), page
