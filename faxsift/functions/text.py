"""Number finding, context cutting, scoring and ranking, one array per page.

Each page stays one row. Queries that list single matches find the numbers of a
text in one Arrow step and score them with Spark's higher-order functions over
the short texts around them. Page facts need the ranked numbers of every page, so
``page_numbers`` gives those at once, while the page is read (``operators.pages``).
Explode only at the end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from faxsift.functions.patterns import (
    ACCEPT_SCORE,
    BASE_SCORE,
    LABEL,
    MIN_DIGITS,
    NEAR_BONUS,
    NEAR_RADIUS,
    NON_DIGIT,
    PHONE,
    WIDE_BONUS,
    WIDE_RADIUS,
    WS_RUN,
)
from faxsift.functions.urls import strip_ws

MATCH_FIELDS = ("match_pos", "start", "number", "digits")


def collapse_ws(text: Column) -> Column:
    """Replace every white space run with one ordinary space, without trimming."""
    return F.regexp_replace(text, WS_RUN, " ")


def digits_of(number: Column) -> Column:
    """A number's key: the number with every non-digit removed."""
    return F.regexp_replace(number, NON_DIGIT, "")


def distinct_words(text: Column, letters: str = r"\p{L}\p{M}") -> Column:
    """The different words of a text, lower-cased: its longest runs of ``letters`` (a character class)."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(f"([{letters}]+)")), F.lower))


def has_label(text: Column) -> Column:
    """True when the text holds 'fax' or 'facsimile' as a whole word."""
    return F.coalesce(text.rlike(LABEL), F.lit(False))


# PHONE for Python's matcher, where \d is the same set of decimal digits.
_PHONE = re.compile(PHONE.replace(r"\p{Nd}", r"\d"))
_MATCHES = ("array<struct<match_pos:int,start:int,number:string,digits:string,near:string,wide:string>>")


# Any stretch of characters that a number can lie in. It starts with a set of characters, which is quick to search for.
_STRETCH = re.compile(r"[+(\d][-+(). \d]{9,}")
_NON_DIGIT = re.compile(r"\D+")
# LABEL for Python's matcher: whole words, any case.
_LABEL = re.compile(r"[fF][aA](?i:x(?!\w)(?<!\w.{3})|csimile(?!\w)(?<!\w.{9}))")


def _number_matches(text: str) -> Iterator[re.Match]:
    for stretch in _STRETCH.finditer(text):
        yield from _PHONE.finditer(text, *stretch.span())


def find_numbers(text: str | None) -> list[dict] | None:
    """Every number of a text with its offset and the text around it."""
    if text is None:
        return None
    return [
        {
            "match_pos": i, "start": m.start(), "number": m[0], "digits": _NON_DIGIT.sub("", m[0]),
            "near": text[max(0, m.start() - NEAR_RADIUS):m.end() + NEAR_RADIUS],
            "wide": text[max(0, m.start() - WIDE_RADIUS):m.end() + WIDE_RADIUS],
        }
        for i, m in enumerate(_number_matches(text))
    ]


def page_numbers(text: str) -> tuple[str | None, int, list[tuple]]:
    """What a page's text says about fax numbers, in one pass over collapsed text.

    Gives the text around the first label (None without one), the number of
    matches, and the ranked numbers as (hit_rank, number, digits, score, context,
    match_pos): the same as ``first_label_context`` and ``ranked_numbers``.
    """
    label = _LABEL.search(text)
    around = text[max(0, label.start() - NEAR_RADIUS):label.end() + NEAR_RADIUS].strip() if label else None
    best: dict[str, tuple] = {}
    matches = 0
    for match in _number_matches(text):
        start, end = match.span()
        near = text[max(0, start - NEAR_RADIUS):end + NEAR_RADIUS]
        score = BASE_SCORE
        if _LABEL.search(near):
            score += NEAR_BONUS
        if _LABEL.search(text[max(0, start - WIDE_RADIUS):end + WIDE_RADIUS]):
            score += WIDE_BONUS
        digits = _NON_DIGIT.sub("", match[0])
        if len(digits) >= MIN_DIGITS and (digits not in best or score > -best[digits][0]):
            best[digits] = (-score, matches, match[0], digits, near)
        matches += 1
    ranked = [(rank, number, digits, -less, near.strip(), position)
              for rank, (less, position, number, digits, near) in enumerate(sorted(best.values()), 1)]
    return around, matches, ranked


def phone_matches(collapsed: Column) -> Column:
    """array<struct<match_pos, start, number, digits, near, wide>>, left to right.

    near and wide are the number with up to 40 and 120 code points on each
    side. Texts go through Arrow once; slicing there takes time in proportion
    to the slices, so a page's cost grows with its length and its numbers.
    """
    fields = [pa.field("match_pos", pa.int32()), pa.field("start", pa.int32()), *(
        pa.field(name, pa.string()) for name in ("number", "digits", "near", "wide"))]

    def run(texts: pa.Array) -> pa.Array:
        found, begins = [], []
        for text in texts:
            matches = find_numbers(text.as_py())
            begins.append(None if matches is None else len(found))
            found += matches or ()
        columns = [pa.array([m[field.name] for m in found], field.type) for field in fields]
        return pa.ListArray.from_arrays(pa.array([*begins, len(found)], pa.int32()), pa.StructArray.from_arrays(columns, fields=fields))

    return F.arrow_udf(run, _MATCHES)(collapsed)


def first_of_each(sorted_arr: Column, key: str) -> Column:
    """The first element of every run of equal ``key`` values in a sorted array.

    Each element is compared with its predecessor's key through a shifted
    copy of the keys, so the work is linear in the array's length.
    """
    keys = F.transform(sorted_arr, lambda x: x[key])
    prev = F.slice(F.concat(F.array(F.lit(None).cast("string")), keys), 1, F.size(keys))
    zipped = F.arrays_zip(sorted_arr.alias("e"), prev.alias("p"))
    return F.transform(
        F.filter(zipped, lambda t: t["p"].isNull() | (t["p"] != t["e"][key])),
        lambda t: t["e"],
    )


def _window(collapsed: Column, start: Column, end: Column, radius: int) -> Column:
    lo = F.greatest(start - radius, F.lit(0))
    hi = F.least(F.length(collapsed), end + radius)
    return F.substring(collapsed, lo + 1, hi - lo)


def scored_matches(matches: Column) -> Column:
    """Add context (the trimmed near text) and score to every match."""

    def scored(m: Column) -> Column:
        score = (
            F.lit(BASE_SCORE)
            + F.when(has_label(m["near"]), NEAR_BONUS).otherwise(0)
            + F.when(has_label(m["wide"]), WIDE_BONUS).otherwise(0)
        )
        return F.struct(
            *[m[name].alias(name) for name in ("match_pos", "start", "number", "digits", "near", "wide")],
            strip_ws(m["near"]).alias("context"),
            score.cast("int").alias("score"),
        )

    return F.transform(matches, scored)


def ranked_numbers(scored: Column) -> Column:
    """Best occurrence per digit key, ordered by score desc then text order.

    Keys under ten digits are dropped. Result: array<struct<hit_rank,
    number, digits, score, context, match_pos>>.
    """
    keyed = F.transform(
        F.filter(scored, lambda m: F.length(m["digits"]) >= MIN_DIGITS),
        lambda m: F.struct(
            m["digits"].alias("digits"),
            (-m["score"]).alias("neg_score"),
            m["match_pos"].alias("match_pos"),
            m["number"].alias("number"),
            m["score"].alias("score"),
            m["context"].alias("context"),
        ),
    )
    firsts = first_of_each(F.array_sort(keyed), "digits")
    ordered = F.array_sort(
        F.transform(
            firsts,
            lambda m: F.struct(
                m["neg_score"].alias("neg_score"),
                m["match_pos"].alias("match_pos"),
                m["number"].alias("number"),
                m["digits"].alias("digits"),
                m["score"].alias("score"),
                m["context"].alias("context"),
            ),
        )
    )
    return _numbered(ordered)


def _numbered(arr: Column) -> Column:
    return F.transform(
        arr,
        lambda m, i: F.struct(
            (i + 1).alias("hit_rank"),
            m["number"].alias("number"),
            m["digits"].alias("digits"),
            m["score"].alias("score"),
            m["context"].alias("context"),
            m["match_pos"].alias("match_pos"),
        ),
    )


def accepted_hits(ranked: Column, mentions_fax: Column) -> Column:
    """Ranked numbers accepted as fax hits, renumbered from 1.

    A page that mentions a label accepts all its numbers, as they are ranked;
    otherwise only numbers whose score shows a label nearby.
    """
    return F.when(mentions_fax, ranked).otherwise(_numbered(F.filter(ranked, lambda m: m["score"] >= ACCEPT_SCORE)))


def first_label_context(collapsed: Column) -> Column:
    """Stripped text from 40 code points before the first label to 40 after it."""
    pat = r"(?ius)^(.*?(?:^|[^\p{L}\p{N}_]))(fax|facsimile)(?=$|[^\p{L}\p{N}_])"
    lead = F.regexp_extract(collapsed, pat, 1)
    label = F.regexp_extract(collapsed, pat, 2)
    start = F.length(lead)
    end = start + F.length(label)
    return F.when(label != "", strip_ws(_window(collapsed, start, end, NEAR_RADIUS)))
