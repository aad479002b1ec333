"""Number finding, context windows, label scores and ranking on hand-made text."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from faxsift.functions.text import (
    accepted_hits,
    collapse_ws,
    has_label,
    phone_matches,
    ranked_numbers,
    scored_matches,
)


# All text and phone numbers here are made up for the test (555 numbers).

# 44 characters, so a number right after it has its near window start at
# the "fax" inside "Fairfax".
CUT_FAIRFAX = "Fairfax " + "y" * 35 + " "


def _one(spark, text, expr):
    df = spark.createDataFrame([(text,)], "c string")
    return df.select(expr(F.col("c")).alias("r")).first().r


def _matches(spark, text):
    return [(m.match_pos, m.start, m.number, m.digits) for m in _one(spark, text, phone_matches)]


def _scored(spark, text):
    return _one(spark, text, lambda c: scored_matches(phone_matches(c)))


def test_zip_code_lends_its_last_digit(spark):
    assert _matches(spark, "WA 98501 360-555-0100") == [(0, 7, "1 360-555-0100", "13605550100")]


def test_no_digit_boundaries_and_rejected_forms(spark):
    assert [m[3] for m in _matches(spark, "id 2345678901234567 x")] == ["2345678901"]
    assert _matches(spark, "call 555-0100 or 360/555/0100 or 360–555–0100") == []
    assert [m[2] for m in _matches(spark, "360-555-0100 ext. 12")] == ["360-555-0100"]


def test_offsets_point_at_each_match_even_when_repeated(spark):
    text = "a 360-555-0100 b 360-555-0100 (360) 555-0199 ٣٦٠-555-0100"
    got = _matches(spark, text)
    assert len(got) == 4
    for _, start, number, _ in got:
        assert text[start:start + len(number)] == number
    assert got[3][3] == "٣٦٠5550100"


def test_collapse_is_idempotent_and_never_longer(spark):
    text = "a 　 b\t\n\x1cc  "
    once = _one(spark, text, collapse_ws)
    assert once == "a b c "
    assert _one(spark, once, collapse_ws) == once


def test_label_rules(spark):
    yes = ["Fax: 1", "FAX", "(Fax)", "Fax-line", "facsimile", "x_ fax"]
    no = ["Fairfax", "Faxes", "F: 360", "Fx: 360", "fax_line", "fax1"]
    for t in yes:
        assert _one(spark, t, has_label), t
    for t in no:
        assert not _one(spark, t, has_label), t


def test_scores(spark):
    assert [m.score for m in _scored(spark, "Fax: 360-555-0100")] == [16]
    assert [m.score for m in _scored(spark, "F: 360-555-0100")] == [1]
    assert [m.score for m in _scored(spark, "Fax " + "x" * 36 + " 360-555-0100")] == [6]
    # The 40-character cut turns "Fairfax" into "fax": a label made by slicing.
    text = CUT_FAIRFAX + "360-555-0100" + " " + "z" * 100
    s = _scored(spark, text)[0]
    assert s.near.startswith("fax") and s.score == 11
    assert s.context == s.near.strip()


def test_windows_are_clamped(spark):
    text = "360-555-0100"
    m = _scored(spark, text)[0]
    assert m.near == text and m.wide == text


def _hits(spark, text):
    df = spark.createDataFrame([(text,)], "c string")
    ranked = ranked_numbers(scored_matches(phone_matches(F.col("c"))))
    r = df.select(ranked.alias("ranked"), has_label(F.col("c")).alias("flag")).select(
        "ranked", accepted_hits(F.col("ranked"), F.col("flag")).alias("hits")
    ).first()
    return [(h.hit_rank, h.number, h.score) for h in r.ranked], [(h.hit_rank, h.number, h.score) for h in r.hits]


def test_page_accepts_every_number_once_it_mentions_fax(spark):
    text = "360-555-0101 " + "q" * 200 + " Fax 360-555-0100"
    ranked, hits = _hits(spark, text)
    assert hits == [(1, "360-555-0100", 16), (2, "360-555-0101", 1)]
    assert ranked == hits


def test_ranking_keeps_best_occurrence_and_text_order_on_ties(spark):
    text = "360-555-0100 and 360.555.0100 then +1 360-555-0100 " + "w" * 150 + " Fax: (360) 555-0100"
    ranked, _ = _hits(spark, text)
    assert ranked[0] == (1, "(360) 555-0100", 16)
    assert [r[1] for r in ranked[1:]] == ["+1 360-555-0100"]


def test_page_without_label_keeps_only_near_label_scores(spark):
    ranked, hits = _hits(spark, CUT_FAIRFAX + "360-555-0100 " + "z" * 200 + " 360-555-0177")
    assert [h[2] for h in hits] == [11]
    assert len(ranked) == 2


def test_empty_text_gives_nothing(spark):
    assert _hits(spark, "") == ([], [])


def test_pages_with_many_numbers_take_linear_time(spark):
    text = "Call (360) 555-0142 or fax 360.555.0143 now. " * 20_000
    start = time.time()
    got = _one(spark, text, lambda c: F.size(scored_matches(phone_matches(c))))
    assert got == 40_000
    assert time.time() - start < 20
