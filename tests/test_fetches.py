"""Snapshot, redirect and gate rules on hand-made fetch rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from faxsift.operators import fetches as fx

# Every fetch row in these tests is made up for the test (example hosts, invented bodies).
SCHEMA = (
    "fetch_id bigint, crawl_id int, url string, status int, content_type string, location string, "
    "html string, error_class string, error_message string, fetched_at timestamp, landed_at timestamp"
)
T0 = datetime(2026, 3, 1)


def row(fid, url, status=200, ctype="text/html", location=None, html="<p>x</p>", err=None, msg=None, t=0, landed=0):
    return (fid, 1, url, status, ctype, location, html, err, msg, T0 + timedelta(hours=t), T0 + timedelta(hours=landed or t))


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_snapshot_latest_wins_copies_count_once_and_cutoff(spark):
    rows = [
        row(1, "http://A.example", t=1),
        row(2, "http://a.example/#top", t=2),
        row(2, "http://a.example/#top", t=2),
        row(3, "http://a.example/", t=2),
        row(4, "http://a.example", t=0, landed=50),
    ]
    snap = fx.fetch_snapshot(frame(spark, rows)).collect()
    assert [(r.lookup_key, r.fetch_id) for r in snap] == [("http://a.example/", 3)]
    early = fx.fetch_snapshot(frame(spark, rows), as_of=T0 + timedelta(hours=1)).collect()
    assert [r.fetch_id for r in early] == [1]


def _gate(spark, rows):
    heads = fx.snapshot_heads(frame(spark, rows))
    redirects = {r.lookup_key: r for r in fx.redirect_resolve(heads).collect()}
    gate = {r.lookup_key: r for r in fx.response_gate(heads, fx.redirect_resolve(heads)).collect()}
    return redirects, gate


def test_redirect_chains_cycles_and_missing_targets(spark):
    rows = [
        row(1, "http://a.example/", status=301, location="/one", html=None),
        row(2, "http://a.example/one", status=302, location="two", html=None),
        row(3, "http://a.example/two"),
        row(4, "http://b.example/", status=307, location="http://b.example/x", html=None),
        row(5, "http://b.example/x", status=308, location="/", html=None),
        row(6, "http://c.example/", status=303, location="http://nowhere.example/", html=None),
        row(7, "http://d.example/", status=301, location=None, html="moved"),
    ]
    red, gate = _gate(spark, rows)
    a = red["http://a.example/"]
    assert (a.final_key, a.hops, a.outcome, a.final_fetch_id) == ("http://a.example/two", 2, "final", 3)
    b = red["http://b.example/"]
    assert (b.hops, b.outcome, b.final_fetch_id) == (30, "too_many", None)
    c = red["http://c.example/"]
    assert (c.final_key, c.hops, c.outcome) == ("http://nowhere.example/", 1, "missing")
    d = red["http://d.example/"]
    assert (d.hops, d.outcome, d.final_fetch_id) == (0, "final", 7)
    assert (gate["http://a.example/"].outcome, gate["http://a.example/"].final_fetch_id) == ("ok", 3)
    assert (gate["http://b.example/"].error_class, gate["http://b.example/"].error_message) == (
        "TooManyRedirects", "Exceeded 30 redirects.")
    assert (gate["http://c.example/"].error_class, gate["http://c.example/"].error_message) == (
        "NotInSnapshot", "no stored response")


def test_gate_classes(spark):
    rows = [
        row(1, "http://e.example/404pdf", status=404, ctype="application/pdf"),
        row(2, "http://e.example/pdf", status=200, ctype="application/pdf"),
        row(3, "http://e.example/notype", status=200, ctype=None),
        row(4, "http://e.example/blank", status=200, html="   "),
        row(5, "http://e.example/empty", status=200, html=""),
        row(6, "http://e.example/timeout", status=None, html=None, err="ReadTimeout", msg="timed out"),
        row(7, "http://e.example/503", status=503, msg=None),
        row(8, "http://e.example/xhtml", status=200, ctype="Application/XHTML+XML; charset=utf-8"),
    ]
    _, gate = _gate(spark, rows)
    got = {k.rsplit("/", 1)[1]: (g.outcome, g.error_class, g.error_message) for k, g in gate.items()}
    assert got == {
        "404pdf": ("error", "HTTPError", "404"),
        "pdf": ("skipped", None, None),
        "notype": ("ok", None, None),
        "blank": ("ok", None, None),
        "empty": ("skipped", None, None),
        "timeout": ("error", "ReadTimeout", "timed out"),
        "503": ("error", "HTTPError", "503"),
        "xhtml": ("ok", None, None),
    }


def test_fetch_dedup_counts_copies(spark):
    rows = [row(1, "http://a/"), row(1, "http://a/"), row(2, "http://b/", html=None)]
    got = {r.fetch_id: r.copies for r in fx.fetch_dedup(frame(spark, rows)).collect()}
    assert got == {1: 2, 2: 1}
    assert sum(got.values()) == len(rows)
    assert fx.fetch_dedup(frame(spark, rows)).filter(F.col("html").isNull()).count() == 1


def test_an_empty_redirect_target_is_the_rows_own_url(spark):
    rows = [row(1, "http://a.example/x", status=302, location=""), row(2, "http://a.example/y", status=302, location="/x")]
    got = {r.lookup_key: (r.final_key, r.hops, r.outcome) for r in fx.redirect_resolve(fx.fetch_snapshot(frame(spark, rows))).collect()}
    assert got == {"http://a.example/" + p: ("http://a.example/x", 30, "too_many") for p in "xy"}
