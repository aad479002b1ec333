"""URL rules: start URLs, lookup keys, host keys and relative-reference resolution."""

from __future__ import annotations

from urllib.parse import urljoin

from pyspark.sql import functions as F

from faxsift.functions.urls import (
    apply_to_frame,
    host_key,
    lookup_key,
    normalize_url,
    resolve_stages,
    site_root,
    url_is_parseable,
)


# URLs here are made up for the test (example hosts).


def _map(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r.r for r in df.select(expr(F.col("v")).alias("r")).collect()]


def test_normalize(spark):
    got = _map(spark, ["  a.example ", None, "", " \t　", "HTTP://a.org", "https://b/x?y#z", "nan", " http://c/"], normalize_url)
    assert got == ["http://a.example", "", "", "", "http://HTTP://a.org", "https://b/x?y#z", "http://nan", "http://c/"]
    assert _map(spark, got, normalize_url) == got


def test_lookup_key(spark):
    got = _map(spark, ["HTTP://WWW.A.Example", "http://a.example/Path?Q=1#frag", "http://A.example?x", "no-scheme#f"], lookup_key)
    assert got == ["http://www.a.example/", "http://a.example/Path?Q=1", "http://a.example?x", "no-scheme"]


def test_host_key(spark):
    got = _map(spark, ["http://WWW.A.example", "https://a.example/x", "http://a.example:80", "http://hs.a.example", "http://awww.b.example", "http://ab.example"], host_key)
    assert got[0] == got[1]
    assert got[2] != got[1] and got[3] != got[1]
    assert got[4] == got[5]


def test_site_root_and_parseable(spark):
    assert _map(spark, ["http://a.example/hs/x?q#f", "https://U@h:81"], site_root) == ["http://a.example", "https://U@h:81"]
    assert _map(spark, ["http://[bad", "http://a.example/", "http://[::1]/x"], url_is_parseable) == [False, True, True]


def test_resolution_matches_the_standard_library(spark):
    base = "http://a.example/hs/page"
    hrefs = [
        "staff", "#contact", "/a/../b", "?q=1", "../up", "./x/./y/", "//other.example/p", "https://b.example/Q?x#y",
        "mailto:x@y", "a/b/../../c", "/", "..", ".", "x?y#z", "/p//q", "HTTP://c.example/", "g;x", "",
    ]
    df = spark.createDataFrame([(base, h) for h in hrefs], "base string, href string")
    got = apply_to_frame(df, resolve_stages("base", "href", "url")).select("href", "url").collect()
    for row in got:
        if row.href == "":
            assert row.url is None
        else:
            assert row.url == urljoin(base, row.href), row.href
    other = spark.createDataFrame([("http://a.example", "staff")], "base string, href string")
    assert apply_to_frame(other, resolve_stages("base", "href", "url")).first().url == "http://a.example/staff"
