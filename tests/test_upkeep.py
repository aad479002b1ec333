"""E-mail addresses, times to fetch pages again, the mended roster and the checking list, against direct computation."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from faxsift.operators import change_rates
from faxsift.plans import catalog, emails
from faxsift.sources.csv_files import load_roster_csv
from tests import bruteforce as plain

ADDRESS = re.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def test_addresses_in_odd_texts(spark):
    """The texts are made up for the test. Searching the long ones from every letter would take minutes."""
    texts = ["", "a@b.c", "Mail: ._x.Y+z@Ex-1.example.org.", "a@b.c_x@d.e", "a@b.c..x@y.z a@b a@.b @b.c", "ä@b.c é.j@b.c", "a@b@c.d", "a%40b@c.d,A@B.C"]
    want = [list(dict.fromkeys(m.lower() for m in ADDRESS.findall(t))) for t in texts]
    domain = "a@" + "b." * 100_000 + "c"
    texts += ["x" * 300_000, "a." * 100_000 + "@b", domain, None]
    want += [[], [], [domain], None]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    assert dict(df.select("i", emails.addresses(F.col("t"))).collect()) == dict(enumerate(want))


def test_mail_links(spark):
    links = ["mailto:a@b.c?subject=x@y.z", "MAILTO:%61+b@c.d", "mailto:100%@b.c", "mailto:%c3%a9,a%20b@c.d", "/mailto:a@b.c", "mailto:"]
    df = spark.createDataFrame([(t,) for t in links], "t string")
    assert [r[0] for r in df.select(emails.mail_target(F.col("t"))).collect()] == ["a@b.c", "a+b@c.d", "100%@b.c", "é,a b@c.d", "", ""]


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_site_emails(spark, request, tables):
    folder = request.getfixturevalue(tables)
    shown, linked = defaultdict(set), defaultdict(set)
    for r in catalog.page_text(spark, folder).collect():
        shown[r.fetch_id] |= {m.lower() for m in ADDRESS.findall(r.text)}
    for r in catalog.page_links(spark, folder).collect():
        if r.href.lower().startswith("mailto:"):
            linked[r.fetch_id] |= {m.lower() for m in ADDRESS.findall(unquote(r.href[7:].split("?")[0]))}
    first, by_link, sites = {}, set(), defaultdict(set)
    for v in sorted(catalog.site_visits(spark, folder).filter("outcome = 'ok'").collect(), key=lambda v: v.page_rank):
        for email in shown[v.final_fetch_id] | linked[v.final_fetch_id]:
            first.setdefault((v.roster_id, email), (v.page_rank, v.url))
            sites[email].add(v.roster_id)
        by_link |= {(v.roster_id, email) for email in linked[v.final_fetch_id]}
    want = [(*k, *v, k in by_link, len(sites[k[1]])) for k, v in first.items()]
    got = [tuple(r) for r in catalog.site_emails(spark, folder).collect()]
    assert got and sorted(got) == sorted(want)


def likeliest_wait(changed, quiet):
    """Halve the range of rates until the likeliest one is known; both lists get the usual 30 days."""
    changed, quiet, low, high = [*changed, 30.0], sum(quiet) + 30.0, 1e-9, 1e9
    for _ in range(200):
        rate = math.sqrt(low * high)
        slope = sum(t / math.expm1(rate * t) for t in changed if rate * t < 700) - quiet
        low, high = (rate, high) if slope > 0 else (low, rate)
    return math.log(2) / low


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_page_refetch_times(spark, request, tables):
    folder = request.getfixturevalue(tables)
    run = catalog.crawl_run(spark, folder)
    numbers = {r.fetch_id: set(r.digits) for r in run.facts.select("fetch_id", "hits.digits").collect()}
    history = defaultdict(set)
    for r in run.fetches.select("fetch_id", "url", "fetched_at").collect():
        if r.fetch_id in numbers:
            history[plain.lookup_key(r.url)].add((r.fetched_at, r.fetch_id))
    got = {r.lookup_key: tuple(r)[1:] for r in catalog.page_refetch_times(spark, folder).collect()}
    assert got.keys() == history.keys()
    for key, fetches in history.items():
        fetches, spans = sorted(fetches), {True: [], False: []}
        for (t1, a), (t2, b) in zip(fetches, fetches[1:]):
            if t1 != t2:
                spans[numbers[a] != numbers[b]].append((t2 - t1).total_seconds() / 86_400)
        changes = len(spans[True])
        assert got[key] == (changes + len(spans[False]), changes, pytest.approx(likeliest_wait(spans[True], spans[False]), rel=1e-6), fetches[-1][0])


def test_rates_of_very_short_and_very_long_intervals(spark):
    changed = {"a": [30.0, 1e-6], "b": [30.0, 5_000.0, 5_000.0], "c": [30.0] + [0.5] * 40}
    quiet = {"a": 30.0, "b": 30.0, "c": 4_000.0}
    rows = spark.createDataFrame([(k, d, 1) for k, days in changed.items() for d in days], "key string, days double, n bigint")
    rates = change_rates.likeliest_rates(spark.createDataFrame(list(quiet.items()), "key string, days double"), rows)
    waits = {r.key: math.log(2) / r.rate for r in rates.collect()}
    assert waits == pytest.approx({k: likeliest_wait(days[1:], [quiet[k] - 30]) for k, days in changed.items()}, rel=1e-6)


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_mended_roster(spark, request, tables, tmp_path):
    folder = request.getfixturevalue(tables)
    run = catalog.crawl_run(spark, folder)
    snap = plain.snapshot([r.asDict() for r in run.fetches.collect()])
    lookups = {r.roster_id: r for r in catalog.page_lookup(spark, folder).collect()}
    again = {r.lookup_key for r in catalog.refetch_queue(spark, folder).collect()}
    usable = {r.roster_id for r in catalog.roster_validation(spark, folder).filter("usable").collect()}
    want, taken = [], set()
    for r in run.roster_raw.orderBy("roster_id").collect():
        website, found, verdict = plain.normalize(r.website), lookups.get(r.roster_id), "kept"
        if found and found.outcome != "error":
            key = found.lookup_key
            while plain.redirects(snap[key]) and snap[key]["status"] in (301, 308):
                key = plain.lookup_key(plain.urljoin(snap[key]["url"], snap[key]["location"]))
                website, verdict = key, "moved"
        scheme, _, rest = website.partition("://")
        host = re.match("[^/?#]*", rest)[0]
        match = (scheme.lower().replace("https", "http"), (host.lower().replace("www.", "") + rest[len(host):]).removesuffix("/"))
        if r.roster_id not in usable:
            verdict = "unusable"
        elif found.outcome == "error" and found.lookup_key not in again:
            verdict = "dead"
        elif match in taken:
            verdict = "repeat"
        else:
            taken.add(match)
        want.append((r.roster_id, website, verdict))
    path = str(tmp_path / "roster")
    got = sorted(tuple(r) for r in catalog.mended_roster(spark, folder, path).collect())
    assert got == want
    written = load_roster_csv(spark, f"{path}/roster").orderBy("row_no").collect()
    assert [r.website for r in written] == [w for _, w, v in want if v in ("kept", "moved")]
    assert {v for *_, v in want} >= {"kept", "unusable"}


def test_moved_and_dead_sites(spark, tmp_path):
    """Hosts are made up. A temporary redirect ends the way to a site's new address."""
    roster = [(1, "http://old.example"), (2, "http://new.example/"), (3, "http://gone.example"), (4, "http://busy.example"), (5, "http://soon.example"),
              (6, "https://WWW.new.example")]
    fetches = [("http://old.example/", 301, "http://new.example/a", None), ("http://new.example/a", 302, "/b", None), ("http://new.example/b", 200, None, "x"),
               ("http://new.example/", 200, None, "x"), ("http://gone.example/", 404, None, "x"), ("http://busy.example/", 503, None, "x"),
               ("http://soon.example/", 307, "http://new.example/", None)]
    rows = [(i, 1, url, status, "text/html", location, html, None, None) for i, (url, status, location, html) in enumerate(fetches)]
    now = F.lit("2026-05-01").cast("timestamp")
    spark.createDataFrame(roster, "roster_id bigint, website string").write.parquet(os.path.join(tmp_path, "site_roster.parquet"))
    spark.createDataFrame(rows, "fetch_id bigint, crawl_id int, url string, status int, content_type string, location string, html string, "
                                "error_class string, error_message string").select("*", now.alias("fetched_at"), now.alias("landed_at")).write.parquet(
        os.path.join(tmp_path, "crawl_fetches.parquet"))
    got = sorted(tuple(r) for r in catalog.mended_roster(spark, str(tmp_path)).collect())
    assert got == [(1, "http://new.example/a", "moved"), (2, "http://new.example/", "kept"), (3, "http://gone.example", "dead"),
                   (4, "http://busy.example", "kept"), (5, "http://soon.example", "kept"), (6, "https://WWW.new.example", "repeat")]


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_verification_worklist(spark, request, tables):
    folder = request.getfixturevalue(tables)
    line = lambda d: d[1:] if len(d) == 11 and d[0] == "1" else d
    places = defaultdict(list)
    for r in catalog.site_faxes(spark, folder).collect():
        places[r.roster_id, line(r.digits)].append((r.fax_pos, r.number, r.context, r.url))
    groups = defaultdict(list)
    for r in catalog.fax_send_list(spark, folder).filter("line IS NOT NULL AND status IS NULL").collect():
        groups[r.line].append((r.roster_id, r.score))
    order = sorted(groups, key=lambda g: (-len(groups[g]), g))
    want = [(g, i, len(groups[g]), max(s for _, s in groups[g]), *min(places[min(groups[g])[0], g])[1:]) for i, g in enumerate(order, 1)]
    got = [tuple(r) for r in catalog.verification_worklist(spark, folder).orderBy("call_pos").collect()]
    assert got and got == want
