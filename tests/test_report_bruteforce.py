"""The Spark report against a plain-Python re-computation, on the stored tables."""

from __future__ import annotations

import os

import pytest

from faxsift.plans import catalog

from tests import bruteforce


def _rows(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()]


@pytest.fixture(scope="module", params=["tiny", "odd", "small"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    expected, visits = bruteforce.report(_rows(spark, folder, "site_roster"), _rows(spark, folder, "crawl_fetches"))
    return folder, expected, visits


def test_site_fax_report(spark, case):
    folder, expected, _ = case
    got = {r.roster_id: tuple(r)[1:] for r in catalog.site_fax_report(spark, folder).collect()}
    assert set(got) == set(expected)
    bad = [(k, got[k], expected[k]) for k in expected if got[k] != expected[k]]
    assert not bad, bad[:3]
    # Guard against an empty pass: the stored tables must exercise the rules.
    assert any(v[2] != "Not found" for v in expected.values())
    assert any(v[4].startswith("Homepage error") for v in expected.values())


def test_site_visits(spark, case):
    folder, _, visits = case
    got = {}
    for r in catalog.site_visits(spark, folder).collect():
        got.setdefault(r.roster_id, []).append((r.page_rank, r.url, r.outcome, r.error_class, r.error_message))
    want = {k: sorted(v) for k, v in visits.items()}
    assert {k: sorted(v) for k, v in got.items()} == want


def test_homepage_numbers_appear_in_full_report(spark, tiny):
    home = {r.roster_id: r.fax_numbers for r in catalog.homepage_fax_report(spark, tiny).collect()}
    full = {r.roster_id: r.fax_numbers for r in catalog.site_fax_report(spark, tiny).collect()}
    for k, v in home.items():
        if v != "Not found":
            assert set(v.split("; ")) <= set(full[k].split("; "))


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_homepage_fax_report(spark, request, which):
    folder = request.getfixturevalue(which)
    want = bruteforce.homepage_report(_rows(spark, folder, "site_roster"), _rows(spark, folder, "crawl_fetches"))
    got = {r.roster_id: tuple(r)[1:] for r in catalog.homepage_fax_report(spark, folder).collect()}
    assert got == want


def _snapshot_pages(spark, folder):
    """fetch_id -> body of every snapshot row that is ok for its own key and does not redirect."""
    snap = bruteforce.snapshot(_rows(spark, folder, "crawl_fetches"))
    pages = {}
    for key, row in snap.items():
        outcome, _, _, final = bruteforce.gate(snap, key)
        if outcome == "ok" and final["fetch_id"] == row["fetch_id"]:
            pages[row["fetch_id"]] = row
    return pages


@pytest.mark.parametrize("which", ["odd", "small"])
def test_page_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    pages = _snapshot_pages(spark, folder)
    facts = {fid: bruteforce.page(row["html"]) for fid, row in pages.items()}
    titles = {r.fetch_id: r.title for r in catalog.page_title(spark, folder).collect()}
    assert titles == {fid: f[0] for fid, f in facts.items()}
    ranked = {}
    for r in catalog.page_number_rank(spark, folder).collect():
        ranked.setdefault(r.fetch_id, []).append((r.hit_rank, r.number, r.digits, r.score, r.context))
    want = {fid: [(i, h["number"], h["digits"], h["score"], h["context"]) for i, h in enumerate(f[2], 1)]
            for fid, f in facts.items() if f[2]}
    assert {k: sorted(v) for k, v in ranked.items()} == want
    hits = {}
    for r in catalog.page_faxes(spark, folder).collect():
        hits.setdefault(r.fetch_id, []).append((r.hit_rank, r.number, r.score))
    want = {fid: [(i, h["number"], h["score"]) for i, h in enumerate(f[3], 1)] for fid, f in facts.items() if f[3]}
    assert {k: sorted(v) for k, v in hits.items()} == want
    flags = {r.fetch_id: r.mentions_fax for r in catalog.page_label_flag(spark, folder).collect()}
    assert flags == {fid: bool(bruteforce.LABEL.search(bruteforce.WS.sub(" ", bruteforce.parse_html(p["html"])[0])))
                     for fid, p in pages.items()}
    assert any(flags.values()) and not all(flags.values())


@pytest.mark.parametrize("which", ["odd", "small"])
def test_site_faxes_and_contact_numbers(spark, request, which):
    folder = request.getfixturevalue(which)
    want = bruteforce.site_numbers(_rows(spark, folder, "site_roster"), _rows(spark, folder, "crawl_fetches"))
    faxes = {}
    for r in catalog.site_faxes(spark, folder).collect():
        faxes.setdefault(r.roster_id, []).append((r.fax_pos, (r.number, r.digits, r.score, r.context, r.url)))
    got = {k: [f for _, f in sorted(v)] for k, v in faxes.items()}
    assert got == {k: v[0] for k, v in want.items() if v[0]}
    contacts = {}
    for r in catalog.site_contact_numbers(spark, folder).collect():
        contacts.setdefault(r.roster_id, {})[r.digits] = (r.number, r.score, r.context, r.page_rank, r.url, r.accepted)
    assert contacts == {k: v[1] for k, v in want.items() if v[1]}


@pytest.mark.parametrize("which", ["odd", "small"])
def test_link_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    roster = _rows(spark, folder, "site_roster")
    snap = bruteforce.snapshot(_rows(spark, folder, "crawl_fetches"))
    scheme, resolved, same, keyword, cands = set(), set(), set(), set(), set()
    for r in roster:
        website = bruteforce.normalize(r["website"])
        if not website or not bruteforce.parseable(website):
            continue
        outcome, _, _, row = bruteforce.gate(snap, bruteforce.lookup_key(website))
        if outcome != "ok":
            continue
        links = bruteforce.page(row["html"])[1]
        picked = []
        for pos, link in enumerate(links):
            href, text = link["href"], link["anchor_text"]
            if href == "" or href.startswith(("mailto:", "tel:", "javascript:")):
                continue
            scheme.add((r["roster_id"], pos, href, text))
            if not bruteforce.parseable(href):
                continue
            url = bruteforce.urljoin(website, href)
            if not bruteforce.parseable(url):
                continue
            resolved.add((r["roster_id"], pos, href, text, url))
            if bruteforce.host_key(url) != bruteforce.host_key(website):
                continue
            same.add((r["roster_id"], pos, href, text, url))
            if bruteforce.KEYWORD.search(href) or bruteforce.KEYWORD.search(text):
                keyword.add((r["roster_id"], pos, href, text, url))
                if url not in picked:
                    picked.append(url)
        cands |= {(r["roster_id"], i, u) for i, u in enumerate(picked[:6], 1)}
    assert {tuple(x) for x in catalog.link_scheme_filter(spark, folder).collect()} == scheme
    assert {tuple(x) for x in catalog.link_resolve(spark, folder).collect()} == resolved
    assert {tuple(x) for x in catalog.same_site_filter(spark, folder).collect()} == same
    assert {tuple(x) for x in catalog.keyword_link_filter(spark, folder).collect()} == keyword
    assert {tuple(x) for x in catalog.candidate_links(spark, folder).collect()} == cands
    assert scheme and resolved and same and keyword and cands


@pytest.mark.parametrize("which", ["odd", "small"])
def test_redirects_and_gate(spark, request, which):
    folder = request.getfixturevalue(which)
    snap = bruteforce.snapshot(_rows(spark, folder, "crawl_fetches"))
    want_r, want_g = {}, {}
    for key in snap:
        final_key, hops, outcome, row = bruteforce.resolve(snap, key)
        want_r[key] = (final_key, hops, outcome, row["fetch_id"] if outcome == "final" else None)
        o, c, m, _ = bruteforce.gate(snap, key)
        want_g[key] = (o, c, m)
    got_r = {r.lookup_key: tuple(r)[1:] for r in catalog.redirect_resolve(spark, folder).collect()}
    got_g = {r.lookup_key: tuple(r)[1:] for r in catalog.response_gate(spark, folder).collect()}
    assert got_r == want_r
    assert got_g == want_g
    assert {v[2] for v in want_r.values()} >= {"final", "missing", "too_many"}
