"""Clicks and link scores against a plain search and a dense matrix."""

from __future__ import annotations

from collections import defaultdict
from urllib.parse import urljoin

import numpy as np
import pytest

from faxsift.plans import catalog, link_graph
from tests import bruteforce as plain


def linked_pages(spark, folder):
    """Page urls by fetch_id, homepages, and the set of pages that each page links to."""
    run = catalog.crawl_run(spark, folder)
    snap = plain.snapshot([r.asDict() for r in run.fetches.collect()])
    pages = {r["fetch_id"]: r["url"] for k, r in snap.items() if not plain.redirects(r) and plain.gate(snap, k)[0] == "ok"}
    bases = defaultdict(set)
    for r in run.roster_raw.collect():
        website = plain.normalize(r.website)
        if website and plain.parseable(website):
            outcome, _, _, row = plain.gate(snap, plain.lookup_key(website))
            if outcome == "ok":
                bases[row["fetch_id"]].add(website)
    homes = set(bases)
    links = {i: set() for i in pages}
    for r in catalog.page_links(spark, folder).collect():
        if r.href == "" or r.href.startswith(("mailto:", "tel:", "javascript:")) or not plain.parseable(r.href):
            continue
        for base in bases[r.fetch_id] or {pages[r.fetch_id]}:
            url = urljoin(base, r.href) if plain.parseable(base) else None
            if url and plain.parseable(url) and plain.host_key(url) == plain.host_key(base):
                outcome, _, _, row = plain.gate(snap, plain.lookup_key(url))
                if outcome == "ok":
                    links[r.fetch_id].add(row["fetch_id"])
    return pages, homes, links


def dense_scores(pages, links):
    """Long-run shares of a reader's steps, solved as linear equations."""
    at, n = {p: i for i, p in enumerate(pages)}, len(pages)
    move = np.full((n, n), 1 / n)
    for p in pages:
        out = [at[q] for q in links.get(p, ()) if q in at and q != p]
        if out:
            move[at[p]] = 0.15 / n
            move[at[p], out] += 0.85 / len(out)
    shares = np.linalg.lstsq(np.vstack([move.T - np.eye(n), np.ones(n)]), np.r_[np.zeros(n), 1], rcond=None)[0]
    return {p: shares[i] for p, i in at.items()}


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_clicks_and_scores_of_a_crawl(spark, request, tables):
    folder = request.getfixturevalue(tables)
    pages, homes, links = linked_pages(spark, folder)
    clicks, last = dict.fromkeys(homes, 0), homes
    while last:
        found = {t for s in last for t in links[s]} - clicks.keys()
        clicks |= dict.fromkeys(found, max(clicks.values()) + 1)
        last = found
    faxes = defaultdict(int)
    for r in catalog.page_faxes(spark, folder).collect():
        faxes[r.fetch_id] += 1
    visited = {r.final_fetch_id for r in catalog.site_visits(spark, folder).collect()}
    got = sorted(tuple(r) for r in catalog.homepage_clicks(spark, folder).collect())
    assert got == sorted((p, clicks.get(p), faxes[p], p in visited, faxes[p] > 0 and p not in visited) for p in pages)

    hosts = defaultdict(list)
    for p, url in pages.items():
        hosts[plain.host_key(url)].append(p)
    want = {p: (h, s) for h, members in hosts.items() for p, s in dense_scores(members, links).items()}
    rows = catalog.page_link_scores(spark, folder).collect()
    assert sorted(r.fetch_id for r in rows) == sorted(want)
    for r in rows:
        assert (r.host_key, r.fax_numbers) == (want[r.fetch_id][0], faxes[r.fetch_id])
        assert r.link_score == pytest.approx(want[r.fetch_id][1], abs=1e-8)


def test_large_hosts_score_alike(spark):
    """A chain, a ring, a page without links and one on another host; repeated links and links to itself don't count."""
    links = [(1, 2), (2, 3), (3, 1), (3, 4), (3, 4), (4, 4), (5, 1), (6, 7), (7, 6), (1, 6)]
    hosts = {1: "a", 2: "a", 3: "a", 4: "a", 5: "a", 6: "b", 7: "b", 8: "c"}
    pages = spark.createDataFrame(list(hosts.items()), "fetch_id bigint, host_key string")
    graph = spark.createDataFrame(links, "source bigint, target bigint")
    want = {}
    for host in "abc":
        want |= dense_scores([p for p, h in hosts.items() if h == host], {s: {t for f, t in links if f == s} for s in hosts})
    # With a limit of 4, host a is spread over tasks, while b and c are not.
    got = {r.fetch_id: r.link_score for r in link_graph.link_scores(pages, graph, host_size=4, precision=1e-3).collect()}
    assert got == pytest.approx(want, abs=1e-3)
    assert got[8] == 1


def test_no_pages(spark):
    pages = spark.createDataFrame([], "fetch_id bigint, host_key string")
    links = spark.createDataFrame([], "source bigint, target bigint")
    assert link_graph.link_scores(pages, links).count() == 0
    assert link_graph.clicks_from(pages, links).count() == 0
