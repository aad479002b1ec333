"""Reports over time against the plain-Python re-computation."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from faxsift.plans import catalog

from tests import bruteforce


def _rows(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()]


@pytest.fixture(scope="module")
def tables(spark, tiny):
    return (_rows(spark, tiny, "site_roster"), _rows(spark, tiny, "crawl_fetches"), _rows(spark, tiny, "crawl_batches"))


def test_report_by_crawl(spark, tiny, tables):
    roster, fetches, batches = tables
    got = defaultdict(dict)
    for r in catalog.report_by_crawl(spark, tiny).collect():
        got[r.crawl_id][r.roster_id] = tuple(r)[2:]
    finished = {b["crawl_id"]: b["finished_at"] for b in batches if b["finished_at"] is not None}
    assert set(got) == set(finished)
    for crawl_id, cutoff in finished.items():
        want, _ = bruteforce.report(roster, [f for f in fetches if f["landed_at"] <= cutoff])
        assert got[crawl_id] == want, crawl_id


def _digit_set(s):
    if s == "Not found":
        return set()
    return {"".join(ch for ch in p if ch.isdecimal()) for p in s.split("; ")}


def test_report_diff(spark, tiny, tables):
    roster, fetches, batches = tables
    times = sorted({b["finished_at"] for b in batches if b["finished_at"] is not None})
    r1, _ = bruteforce.report(roster, [f for f in fetches if f["landed_at"] <= times[-2]])
    r2, _ = bruteforce.report(roster, [f for f in fetches if f["landed_at"] <= times[-1]])
    want = {}
    for k in r1:
        a, b = r1[k], r2[k]
        if a[2] != b[2] or a[1] != b[1] or a[4] != b[4]:
            want[k] = (a[2], b[2], ";".join(sorted(_digit_set(b[2]) - _digit_set(a[2]))),
                       ";".join(sorted(_digit_set(a[2]) - _digit_set(b[2]))), a[1] != b[1], a[4] != b[4])
    got = {r.roster_id: tuple(r)[1:] for r in catalog.report_diff(spark, tiny).collect()}
    assert got == want
    assert want


def test_page_number_changes(spark, small):
    fetches = {f["fetch_id"]: f for f in _rows(spark, small, "crawl_fetches")}
    by_key = defaultdict(list)
    for f in fetches.values():
        usable = (
            f["error_class"] is None
            and not (f["status"] is not None and 400 <= f["status"] <= 599)
            and not (f["status"] in bruteforce.REDIRECTS and f["location"] is not None)
            and bruteforce.is_html(f["content_type"]) and f["html"]
        )
        if usable:
            nums = sorted({h["digits"] for h in bruteforce.page(f["html"])[3]})
            by_key[bruteforce.lookup_key(f["url"])].append((f["fetched_at"], f["fetch_id"], nums))
    want = {}
    for key, seq in by_key.items():
        seq.sort()
        for (_, pid, pn), (_, fid, n) in zip(seq, seq[1:]):
            if pn != n:
                want[(key, fid)] = (pid, ";".join(sorted(set(n) - set(pn))), ";".join(sorted(set(pn) - set(n))))
    got = {(r.lookup_key, r.fetch_id): (r.prev_fetch_id, r.added, r.removed)
           for r in catalog.page_number_changes(spark, small).collect()}
    assert got == want
    assert want


def test_site_fax_history(spark, tiny, tables):
    _, _, batches = tables
    order = {b["crawl_id"]: (b["finished_at"], b["crawl_id"]) for b in batches if b["finished_at"] is not None}
    last = max(order, key=order.get)
    seen = defaultdict(list)
    for r in catalog.report_by_crawl(spark, tiny).collect():
        for d in _digit_set(r.fax_numbers):
            seen[(r.roster_id, d)].append(r.crawl_id)
    want = {}
    for k, crawls in seen.items():
        crawls = sorted(set(crawls), key=order.get)
        want[k] = (crawls[0], crawls[-1], len(crawls), crawls[-1] == last)
    got = {(r.roster_id, r.digits): tuple(r)[2:] for r in catalog.site_fax_history(spark, tiny).collect()}
    assert got == want
