"""Laws that tie the site-level tables to the report and to each other."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from faxsift.plans import catalog


@pytest.fixture(scope="module")
def report(spark, small):
    return {r.roster_id: r for r in catalog.site_fax_report(spark, small).collect()}


def test_run_summary_and_running_counts(spark, small, report):
    s = catalog.run_summary(spark, small).first()
    assert s.found + s.not_found == s.total == len(report)
    rows = [report[k] for k in sorted(report)]
    want, found, errs = [], 0, 0
    for i, r in enumerate(rows, 1):
        found += r.fax_numbers != "Not found"
        errs += r.errors != ""
        if i % 25 == 0 or i == len(rows):
            want.append((i, i, found, i - found, errs))
    got = sorted(tuple(r) for r in catalog.running_counts(spark, small).collect())
    assert got == want


def test_sources_errors_and_faxes_rebuild_the_report(spark, small, report):
    by = defaultdict(list)
    for r in catalog.site_sources(spark, small).collect():
        by[r.roster_id].append((r.source_pos, r.url))
    errs = defaultdict(list)
    for r in catalog.site_errors(spark, small).collect():
        errs[r.roster_id].append((r.error_pos, r.message))
    faxes = defaultdict(list)
    for r in catalog.site_faxes(spark, small).collect():
        faxes[r.roster_id].append((r.fax_pos, r.number))
    for k, r in report.items():
        assert "; ".join(u for _, u in sorted(by[k])) == r.found_on
        assert "; ".join(m for _, m in sorted(errs[k])) == r.errors
        assert ("; ".join(n for _, n in sorted(faxes[k])) or "Not found") == r.fax_numbers
        assert [p for p, _ in sorted(faxes[k])] == list(range(1, len(faxes[k]) + 1))


def test_contact_numbers_accepted_are_the_site_faxes(spark, small):
    acc = defaultdict(set)
    for r in catalog.site_contact_numbers(spark, small).collect():
        if r.accepted:
            acc[r.roster_id].add(r.digits)
    fx = defaultdict(set)
    for r in catalog.site_faxes(spark, small).collect():
        fx[r.roster_id].add(r.digits)
    assert acc == fx


def test_frontier_sizes(spark, small):
    ok = {r.roster_id for r in catalog.page_lookup(spark, small).collect() if r.outcome == "ok"}
    sizes = defaultdict(int)
    for r in catalog.crawl_frontier(spark, small).collect():
        sizes[r.roster_id] += 1
    assert set(sizes) == ok
    assert all(6 <= n <= 10 for n in sizes.values())


def test_match_offsets_and_scores(spark, small):
    text = {r.fetch_id: r.collapsed for r in catalog.text_collapse(spark, small).collect()}
    matches = catalog.phone_matches(spark, small).collect()
    assert matches
    for m in matches:
        assert text[m.fetch_id][m.start:m.start + len(m.number)] == m.number
    assert {r.score for r in catalog.label_score(spark, small).collect()} <= {1, 6, 11, 16}


def test_top_shared_numbers_follow_the_index(spark, small):
    idx = sorted(((-r.sites, r.digits, r.sites, r.hosts) for r in catalog.fax_number_index(spark, small).collect()))
    top = sorted(tuple(r) for r in catalog.top_shared_numbers(spark, small).collect())
    assert top == [(i + 1, d, s, h) for i, (_, d, s, h) in enumerate(idx[:100])]


def test_verification_eval_by_hand(spark, small):
    roster = {r.roster_id: r.list_name for r in catalog._roster(spark, small).collect()}
    reported = {(r.roster_id, r.digits) for r in catalog.site_faxes(spark, small).collect()}
    latest = {}
    for v in spark.read.parquet(os.path.join(small, "fax_verifications.parquet")).collect():
        key = (v.roster_id, "".join(ch for ch in v.number if ch.isdecimal()))
        cand = (v.verified_at, v.verification_id, v.kind.strip().lower())
        if key not in latest or cand[:2] > latest[key][:2]:
            latest[key] = cand
    want = defaultdict(lambda: [0, 0, 0, 0])
    for k in reported | set(latest):
        lst = roster.get(k[0])
        if lst is None:
            continue
        kind = latest[k][2] if k in latest else None
        if k in reported:
            want[lst][0 if kind == "fax" else 1 if kind is not None else 2] += 1
        elif kind == "fax":
            want[lst][3] += 1
    got = {r.list_name: [r.true_fax, r.wrong_kind, r.unchecked, r.missed] for r in catalog.verification_eval(spark, small).collect()}
    assert {k: v for k, v in got.items() if any(v)} == dict(want)


def test_number_format_audit_adds_up(spark, small):
    rows = catalog.number_format_audit(spark, small).collect()
    assert sum(r.matches for r in rows) == catalog.phone_matches(spark, small).count()
    assert sum(r.ranked for r in rows) == catalog.page_number_rank(spark, small).count()
    assert sum(r.accepted for r in rows) == catalog.page_faxes(spark, small).count()
    for r in rows:
        assert set(r.shape) <= set("d()+-. ") and r.accepted <= r.ranked <= r.matches


def test_classifier_beats_the_majority_class_on_held_out_checks(spark, small):
    rows = catalog.fax_number_classifier(spark, small).filter("held_out").collect()
    assert rows
    truth = [r.kind == "fax" for r in rows]
    acc = sum(r.predicted_fax == t for r, t in zip(rows, truth)) / len(rows)
    majority = max(sum(truth), len(truth) - sum(truth)) / len(truth)
    assert acc > majority
    assert all(0.0 <= r.fax_probability <= 1.0 for r in rows)


def test_approximate_counts_stay_within_five_percent(spark, small):
    from collections import defaultdict

    from faxsift.functions.urls import host_key
    from pyspark.sql import functions as F

    run = catalog.crawl_run(spark, small)
    pages = run.page_facts.join(run.heads.select("fetch_id", "url"), "fetch_id")
    exact = defaultdict(set)
    for r in pages.select(host_key(F.col("url")).alias("h"), F.explode("ranked.digits").alias("d")).collect():
        exact[r.h].add(r.d)
    got = {r.host_key: r.approx_numbers for r in catalog.approx_numbers_per_host(spark, small).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[h] - len(exact[h])) <= 0.05 * len(exact[h]) for h in exact)
    sizes = {r.crawl_id: r for r in catalog.body_size_quantiles(spark, small).collect()}
    lengths = defaultdict(list)
    for r in catalog.fetch_dedup(spark, small).filter("html IS NOT NULL").select("crawl_id", F.length("html").alias("n")).collect():
        lengths[r.crawl_id].append(r.n)
    for c, ns in lengths.items():
        ns.sort()
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            want = next(v for i, v in enumerate(ns, 1) if i >= q * len(ns))
            assert abs(getattr(sizes[c], col) - want) <= 0.05 * want
        assert sizes[c].max_len == ns[-1] and sizes[c].bodies == len(ns)


def test_running_counts_across_block_groups(spark):
    from faxsift.plans.outputs import running_counts

    # Made-up report rows for the test: roster ids with gaps, every third found, every fifth with errors.
    rows = [(i * 3 + 7, "Not found" if i % 3 else "1", "" if i % 5 else "x") for i in range(1003)]
    report = spark.createDataFrame(rows, "roster_id long, fax_numbers string, errors string").repartition(5)
    got = sorted(tuple(r) for r in running_counts(report, interval=10, group=3).collect())
    want, found, errs = [], 0, 0
    for i, (_, fax, err) in enumerate(sorted(rows), 1):
        found += fax != "Not found"
        errs += err != ""
        if i % 10 == 0 or i == len(rows):
            want.append((i, i, found, i - found, errs))
    assert got == want
