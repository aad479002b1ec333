"""Catalog queries over a crawl of three sites, small enough to work out by hand.

Hosts, pages and numbers are made up for the test. Roster rows 1 and 2 list the same
district site, row 3 a school on its own host, row 4 is empty, and row 5 is a school
below the district's host whose own page has no number. The
district's homepage and contact page show the fax 360-555-0100, which the school's
homepage shows too. The school's /contact failed with status 503; all other
probe pages were never fetched.
"""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from faxsift.plans import catalog, outputs
from faxsift.plans.crawl import CrawlRun

T = datetime(2026, 5, 1, 12)
DISTRICT = "<title>District</title><p>Fax: 360-555-0100</p><a href='/contact'>Contact <b>us</b></a><a href='mailto:x@y'>mail</a>"
CONTACT = "<h1>Contact</h1><p>Phone 360-555-0199 of the main desk.</p><p>Fax 360-555-0100</p>"
SCHOOL = "<title>School</title><p>Fax (360) 555-0100</p>"
ABOUT = "<p>We have a fax but no number</p>"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("crawl"))
    roster = [(1, "list", 1, "http://district.example", "District Office, district", "School District", T),
              (2, "list", 2, "http://district.example/", "E\u0301cole", "Elementary", T),
              (3, "list", 3, "http://school.example", "School", "Elementary", T), (4, "list", 4, None, "N", "Elementary", T),
              (5, "list", 5, "http://district.example/lincoln", "L", "Elementary", T)]
    page = lambda i, url, html, status=200: (i, 1, url, status, "text/html", None, html, None, None, T, T)
    fetches = [page(10, "http://district.example/", DISTRICT), page(11, "http://district.example/contact", CONTACT),
               page(12, "http://school.example/", SCHOOL), page(13, "http://school.example/contact", "busy", 503),
               page(14, "http://school.example/about", ABOUT),
               page(15, "http://district.example/lincoln", "<p>Lincoln</p>")]
    checks = [(1, 1, "360.555.0100", "fax", "call", T, None), (2, 3, "360-555-0177", "fax", None, T, None),
              (3, 3, "360-555-0100", "voice", None, T, None)]
    for name, rows, schema in (
        ("site_roster", roster, "roster_id bigint, list_name string, line_no int, website string, org_name string, org_kind string, added_at timestamp"),
        ("crawl_fetches", fetches, "fetch_id bigint, crawl_id int, url string, status int, content_type string, location string, html string, "
                                   "error_class string, error_message string, fetched_at timestamp, landed_at timestamp"),
        ("fax_verifications", checks, "verification_id bigint, roster_id bigint, number string, kind string, method string, verified_at timestamp, note string"),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


D, S = "http://district.example", "http://school.example"
PROBES = ("/contact", "/contact-us", "/contactus", "/directory", "/staff", "/about")
FAX = "3605550100"


def test_page_tables(spark, folder):
    contact = "Contact Phone 360-555-0199 of the main desk. Fax 360-555-0100"
    assert rows(catalog.page_text(spark, folder), "fetch_id", "text") == [
        (10, "District Fax: 360-555-0100 Contact us mail"), (11, contact), (12, "School Fax (360) 555-0100"),
        (14, "We have a fax but no number"), (15, "Lincoln")]
    assert rows(catalog.page_links(spark, folder)) == [(10, 0, "/contact", "Contact us"), (10, 1, "mailto:x@y", "mail")]
    # The second number begins at offset 49, so the near context begins at 9.
    assert rows(catalog.match_context(spark, folder).filter("fetch_id = 11")) == [
        (11, 0, contact, contact, contact), (11, 1, contact[9:], contact, contact[9:])]
    assert rows(catalog.label_pages_without_numbers(spark, folder)) == [(14, S + "/about", 0, "We have a fax but no number")]
    assert rows(catalog.approx_numbers_per_host(spark, folder)) == [("district.example", 2.0, 2), ("school.example", 1.0, 1)]


def test_probes_and_their_yield(spark, folder):
    hosts = {1: D, 2: D, 3: S, 5: D}
    assert rows(catalog.common_path_probe(spark, folder)) == [
        (i, k, host + path) for i, host in hosts.items() for k, path in enumerate(PROBES, 1)]
    expected = {p: (4, 0, 4, 0, 0.0) for p in PROBES} | {"/contact": (4, 3, 1, 3, 0.75), "/about": (4, 1, 3, 0, 0.0)}
    assert rows(catalog.probe_path_yield(spark, folder)) == sorted((p, *v) for p, v in expected.items())


def test_missing_and_failed_pages(spark, folder):
    """The district's five missing pages are needed by three roster rows, the school's four by one."""
    missing = [(D + p, 3) for p in PROBES[1:]] + [(S + p, 1) for p in PROBES[1:5]]
    assert rows(catalog.snapshot_gaps(spark, folder), "lookup_key", "needed_by") == sorted(missing)
    assert {r.first_rank for r in catalog.snapshot_gaps(spark, folder).filter(f"lookup_key = '{S}/staff'").collect()} == {5}
    queue = rows(catalog.refetch_queue(spark, folder))
    assert [r[:3] for r in queue] == sorted([(k, "missing", n) for k, n in missing] + [(S + "/contact", "server", 1)])
    assert [r[0] for r in queue if r[3] is not None] == [S + "/contact"]


def test_site_summaries(spark, folder):
    assert rows(catalog.list_summary(spark, folder)) == [("list", 5, 4, 1, 5, 0.8)]
    assert rows(catalog.error_breakdown(spark, folder)) == [
        ("empty_url", "", 1, 1), ("subpage_error", "HTTPError", 1, 1), ("subpage_error", "NotInSnapshot", 19, 4)]
    assert rows(catalog.homepage_outcomes_by_host(spark, folder)) == [
        ("", "empty", 1), ("district.example", "ok", 3), ("school.example", "ok", 1)]
    assert rows(catalog.site_alias_groups(spark, folder)) == [(D + "/", 2, 2, 1)]


def test_shared_and_inherited_numbers(spark, folder):
    """Four rows report the fax; for the district's three, one other host does, and for the school too."""
    assert rows(catalog.shared_number_sites(spark, folder)) == [(i, FAX, 1, 3) for i in (1, 2, 3, 5)]
    assert rows(catalog.inherited_probe_numbers(spark, folder)) == [
        (5, FAX, D + "/contact", 3), (5, "3605550199", D + "/contact", 3)]


def test_hand_checked_numbers(spark, folder):
    assert rows(catalog.verified_fax_lookup(spark, folder)) == [
        (1, 1, FAX, True, True, 0, D, 16), (2, 3, "3605550177", False, False, None, None, None)]
    assert rows(catalog.score_precision(spark, folder)) == [(16, True, 2, 1, 1, 0, 0.5)]


def test_conflicts_leave_out_a_site_that_only_contradicts_itself(spark, folder):
    """Row 3 reports the fax too, but the only voice check of it is its own."""
    assert rows(catalog.voice_fax_conflicts(spark, folder)) == [
        (FAX, "fax", 1, D), (FAX, "fax", 2, D + "/"), (FAX, "fax", 5, D + "/contact"), (FAX, "voice", 3, S)]


def test_probe_pages_shared_by_a_host(spark, folder):
    got = {r.lookup_key: tuple(r)[2:] for r in catalog.host_probe_cache(spark, folder).collect()}
    assert got[D + "/contact"] == ("/contact", 3, 2, "ok", None, 11)
    assert got[D + "/staff"] == ("/staff", 3, 2, "error", "NotInSnapshot", None)
    assert got[S + "/contact"] == ("/contact", 1, 0, "error", "HTTPError", None)
    assert len(got) == 12 and sum(r[1] for r in got.values()) == 24


def test_each_row_gets_one_line_and_each_line_one_fax(spark, folder):
    """The shared fax was last checked as voice, so the district falls back to its other number."""
    assert [tuple(r)[0:1] + tuple(r)[2:] for r in catalog.fax_send_list(spark, folder).orderBy("roster_id").collect()] == [
        (1, "3605550199", None, 16, True), (2, "3605550199", None, 16, False), (3, "3605550177", "fax", 0, True),
        (4, None, None, None, False), (5, "3605550199", None, 16, False)]


def test_crawl_plan_fetches_each_page_once(spark, folder):
    district = [(D + "/", D, 2), (D + "/lincoln", D + "/lincoln", 1)] + [(D + p, D + p, 3) for p in PROBES]
    school = [(S + "/", S, 1)] + [(S + p, S + p, 1) for p in PROBES]
    assert rows(catalog.next_crawl_plan(spark, folder)) == sorted(
        (key, url, host, n, i + 1, 500 * i) for host, pages in (("district.example", district), ("school.example", school))
        for i, (key, url, n) in enumerate(pages))


def test_titles_that_carry_the_name(spark, folder):
    assert rows(catalog.site_identity_check(spark, folder), "roster_id", "site_title", "name_share", "missing_words") == [
        (1, "District", 0.5, "office"), (2, "District", 0.0, "\u00e9cole"), (3, "School", 1.0, ""), (5, "", 0.0, "l")]


def test_words_near_checked_numbers(spark, folder):
    assert rows(catalog.label_word_evidence(spark, folder)) == [
        ("contact", 1, 0, 1.0), ("district", 1, 0, 1.0), ("fax", 1, 1, 0.5), ("mail", 1, 0, 1.0), ("school", 0, 1, 0.0),
        ("us", 1, 0, 1.0)]


def test_archive_lists_each_body(spark, folder):
    sizes = {10: DISTRICT, 11: CONTACT, 12: SCHOOL, 13: "busy", 14: ABOUT, 15: "<p>Lincoln</p>"}
    assert rows(catalog.response_archive(spark, folder)) == [(i, 1, 1, len(body)) for i, body in sizes.items()]


def test_number_format_audit_reads_pages_once(spark, folder):
    run = CrawlRun(*(spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("site_roster", "crawl_fetches")))
    assert rows(outputs.number_format_audit(run)) == [("(ddd) ddd-dddd", 1, 1, 1, 1), ("ddd-ddd-dddd", 3, 2, 3, 3)]
    assert run._facts is None  # those would take another pass over all pages


def test_pages_are_read_when_needed_and_only_once(spark, folder):
    run = CrawlRun(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("site_roster", "crawl_fetches")))
    read = lambda: sorted(r.fetch_id for table in run._read for r in table.select("fetch_id").collect())
    run.visits.collect()
    assert read() == [10, 12, 15]  # links come from homepages
    run.report.collect()
    assert read() == [10, 11, 12, 14, 15]
    assert sorted(r.fetch_id for r in run.facts.collect()) == sorted(r.fetch_id for r in run.page_facts.collect()) == read()
