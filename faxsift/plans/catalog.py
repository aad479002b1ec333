"""Ready-to-run queries: each takes (spark, folder) and returns a DataFrame.

The folder holds the crawl's Parquet tables (``site_roster``,
``crawl_fetches``, ``crawl_batches``, ``fax_verifications``). Queries over
the same folder in one session share one ``CrawlRun``, so pages are parsed
once and reused, as a team would keep a parsed-pages table between reports.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from faxsift.operators import archive, crawl_stats, roster as rost, verification
from faxsift.operators import fetches as fx
from faxsift.operators import change_rates, spelling, timelines, url_patterns
from faxsift.plans import emails, export, followup, history, incremental, link_graph, similar_names, templates
from faxsift.plans import outputs as out
from faxsift.session import shared_dir, stage_table
from faxsift.plans.crawl import CrawlRun
from faxsift.sources.csv_files import SEED_COLUMN, write_report_csv
from faxsift.sources.tables import read_table

_RUNS: dict[tuple, CrawlRun] = {}


def reset_runs() -> None:
    """Forget shared runs, so the next query builds its intermediate tables afresh."""
    _RUNS.clear()


def crawl_run(spark: SparkSession, folder: str) -> CrawlRun:
    """The shared report run over a folder's roster and fetch tables."""
    roster, fetches = read_table(spark, folder, "site_roster"), read_table(spark, folder, "crawl_fetches")
    # New files in the folder, or a new application, start a new run.
    key = (spark.sparkContext.applicationId, folder, *sorted(roster.inputFiles()), *sorted(fetches.inputFiles()))
    if key not in _RUNS:
        _RUNS[key] = CrawlRun(roster, fetches)
    return _RUNS[key]


def _fetches(spark, folder):
    return read_table(spark, folder, "crawl_fetches")


def _roster(spark, folder):
    return read_table(spark, folder, "site_roster")


# ---- fetch table -----------------------------------------------------------
def fetch_dedup(spark, folder):
    """Each fetch_id once, with the number of delivered copies it had."""
    return fx.fetch_dedup(_fetches(spark, folder))


def fetch_snapshot(spark, folder):
    """One stored response per lookup key: the latest fetch (then the larger fetch_id)."""
    return fx.fetch_snapshot(_fetches(spark, folder))


def redirect_resolve(spark, folder):
    """Final key, hop count and outcome of every snapshot key's redirect chain (at most 30 hops)."""
    return crawl_run(spark, folder).redirects


def response_gate(spark, folder):
    """ok, skipped or error per snapshot key, with the error class and message the report uses."""
    return crawl_run(spark, folder).gate.select("lookup_key", "outcome", "error_class", "error_message")


def url_fetch_history(spark, folder):
    """Per lookup key: fetches, crawls, first and last fetch, distinct statuses, bodies and spellings."""
    return crawl_stats.url_fetch_history(_fetches(spark, folder))


def late_fetch_audit(spark, folder):
    """Per crawl run: fetches, how many landed late, and the largest landing delay."""
    return crawl_stats.late_fetch_audit(_fetches(spark, folder), read_table(spark, folder, "crawl_batches"))


def crawl_coverage(spark, folder):
    """Per crawl run and response class (transport, redirect, 4xx, 5xx, non-HTML, empty, HTML): fetches and URLs."""
    return crawl_stats.crawl_coverage(_fetches(spark, folder))


def host_fetch_stats(spark, folder):
    """Per host: fetch volume, distinct URLs, failures and failure rate, first and last fetch."""
    return crawl_stats.host_fetch_stats(_fetches(spark, folder))


def body_size_quantiles(spark, folder):
    """Per crawl run: approximate median, 90th and 99th percentile body length, exact count and maximum."""
    return crawl_stats.body_size_quantiles(_fetches(spark, folder))


# ---- pages -----------------------------------------------------------------
def page_text(spark, folder):
    """Visible text of every usable snapshot page."""
    return out.page_text(crawl_run(spark, folder))


def page_title(spark, folder):
    """Title of every usable snapshot page: the title element, else the first h1, else ''."""
    return out.page_title(crawl_run(spark, folder))


def page_links(spark, folder):
    """Every anchor with an href on usable snapshot pages, in document order."""
    return out.page_links(crawl_run(spark, folder))


def text_collapse(spark, folder):
    """Page text with every white-space run collapsed to one space (the text all offsets refer to)."""
    return out.text_collapse(crawl_run(spark, folder))


def phone_matches(spark, folder):
    """Every North-American-shaped number in each page's collapsed text, with its offset."""
    return out.phone_matches_table(crawl_run(spark, folder))


def match_context(spark, folder):
    """The 40- and 120-character windows around every number match, and the stripped display context."""
    return out.match_context(crawl_run(spark, folder))


def label_score(spark, folder):
    """Score of every number match: 1, plus 10 for a fax label in the near window, plus 5 in the wide one."""
    return out.label_score(crawl_run(spark, folder))


def page_label_flag(spark, folder):
    """Whether each usable page mentions a fax label anywhere."""
    return out.page_label_flag(crawl_run(spark, folder))


def page_number_rank(spark, folder):
    """Each page's distinct numbers, best score first, ties in text order."""
    return out.page_number_rank(crawl_run(spark, folder))


def page_faxes(spark, folder):
    """Each page's accepted fax hits: all ranked numbers on a page that mentions fax, else near-label ones."""
    return out.page_faxes(crawl_run(spark, folder))


def label_pages_without_numbers(spark, folder):
    """Pages that mention a fax label but yield no accepted number, with the text near the label."""
    return out.label_pages_without_numbers(crawl_run(spark, folder))


def approx_numbers_per_host(spark, folder):
    """Per host: estimated distinct numbers on its stored pages, and its pages with a match."""
    return out.approx_numbers_per_host(crawl_run(spark, folder))


# ---- roster ----------------------------------------------------------------
def url_normalize(spark, folder):
    """The start URL the crawl requests for each roster row."""
    return rost.url_normalize(_roster(spark, folder))


def roster_validation(spark, folder):
    """Each roster row's start URL, whether it can name a site, and why not."""
    return rost.roster_validation(_roster(spark, folder))


def duplicate_roster_sites(spark, folder):
    """Roster rows naming the same start page as another row, up to host case, 'www.' and a final slash."""
    return rost.duplicate_roster_sites(_roster(spark, folder))


def host_key_groups(spark, folder):
    """Per host key: how many roster rows and distinct websites share it."""
    return out.host_key_groups(_roster(spark, folder))


# ---- sites -----------------------------------------------------------------
def page_lookup(spark, folder):
    """The stored final response attached to every roster homepage request."""
    return out.page_lookup(crawl_run(spark, folder))


def link_scheme_filter(spark, folder):
    """Homepage links that can lead to a page (no empty, mail, phone or script links)."""
    return out.link_scheme_filter(crawl_run(spark, folder))


def link_resolve(spark, folder):
    """Homepage links resolved against the site's start URL."""
    return out.link_resolve(crawl_run(spark, folder))


def same_site_filter(spark, folder):
    """Resolved homepage links on the site's own host."""
    return out.same_site_filter(crawl_run(spark, folder))


def keyword_link_filter(spark, folder):
    """Same-site homepage links whose href or text mentions a contact-like word."""
    return out.keyword_link_filter(crawl_run(spark, folder))


def candidate_links(spark, folder):
    """Each site's first six distinct contact-like links, in document order."""
    return out.candidate_links(crawl_run(spark, folder))


def common_path_probe(spark, folder):
    """The six well-known contact paths at the host root of every site with a usable homepage."""
    return out.common_path_probe(crawl_run(spark, folder))


def crawl_frontier(spark, folder):
    """Each site's ordered sub-pages to visit: discovered links, then probe paths, at most ten."""
    return out.crawl_frontier(crawl_run(spark, folder))


def site_visits(spark, folder):
    """Every page visit the report makes, homepage first, with its outcome."""
    return out.site_visits(crawl_run(spark, folder))


def site_faxes(spark, folder):
    """Per roster row, the distinct accepted numbers across its visits; the first visit's spelling wins."""
    return out.site_faxes(crawl_run(spark, folder))


def site_sources(spark, folder):
    """Per roster row, the visited pages that gave at least one accepted number, in visit order."""
    return out.site_sources(crawl_run(spark, folder))


def site_errors(spark, folder):
    """Per roster row, the error messages of its visits in visit order."""
    return out.site_errors(crawl_run(spark, folder))


def site_contact_numbers(spark, folder):
    """Per roster row, every distinct number seen on its visited pages, accepted or not."""
    return out.site_contact_numbers(crawl_run(spark, folder))


# ---- reports ---------------------------------------------------------------
def site_fax_report(spark, folder):
    """The flagship report: one row per roster row."""
    return crawl_run(spark, folder).report


def homepage_fax_report(spark, folder):
    """The report from homepages only, without visiting sub-pages."""
    return out.homepage_fax_report(crawl_run(spark, folder))


def run_summary(spark, folder):
    """Totals over the report: rows, rows with a number, rows without, rows with any error."""
    return out.run_summary(crawl_run(spark, folder).report)


def running_counts(spark, folder):
    """Cumulative totals at every 25th roster row and at the last."""
    return out.running_counts(crawl_run(spark, folder).report)


def list_summary(spark, folder):
    """The run summary per roster list, with its found rate."""
    return out.list_summary(crawl_run(spark, folder))


def error_breakdown(spark, folder):
    """Report error messages counted by kind and class."""
    return out.error_breakdown(crawl_run(spark, folder))


def snapshot_gaps(spark, folder):
    """URLs the report needs that have no stored response, with how many roster rows need each."""
    return out.snapshot_gaps(crawl_run(spark, folder))


def refetch_queue(spark, folder):
    """Needed pages worth fetching again: missing, transport failures and server errors."""
    return out.refetch_queue(crawl_run(spark, folder))


def probe_path_yield(spark, folder):
    """Per probe path and for discovered links: visits, successes and visits that gave numbers."""
    return out.probe_path_yield(crawl_run(spark, folder))


def homepage_outcomes_by_host(spark, folder):
    """Per host key, how roster homepages fared."""
    return out.homepage_outcomes_by_host(crawl_run(spark, folder))


def shared_number_sites(spark, folder):
    """Reported numbers that sites on other hosts report too."""
    return out.shared_number_sites(crawl_run(spark, folder))


def inherited_probe_numbers(spark, folder):
    """Numbers a sub-site got only from probe pages at its shared host root."""
    return out.inherited_probe_numbers(crawl_run(spark, folder))


def fax_number_index(spark, folder):
    """Per accepted number: how many sites, hosts and spellings list it."""
    return out.fax_number_index(crawl_run(spark, folder))


def top_shared_numbers(spark, folder):
    """The hundred accepted numbers reported by the most roster rows."""
    return out.top_shared_numbers(crawl_run(spark, folder))


def site_alias_groups(spark, folder):
    """Start pages that end, after redirects, at the same stored page."""
    return out.site_alias_groups(crawl_run(spark, folder))


# ---- hand checks -----------------------------------------------------------
def verification_eval(spark, folder):
    """Reported numbers against hand checks, per roster list: correct, wrong kind, unchecked, missed."""
    run = crawl_run(spark, folder)
    return verification.verification_eval(
        out.site_faxes(run), _roster(spark, folder), read_table(spark, folder, "fax_verifications")
    )


def verified_fax_lookup(spark, folder):
    """For each hand-checked fax number: whether, where and with what score the crawl found it."""
    run = crawl_run(spark, folder)
    return verification.verified_fax_lookup(
        out.site_contact_numbers(run), read_table(spark, folder, "fax_verifications")
    )


def voice_fax_conflicts(spark, folder):
    """Numbers reported as fax for one roster row but checked as voice for another."""
    run = crawl_run(spark, folder)
    return verification.voice_fax_conflicts(
        out.site_faxes(run), out.site_contact_numbers(run), read_table(spark, folder, "fax_verifications")
    )


def host_probe_cache(spark, folder):
    """Per host, the probe pages its roster rows share and the fetches saved by getting each once."""
    return out.host_probe_cache(crawl_run(spark, folder))


def score_precision(spark, folder):
    """For each label score: how often hand checks confirm a found number as fax."""
    run = crawl_run(spark, folder)
    return verification.score_precision(out.site_contact_numbers(run), read_table(spark, folder, "fax_verifications"))


def fax_number_classifier(spark, folder):
    """A logistic regression, trained on hand checks, scoring every found number as fax or voice."""
    run = crawl_run(spark, folder)
    return verification.fax_number_classifier(
        out.site_contact_numbers(run), read_table(spark, folder, "fax_verifications")
    )


# ---- reports over time -------------------------------------------------------
def report_by_crawl(spark, folder):
    """The report as it stood when each finished crawl run ended."""
    return history.report_by_crawl(crawl_run(spark, folder), read_table(spark, folder, "crawl_batches"))


def report_diff(spark, folder):
    """Report changes between the last two finished crawl runs."""
    batches = read_table(spark, folder, "crawl_batches")
    t1, t2 = history.default_diff_cutoffs(batches)
    return history.report_diff(crawl_run(spark, folder), t1, t2)


def page_number_changes(spark, folder):
    run = crawl_run(spark, folder)
    return history.page_number_changes(run.fetches, run.facts)


def resume_frontier(spark, folder):
    """Pages still to fetch after each stopped, not yet resumed crawl run."""
    run = crawl_run(spark, folder)
    usable = rost.roster_validation(_roster(spark, folder)).filter("usable")
    return history.resume_frontier(run, read_table(spark, folder, "crawl_batches"), usable)


def report_csv_export(spark, folder, path=None):
    """Write the report as a headed CSV (under the shared folder by default) and read it back."""
    out = path or f"{shared_dir(spark).rstrip('/')}/report_csv-{uuid.uuid4().hex}"
    return export.report_csv_export(crawl_run(spark, folder).report, out)


def report_incremental_upsert(spark, folder, root=None):
    """Keep a report table current with two runs: at the middle crawl's end, then at the last landing.

    The second run parses only fetches that landed after the first cutoff
    (late rows included) and rewrites only the report rows they affect.
    """
    roster = _roster(spark, folder)
    fetches = _fetches(spark, folder)
    table = incremental.ReportTable(spark, root or f"{shared_dir(spark).rstrip('/')}/report_table-{uuid.uuid4().hex}")
    cutoffs = [t for _, t in history.finished_cutoffs(read_table(spark, folder, "crawl_batches"))]
    last = fetches.agg(F.max("landed_at")).first()[0]
    if cutoffs:
        table.upsert_to(roster, fetches, cutoffs[len(cutoffs) // 2])
    return table.upsert_to(roster, fetches, last)


def site_fax_history(spark, folder):
    """Per roster row and reported number: the first and last finished crawl whose report listed it."""
    batches = read_table(spark, folder, "crawl_batches")
    return history.site_fax_history(history.report_by_crawl(crawl_run(spark, folder), batches), batches)


def number_format_audit(spark, folder):
    """Per number spelling shape: matches, pages, distinct ranked numbers and accepted ones."""
    return out.number_format_audit(crawl_run(spark, folder))


# ---- after the report --------------------------------------------------------
def fax_send_list(spark, folder):
    """The one line to fax for every roster row, written as a table and read back."""
    lines = followup.fax_send_list(crawl_run(spark, folder), read_table(spark, folder, "fax_verifications"))
    return stage_table(lines, "send_list")


def next_crawl_plan(spark, folder):
    """Every page the roster needs, once, in order per host; written for the fetcher and read back."""
    return stage_table(followup.next_crawl_plan(crawl_run(spark, folder)), "crawl_plan")


def site_identity_check(spark, folder):
    """How much of each organisation's name its homepage title carries."""
    return followup.site_identity_check(crawl_run(spark, folder))


def label_word_evidence(spark, folder):
    """For each word near hand-checked numbers: how often it marks a fax or a voice line."""
    return verification.label_word_evidence(
        out.site_contact_numbers(crawl_run(spark, folder)), read_table(spark, folder, "fax_verifications")
    )


def response_archive(spark, folder, root=None):
    """Archive all fetches with each distinct body kept once, and list the bodies.

    The newest crawl is added after the others, as it would be when it ends.
    Fails if log and bodies together do not give back every fetch.
    """
    fetches = _fetches(spark, folder)
    root = root or f"{shared_dir(spark).rstrip('/')}/archive-{uuid.uuid4().hex}"
    newest = F.lit(fetches.agg(F.max("crawl_id")).first()[0])
    for part in (F.col("crawl_id") < newest, F.col("crawl_id") == newest):
        archive.add_fetches(fetches.filter(part), root)
    if lost := archive.lost_fetches(fetches, root).take(5):
        raise RuntimeError(f"the archive does not give back fetches {[r.fetch_id for r in lost]}")
    return archive.archived_bodies(spark, root)


def host_outages(spark, folder):
    """When each host failed to answer: start, end, failures and pages hit."""
    return timelines.host_outages(_fetches(spark, folder))


def website_typo_hints(spark, folder):
    """For listed hosts that never answer, the answering hosts with the most similar spelling."""
    return spelling.website_typo_hints(_roster(spark, folder), _fetches(spark, folder))


def template_numbers(spark, folder):
    """Whether each accepted number stands in its host's page template or in the page's own text."""
    return templates.template_numbers(crawl_run(spark, folder))


def numbers_when_checked(spark, folder):
    """Whether an organisation's pages carried each hand-checked number when it was checked."""
    return history.numbers_when_checked(crawl_run(spark, folder), read_table(spark, folder, "fax_verifications"))


def fax_url_patterns(spark, folder):
    """Which URL patterns lead to fax numbers, over the pages of all hosts."""
    run = crawl_run(spark, folder)
    pages = run.page_facts.join(run.heads.select("fetch_id", "url"), "fetch_id")
    return url_patterns.fax_url_patterns(pages.select("url", (F.size("hits") > 0).alias("hit")))


def homepage_clicks(spark, folder):
    """Clicks from a listed homepage to each stored page, and the fax pages that the report never visits."""
    return link_graph.homepage_clicks(crawl_run(spark, folder))


def page_link_scores(spark, folder):
    """Each page's weight among the links of its host, beside its fax numbers."""
    return link_graph.page_link_scores(crawl_run(spark, folder))


def page_refetch_times(spark, folder):
    """How long after its last fetch each page's fax numbers have probably changed."""
    run = crawl_run(spark, folder)
    return change_rates.page_refetch_times(run.fetches, run.facts)


def site_emails(spark, folder):
    """E-mail addresses on each organisation's visited pages."""
    return emails.site_emails(crawl_run(spark, folder))


def mended_roster(spark, folder, path=None):
    """What to do with each roster row in the next crawl.

    Writes the new roster as CSV files under ``path``/roster, in roster order, and the rows set
    aside with their verdict under ``path``/set_aside (the shared folder by default).
    """
    path = path or f"{shared_dir(spark).rstrip('/')}/mended_roster-{uuid.uuid4().hex}"
    rows = stage_table(followup.mended_roster(crawl_run(spark, folder)), "mended_roster")
    stays = F.col("verdict").isin("kept", "moved")
    write_report_csv(rows.filter(stays).withColumnRenamed("website", SEED_COLUMN), f"{path}/roster", (SEED_COLUMN,))
    write_report_csv(rows.filter(~stays), f"{path}/set_aside", ("roster_id", "website", "verdict"))
    return rows


def verification_worklist(spark, folder):
    """Fax lines that a person should check next, written in calling order and read back."""
    run = crawl_run(spark, folder)
    lines = followup.fax_send_list(run, read_table(spark, folder, "fax_verifications"))
    return stage_table(followup.verification_worklist(run, lines).orderBy("call_pos"), "worklist")


def similar_org_names(spark, folder):
    """Organisations that are probably listed twice under different spellings of their name."""
    return similar_names.similar_org_names(_roster(spark, folder))
