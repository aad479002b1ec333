"""Per-query tables built from a ``CrawlRun``.

Each function returns one reporting table with stable column names. Page
tables are keyed by fetch_id, site tables by roster_id; site work happens
once per distinct website and is joined back to roster rows here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from faxsift.functions.patterns import (
    ACCEPT_SCORE,
    CHECKPOINT_INTERVAL,
    EMPTY_URL,
    HOMEPAGE_SKIPPED,
    NOT_FOUND,
    NOT_IN_SNAPSHOT,
    PROBE_PATHS,
    SEPARATOR,
)
from faxsift.functions.text import ranked_numbers
from faxsift.functions.urls import host_key, lookup_key, normalize_url, url_is_parseable
from faxsift.operators import links as lk
from faxsift.operators.ordering import with_position
from faxsift.operators.pages import with_matches
from faxsift.operators.joins import join_hot_aware
from faxsift.plans.crawl import CrawlRun, homepage_message

# ---------------------------------------------------------------- pages


def page_text(run: CrawlRun) -> DataFrame:
    return run.parsed_pages.select("fetch_id", "text")


def page_title(run: CrawlRun) -> DataFrame:
    return run.parsed_pages.select("fetch_id", "title")


def page_links(run: CrawlRun) -> DataFrame:
    p = run.parsed_pages.select("fetch_id", F.posexplode("links").alias("link_pos", "a"))
    return p.select(
        "fetch_id", F.col("link_pos").cast("int").alias("link_pos"),
        F.col("a.href").alias("href"), F.col("a.anchor_text").alias("anchor_text"),
    )


def _matched(run: CrawlRun) -> DataFrame:
    return with_matches(run.parsed_pages)


def text_collapse(run: CrawlRun) -> DataFrame:
    return _matched(run).select("fetch_id", "collapsed")


def page_label_flag(run: CrawlRun) -> DataFrame:
    return run.page_facts.select("fetch_id", "mentions_fax")


def _match_rows(run: CrawlRun) -> DataFrame:
    return _matched(run).select("fetch_id", F.explode("matches").alias("m"))


def phone_matches_table(run: CrawlRun) -> DataFrame:
    return _match_rows(run).select(
        "fetch_id", F.col("m.match_pos").cast("int").alias("match_pos"),
        F.col("m.start").cast("int").alias("start"), F.col("m.number").alias("number"),
        F.col("m.digits").alias("digits"),
    )


def match_context(run: CrawlRun) -> DataFrame:
    return _match_rows(run).select(
        "fetch_id", F.col("m.match_pos").cast("int").alias("match_pos"),
        F.col("m.near").alias("near"), F.col("m.wide").alias("wide"), F.col("m.context").alias("context"),
    )


def label_score(run: CrawlRun) -> DataFrame:
    return _match_rows(run).select(
        "fetch_id", F.col("m.match_pos").cast("int").alias("match_pos"), F.col("m.score").alias("score")
    )


def _ranked_rows(df: DataFrame, column: str) -> DataFrame:
    return df.select("fetch_id", F.explode(column).alias("h")).select(
        "fetch_id", F.col("h.hit_rank").cast("int").alias("hit_rank"), F.col("h.number").alias("number"),
        F.col("h.digits").alias("digits"), F.col("h.score").alias("score"), F.col("h.context").alias("context"),
    )


def page_number_rank(run: CrawlRun) -> DataFrame:
    return _ranked_rows(run.page_facts, "ranked")


def page_faxes(run: CrawlRun) -> DataFrame:
    return _ranked_rows(run.page_facts, "hits")


def label_pages_without_numbers(run: CrawlRun) -> DataFrame:
    heads = run.heads.select("fetch_id", "url")
    p = run.page_facts.filter(F.col("mentions_fax") & (F.size("hits") == 0))
    return p.join(heads, "fetch_id", "inner").select(
        "fetch_id", "url", F.col("n_matches").cast("bigint").alias("matches"),
        F.col("label_context").alias("first_label_context"),
    )


def approx_numbers_per_host(run: CrawlRun, rsd: float = 0.01) -> DataFrame:
    """Distinct numbers per host, estimated with a HyperLogLog++ sketch.

    The sketch merges map-side, so a host holding a third of all pages costs
    one small sketch per task instead of a shuffle of its numbers. Pages are
    counted before their numbers are spelled out: an exact distinct count
    beside the sketch would shuffle one sketch per page.
    """
    p = run.page_facts.join(run.heads.select("fetch_id", "url"), "fetch_id", "inner").filter(F.size("ranked") > 0)
    p = p.select(host_key(F.col("url")).alias("host_key"), "fetch_id", "ranked.digits")
    pages = p.select("host_key", "fetch_id").distinct().groupBy("host_key").agg(F.count(F.lit(1)).alias("pages"))
    numbers = p.select("host_key", F.explode("digits").alias("number")).groupBy("host_key").agg(
        F.approx_count_distinct("number", rsd).cast("double").alias("approx_numbers"))
    return numbers.join(pages, "host_key").select("host_key", "approx_numbers", "pages")


# ---------------------------------------------------------------- roster


def page_lookup(run: CrawlRun) -> DataFrame:
    s = run.sites.select(
        "website", "lookup_key", "outcome", "error_class", "error_message",
        F.when(F.col("outcome").isin("ok", "skipped"), F.col("final_fetch_id")).alias("final_fetch_id"),
    )
    return run.for_roster(s).select(
        "roster_id", "website", "lookup_key", "outcome", "error_class", "error_message", "final_fetch_id"
    )


def _anchor_rows(run: CrawlRun) -> DataFrame:
    a = run.homepages.select("website", F.explode("anchors").alias("a"))
    return run.for_roster(a).select(
        "roster_id", F.col("a.link_pos").cast("int").alias("link_pos"), F.col("a.href").alias("href"),
        F.col("a.anchor_text").alias("anchor_text"), F.col("a.url").alias("url"),
        F.col("a.scheme_ok").alias("scheme_ok"), F.col("a.url_valid").alias("url_valid"),
        F.col("a.same_site").alias("same_site"), F.col("a.keyword").alias("keyword"),
    )


def link_scheme_filter(run: CrawlRun) -> DataFrame:
    return _anchor_rows(run).filter("scheme_ok").select("roster_id", "link_pos", "href", "anchor_text")


def link_resolve(run: CrawlRun) -> DataFrame:
    return _anchor_rows(run).filter("scheme_ok AND url_valid").select(
        "roster_id", "link_pos", "href", "anchor_text", "url"
    )


def same_site_filter(run: CrawlRun) -> DataFrame:
    return _anchor_rows(run).filter("scheme_ok AND url_valid AND same_site").select(
        "roster_id", "link_pos", "href", "anchor_text", "url"
    )


def keyword_link_filter(run: CrawlRun) -> DataFrame:
    return _anchor_rows(run).filter("scheme_ok AND url_valid AND same_site AND keyword").select(
        "roster_id", "link_pos", "href", "anchor_text", "url"
    )


def candidate_links(run: CrawlRun) -> DataFrame:
    c = lk.explode_ranked(run.frontiers, "candidates", "cand_pos", "url", ["website"])
    return run.for_roster(c).select("roster_id", "cand_pos", "url")


def common_path_probe(run: CrawlRun) -> DataFrame:
    c = lk.explode_ranked(run.frontiers, "probes", "probe_pos", "url", ["website"])
    return run.for_roster(c).select("roster_id", "probe_pos", "url")


def crawl_frontier(run: CrawlRun) -> DataFrame:
    c = lk.explode_ranked(run.frontiers, "frontier", "page_rank", "url", ["website"])
    return run.for_roster(c).select("roster_id", "page_rank", "url")


def site_visits(run: CrawlRun) -> DataFrame:
    v = run.visits.select(
        "website", F.col("page_rank").cast("int").alias("page_rank"), "url", "outcome", "error_class",
        "error_message",
        F.when(F.col("outcome").isin("ok", "skipped"), F.col("final_fetch_id")).alias("final_fetch_id"),
    )
    return run.for_roster(v).select(
        "roster_id", "page_rank", "url", "outcome", "error_class", "error_message", "final_fetch_id"
    )


def site_faxes(run: CrawlRun) -> DataFrame:
    f = run.site_results.select("website", F.explode("faxes").alias("h"))
    return run.for_roster(f).select(
        "roster_id", F.col("h.fax_pos").cast("int").alias("fax_pos"), F.col("h.number").alias("number"),
        F.col("h.digits").alias("digits"), F.col("h.score").alias("score"),
        F.col("h.context").alias("context"), F.col("h.url").alias("url"),
    )


def site_sources(run: CrawlRun) -> DataFrame:
    s = run.site_results.select("website", F.posexplode("sources").alias("p", "s"))
    return run.for_roster(s).select(
        "roster_id", (F.col("p") + 1).cast("int").alias("source_pos"),
        F.col("s.page_rank").cast("int").alias("page_rank"), F.col("s.url").alias("url"),
    )


def site_errors(run: CrawlRun) -> DataFrame:
    s = run.site_results.select("website", F.posexplode("messages").alias("p", "message"))
    per_site = run.for_roster(s).select(
        "roster_id", (F.col("p") + 1).cast("int").alias("error_pos"), "message"
    )
    empty = run.roster.filter(F.col("website") == "").select(
        "roster_id", F.lit(1).alias("error_pos"), F.lit(EMPTY_URL).alias("message")
    )
    return per_site.unionByName(empty)


def site_contact_numbers(run: CrawlRun) -> DataFrame:
    """Every distinct number seen on a site's ok visits, first visit winning."""
    v = run.visit_pages.filter((F.col("outcome") == "ok") & F.col("ranked").isNotNull())
    home_ok = run.sites.filter(F.col("outcome") == "ok").select("website")
    rows = v.join(home_ok, "website", "left_semi").select(
        "website", "page_rank", "url", "mentions_fax", F.explode("ranked").alias("h"),
    )
    # The page's acceptance rule, applied per number: the same test that
    # selects a page's hits from its ranked numbers. A number counts as
    # accepted for the site when any visited page accepted it, so the
    # accepted numbers are exactly the site's fax numbers.
    accepted = F.col("mentions_fax") | (F.col("h.score") >= ACCEPT_SCORE)
    rows = rows.select(
        "website",
        F.col("h.digits").alias("digits"),
        F.struct(
            F.col("page_rank"), F.col("h.hit_rank").alias("hit_rank"), F.col("h.number").alias("number"),
            F.col("h.score").alias("score"), F.col("h.context").alias("context"), F.col("url"),
        ).alias("c"),
        accepted.alias("accepted"),
    )
    best = rows.groupBy("website", "digits").agg(F.min("c").alias("c"), F.bool_or("accepted").alias("accepted"))
    return run.for_roster(best).select(
        "roster_id", "digits", F.col("c.number").alias("number"), F.col("c.score").alias("score"),
        F.col("c.context").alias("context"), F.col("c.page_rank").cast("int").alias("page_rank"),
        F.col("c.url").alias("url"), "accepted",
    )


# ---------------------------------------------------------------- report


def site_fax_report(run: CrawlRun) -> DataFrame:
    return run.report


def homepage_fax_report(run: CrawlRun) -> DataFrame:
    """The report with an empty frontier: only homepages are visited."""
    homes = run.sites.filter("outcome = 'ok'").select(F.col("final_fetch_id").alias("fetch_id"))
    f = run.facts_of(homes).select(F.col("fetch_id").alias("_f_id"), "title", "hits")
    cond = (F.col("outcome") == "ok") & (F.col("final_fetch_id") == F.col("_f_id"))
    s = join_hot_aware(run.sites, "final_fetch_id", f, "_f_id", cond, "left")
    numbers = F.transform(F.coalesce(F.col("hits"), F.array()), lambda h: h["number"])
    site_rows = s.select(
        "website",
        F.when(F.col("outcome") == "ok", F.coalesce("title", F.lit(""))).otherwise(F.lit("")).alias("site_title"),
        F.when(F.size(numbers) > 0, F.array_join(numbers, SEPARATOR)).alias("faxes_joined"),
        homepage_message(F.col("outcome"), F.col("error_class"), F.col("error_message")).alias("err"),
    )
    r = run.roster.join(site_rows, "website", "left")
    return r.select(
        "roster_id",
        "website",
        F.coalesce("site_title", F.lit("")).alias("site_title"),
        F.coalesce("faxes_joined", F.lit(NOT_FOUND)).alias("fax_numbers"),
        F.when(F.col("faxes_joined").isNotNull(), F.col("website")).otherwise(F.lit("")).alias("found_on"),
        F.when(F.col("website") == "", F.lit(EMPTY_URL)).otherwise(F.coalesce("err", F.lit(""))).alias("errors"),
    )


def summary_counts(report: DataFrame):
    found = F.col("fax_numbers") != NOT_FOUND
    return [
        F.count(F.lit(1)).alias("total"),
        F.count_if(found).alias("found"),
        F.count_if(~found).alias("not_found"),
        F.count_if(F.col("errors") != "").alias("with_errors"),
    ]


def run_summary(report: DataFrame) -> DataFrame:
    return report.agg(*summary_counts(report))


# Checkpoint blocks are summed in groups of this many, so no running sum
# ever spans more than one group's blocks or the (few) group totals.
BLOCK_GROUP = 4096


def running_counts(report: DataFrame, interval: int = CHECKPOINT_INTERVAL, group: int = BLOCK_GROUP) -> DataFrame:
    """Cumulative counts at every ``interval``-th roster row and at the last.

    Positions come from a distributed dense ranking by roster_id. Rows are
    summed per block of ``interval`` consecutive positions (one block per
    checkpoint). Running sums over the blocks are two-level: within groups
    of ``group`` blocks, each group in its own task, plus the running
    total of the groups before it, taken from the small table of group
    totals.
    """
    found = (F.col("fax_numbers") != NOT_FOUND).cast("long")
    errs = (F.col("errors") != "").cast("long")
    flags = report.select("roster_id", found.alias("f"), errs.alias("e"))
    ranked = with_position(flags, [F.col("roster_id")], "i")
    blocks = ranked.groupBy(((F.col("i") - 1) / interval).cast("long").alias("b")).agg(
        F.max("i").alias("checkpoint"), F.count(F.lit(1)).alias("n"), F.sum("f").alias("f"), F.sum("e").alias("e")
    ).withColumn("g", F.floor(F.col("b") / group))
    inside = Window.partitionBy("g").orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = blocks.select(
        "g", "checkpoint",
        F.sum("n").over(inside).alias("n"), F.sum("f").over(inside).alias("f"), F.sum("e").over(inside).alias("e"),
    )
    groups = blocks.groupBy("g").agg(F.sum("n").alias("gn"), F.sum("f").alias("gf"), F.sum("e").alias("ge"))
    # One row per group of blocks: a running sum over them in one task is cheap.
    before = Window.orderBy("g").rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.select(
        "g", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"o{c[1]}") for c in ("gn", "gf", "ge")]
    )
    j = local.join(offsets, "g")
    total = F.col("n") + F.col("on")
    found_total = F.col("f") + F.col("of")
    return j.select(
        F.col("checkpoint").cast("long").alias("checkpoint"),
        total.cast("long").alias("total"),
        found_total.cast("long").alias("found"),
        (total - found_total).cast("long").alias("not_found"),
        (F.col("e") + F.col("oe")).cast("long").alias("with_errors"),
    )


def list_summary(run: CrawlRun) -> DataFrame:
    r = run.report.join(run.roster.select("roster_id", "list_name"), "roster_id", "inner")
    return r.groupBy("list_name").agg(*summary_counts(r)).withColumn(
        "found_rate", F.col("found") / F.col("total")
    )


def error_breakdown(run: CrawlRun) -> DataFrame:
    e = site_errors(run)
    m = F.col("message")
    kind = (
        F.when(m == EMPTY_URL, "empty_url")
        .when(m == HOMEPAGE_SKIPPED, "homepage_skipped")
        .when(m.startswith("Homepage error: "), "homepage_error")
        .otherwise("subpage_error")
    )
    cls = (
        F.when(kind == "homepage_error", F.regexp_extract(m, r"^Homepage error: ([^:]*):", 1))
        .when(kind == "subpage_error", F.regexp_extract(m, r": ([^:]*)$", 1))
        .otherwise(F.lit(""))
    )
    return e.select("roster_id", kind.alias("kind"), cls.alias("error_class")).groupBy("kind", "error_class").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("roster_id").alias("sites")
    )


# ---------------------------------------------------------------- crawl health


def _needed_keys(run: CrawlRun) -> DataFrame:
    """(lookup_key, error_class, page_rank, sites) per website and key it visits.

    ``sites`` counts the roster rows of the website, so a page that every school
    of a district needs costs one row per website, not one per school.
    """
    sites = run.roster.groupBy("website").agg(F.count_distinct("roster_id").alias("sites"))
    keys = run.visits.groupBy("website", lookup_key(F.col("url")).alias("lookup_key"), "error_class").agg(
        F.min("page_rank").alias("page_rank"))
    return keys.join(sites, "website")


def snapshot_gaps(run: CrawlRun) -> DataFrame:
    v = _needed_keys(run).filter(F.col("error_class") == NOT_IN_SNAPSHOT)
    return v.groupBy("lookup_key").agg(
        F.sum("sites").alias("needed_by"), F.min("page_rank").cast("int").alias("first_rank")
    )


def refetch_reason(error_class: Column, status: Column) -> Column:
    """Why fetching a failed page again may help: missing, server or transport; null where it won't."""
    return (
        F.when(error_class == NOT_IN_SNAPSHOT, "missing")
        .when(error_class.isin("HTTPError", "TooManyRedirects"),
              F.when((error_class == "HTTPError") & status.between(500, 599), "server"))
        .when(error_class.isNotNull(), "transport")
    )


def refetch_queue(run: CrawlRun) -> DataFrame:
    v = _needed_keys(run)
    g = run.gate.select(F.col("lookup_key").alias("lookup_key"), F.col("final_status").alias("st"))
    v = v.join(g, "lookup_key", "left")
    q = v.select("website", "lookup_key", "sites", refetch_reason(F.col("error_class"), F.col("st")).alias("reason")).filter(F.col("reason").isNotNull()).distinct()
    q = q.groupBy("lookup_key", "reason").agg(F.sum("sites").alias("needed_by"))
    h = run.heads.select("lookup_key", F.col("fetched_at").alias("last_fetched_at"))
    return q.join(h, "lookup_key", "left").select("lookup_key", "reason", "needed_by", "last_fetched_at")


def probe_path_yield(run: CrawlRun) -> DataFrame:
    v = run.visit_pages.filter(F.col("page_rank") >= 1)
    probes = run.frontiers.select("website", "probes")
    v = v.join(probes, "website", "inner")
    idx = F.array_position(F.col("probes"), F.col("url"))
    paths = F.array(*[F.lit(p) for p in PROBE_PATHS])
    source = F.when(idx > 0, F.element_at(paths, idx.cast("int"))).otherwise(F.lit("link"))
    has_hits = (F.col("outcome") == "ok") & (F.size(F.coalesce("hits", F.array())) > 0)
    per_site = v.groupBy("website", source.alias("source")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("outcome") == "ok").alias("n_ok"),
        F.count_if(F.col("outcome") == "error").alias("n_err"),
        F.count_if(has_hits).alias("n_hits"),
    )
    rows = run.for_roster(per_site)
    return rows.groupBy("source").agg(
        F.sum("n").cast("long").alias("visits"),
        F.sum("n_ok").cast("long").alias("ok"),
        F.sum("n_err").cast("long").alias("errors"),
        F.sum("n_hits").cast("long").alias("with_hits"),
    ).withColumn("hit_rate", F.col("with_hits") / F.col("visits"))


def host_probe_cache(run: CrawlRun) -> DataFrame:
    """Per host and probe page: how many roster rows visit it, and the response they share.

    Roster rows are counted per website first, so a district's page costs one
    row per website.
    """
    v = run.visits.filter(F.col("page_rank") >= 1).join(run.frontiers.select("website", "probes"), "website")
    v = v.withColumn("slot", F.array_position("probes", F.col("url")).cast("int")).filter("slot > 0")
    sites = run.roster.groupBy("website").agg(F.count_distinct("roster_id").alias("n"))
    paths = F.array(*[F.lit(p) for p in PROBE_PATHS])
    final = F.when(F.col("outcome").isin("ok", "skipped"), F.col("final_fetch_id"))
    return v.join(sites, "website").groupBy(host_key(F.col("url")).alias("host_key"), lookup_key(F.col("url")).alias("lookup_key")).agg(
        F.min(F.element_at(paths, F.col("slot"))).alias("path"),
        F.sum("n").alias("sites"),
        (F.sum("n") - 1).alias("saved_fetches"),
        F.min("outcome").alias("outcome"), F.min("error_class").alias("error_class"), F.min(final).alias("final_fetch_id"),
    )


def homepage_outcomes_by_host(run: CrawlRun) -> DataFrame:

    sites = run.sites.select(
        "website",
        F.when(F.col("outcome") == "error", F.concat(F.lit("error:"), F.col("error_class")))
        .otherwise(F.col("outcome")).alias("outcome"),
        F.when(url_is_parseable(F.col("website")), host_key(F.col("website"))).otherwise(F.lit("")).alias("host_key"),
    )
    rows = run.roster.join(sites, "website", "left").select(
        F.when(F.col("website") == "", F.lit("")).otherwise(F.col("host_key")).alias("host_key"),
        F.when(F.col("website") == "", F.lit("empty")).otherwise(F.col("outcome")).alias("outcome"),
    )
    return rows.groupBy("host_key", "outcome").agg(F.count(F.lit(1)).alias("sites"))


def _faxes_with_host(run: CrawlRun) -> DataFrame:
    f = site_faxes(run)
    r = run.roster.select("roster_id", host_key(F.col("website")).alias("host_key"))
    return f.join(r, "roster_id", "inner")


def shared_number_sites(run: CrawlRun) -> DataFrame:
    """Numbers a site reports that sites on other hosts report too.

    Counts per (digits, host) are aggregated first; each site then needs
    only the totals for its number minus itself and its host, so no
    site-to-site pairs are formed.
    """
    f = _faxes_with_host(run).select("roster_id", "digits", "host_key").distinct()
    per_host = f.groupBy("digits", "host_key").agg(F.count(F.lit(1)).alias("host_sites"))
    per_num = per_host.groupBy("digits").agg(
        F.count(F.lit(1)).alias("hosts"), F.sum("host_sites").alias("sites")
    )
    j = f.join(per_num, "digits")
    return j.filter(F.col("hosts") > 1).select(
        "roster_id", "digits",
        (F.col("hosts") - 1).cast("long").alias("other_hosts"),
        (F.col("sites") - 1).cast("long").alias("other_sites"),
    )


def inherited_probe_numbers(run: CrawlRun) -> DataFrame:

    f = site_faxes(run)
    r = run.roster.select(
        "roster_id", "website",
        F.regexp_extract("website", r"(?s)^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    probes = common_path_probe(run).groupBy("roster_id").agg(F.collect_set("url").alias("probe_urls"))
    j = f.join(r, "roster_id").join(probes, "roster_id")
    j = j.filter(F.array_contains("probe_urls", F.col("url")) & ~F.col("path").isin("", "/"))
    groups = host_key_groups(run.roster_raw).select("host_key", F.col("sites").alias("sharing_sites"))
    hk = F.when(url_is_parseable(F.col("website")), host_key(F.col("website"))).otherwise(F.lit(""))
    return j.withColumn("host_key", hk).join(groups, "host_key", "left").select(
        "roster_id", "digits", F.col("url").alias("probe_url"), "sharing_sites"
    )


def fax_number_index(run: CrawlRun) -> DataFrame:
    f = _faxes_with_host(run)
    return f.groupBy("digits").agg(
        F.count_distinct("roster_id").alias("sites"),
        F.count_distinct("host_key").alias("hosts"),
        F.count_distinct("number").alias("spellings"),
        F.min("roster_id").alias("first_roster_id"),
    )


def top_shared_numbers(run: CrawlRun, k: int = 100) -> DataFrame:
    """The ``k`` numbers listed by the most sites (a top-k report)."""
    idx = fax_number_index(run)
    top = idx.orderBy(F.desc("sites"), F.asc("digits")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("sites"), F.asc("digits"))).cast("int").alias("rank"),
        "digits", "sites", "hosts",
    )


def site_alias_groups(run: CrawlRun) -> DataFrame:
    s = run.sites.join(
        run.redirects.select("lookup_key", "final_key", F.col("outcome").alias("r_outcome")), "lookup_key", "inner"
    ).filter(F.col("r_outcome") == "final")
    rows = run.roster.join(s.select("website", "final_key"), "website", "inner")
    g = rows.groupBy("final_key").agg(
        F.count_distinct("website").alias("websites"),
        F.count(F.lit(1)).alias("sites"),
        F.min("roster_id").alias("first_roster_id"),
    )
    return g.filter(F.col("websites") >= 2)


def host_key_groups(roster: DataFrame) -> DataFrame:

    r = roster.select("roster_id", normalize_url(F.col("website")).alias("website")).filter(F.col("website") != "")
    hk = F.when(url_is_parseable(F.col("website")), host_key(F.col("website"))).otherwise(F.lit(""))
    return r.groupBy(hk.alias("host_key")).agg(
        F.count(F.lit(1)).alias("sites"),
        F.count_distinct("website").alias("distinct_websites"),
        F.min("roster_id").alias("first_roster_id"),
    )


# A number's spelling with every decimal digit replaced by 'd', e.g. "(ddd) ddd-dddd".
def number_shape(number):
    return F.regexp_replace(number, r"\p{Nd}", "d")


def number_format_audit(run: CrawlRun) -> DataFrame:
    """How often each number spelling occurs on snapshot pages, and how often it is accepted.

    One row per shape: matches (all phone_matches rows), pages (pages with
    such a match), ranked (distinct numbers kept by page_number_rank) and
    accepted (those among page_faxes). Helps decide whether the number
    pattern or the acceptance rule should change.
    """
    # The ranked numbers are found among the matches themselves, so pages are read once.
    pages = _matched(run).select(
        "fetch_id", "mentions_fax", "matches", ranked_numbers(F.col("matches"))["match_pos"].alias("kept"))
    matches = pages.select("fetch_id", "mentions_fax", "kept", F.explode("matches").alias("m")).select(
        "fetch_id", number_shape(F.col("m.number")).alias("shape"),
        F.array_contains("kept", F.col("m.match_pos")).alias("ranked"),
        (F.col("mentions_fax") | (F.col("m.score") >= ACCEPT_SCORE)).alias("accepted"),
    )
    return matches.groupBy("shape").agg(
        F.count(F.lit(1)).alias("matches"), F.count_distinct("fetch_id").alias("pages"),
        F.count_if("ranked").alias("ranked"), F.count_if(F.col("ranked") & F.col("accepted")).alias("accepted"),
    )
