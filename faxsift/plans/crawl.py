"""The two-stage crawl over stored responses, as one lazily built Spark plan.

``CrawlRun`` holds every intermediate table of a report run over a roster
and a fetch table (optionally cut off at a landing time). Work is done once
per distinct start URL ("site"), not per roster row, so shared and repeated
websites cost nothing extra; roster rows join back at the end.

Data flow::

    fetches -> snapshot heads (narrow) -> redirects -> gate (per lookup key)
    fetches -> pages that a step needs (dealt out evenly) -> read -> page facts (per fetch_id)
    roster -> normalise -> sites -> JOIN gate -> homepage visit (rank 0)
    ok homepages JOIN facts -> anchors -> candidates + probes -> frontier
    frontier -> JOIN gate -> sub-page visits (ranks 1..10)
    visits JOIN facts -> one row per site: numbers, sources, errors
    roster LEFT JOIN site rows -> report

The only Python step is reading pages. Each page is read when a step first
needs it: homepages for their links, then visited pages for their numbers.
Joins are on lookup_key, fetch_id and website; adaptive execution broadcasts
whichever side turns out small. The joins that meet a district host's shared
probe pages, or a website listed by many roster rows, send those few hot keys
through a bounded broadcast (``operators.joins``). Tables read by several later
steps are written once under the session's checkpoint folder
(``session.stage_table``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faxsift.functions.patterns import (
    EMPTY_URL,
    HOMEPAGE_SKIPPED,
    NOT_FOUND,
    NOT_IN_SNAPSHOT,
    NOT_IN_SNAPSHOT_MESSAGE,
    SEPARATOR,
)
from faxsift.functions.text import first_of_each
from faxsift.functions.urls import lookup_key, normalize_url, url_is_parseable
from faxsift.operators import fetches as fx
from faxsift.operators import links as lk
from faxsift.operators.joins import join_hot_aware
from faxsift.operators.pages import page_facts, parse_usable
from faxsift.session import stage_table

REPORT_COLUMNS = ("roster_id", "website", "site_title", "fax_numbers", "found_on", "errors")


def _gate_join(visits: DataFrame, gate: DataFrame, key: str = "lookup_key", hot_aware: bool = False) -> DataFrame:
    """Attach the gate to visits; keys with no snapshot row become errors.

    With ``hot_aware``, keys visited by many sites (a district host's root
    pages) are joined by a bounded broadcast instead of one shuffle task.
    """
    g = gate.select(
        F.col("lookup_key").alias("_g_key"),
        F.col("outcome").alias("_g_outcome"),
        F.col("error_class").alias("_g_class"),
        F.col("error_message").alias("_g_message"),
        F.col("final_fetch_id").alias("_g_fetch"),
        F.col("final_status").alias("_g_status"),
    )
    cond = F.col(key) == F.col("_g_key")
    j = join_hot_aware(visits, key, g, "_g_key", cond, "left") if hot_aware else visits.join(g, cond, "left")
    missing = F.col("_g_key").isNull() | ~F.col("_parseable")
    return j.select(
        *[c for c in visits.columns if c != "_parseable"],
        F.when(missing, F.lit("error")).otherwise(F.col("_g_outcome")).alias("outcome"),
        F.when(missing, F.lit(NOT_IN_SNAPSHOT)).otherwise(F.col("_g_class")).alias("error_class"),
        F.when(missing, F.lit(NOT_IN_SNAPSHOT_MESSAGE)).otherwise(F.col("_g_message")).alias("error_message"),
        F.when(missing, F.lit(None).cast("bigint")).otherwise(F.col("_g_fetch")).alias("final_fetch_id"),
        F.when(missing, F.lit(None).cast("int")).otherwise(F.col("_g_status")).alias("final_status"),
    )


def _joined(parts: Column) -> Column:
    return F.array_join(parts, SEPARATOR)


class CrawlRun:
    """All tables of one report run; every attribute is a lazy DataFrame."""

    def __init__(self, roster: DataFrame, fetches: DataFrame, as_of=None, facts: DataFrame | None = None,
                 fetch_heads: DataFrame | None = None):
        self.roster_raw = roster
        self.fetches = fetches
        self.as_of = as_of
        self._facts = facts
        self._fetch_heads = fetch_heads
        self._read: list[DataFrame] = []  # facts of the pages read so far, each page in one table
        self._cache: dict[str, DataFrame] = {}

    def with_roster(self, roster: DataFrame) -> "CrawlRun":
        """The same run over other roster rows, sharing snapshot, gate and parsed pages."""
        facts = self._memo("snapshot_facts", lambda: self.facts_of(self.snapshot_pages))
        other = CrawlRun(roster, self.fetches, as_of=self.as_of, facts=facts, fetch_heads=self._fetch_heads)
        for name in ("heads", "redirects", "gate"):
            other._cache[name] = getattr(self, name)
        return other

    def with_tables(self, heads: DataFrame, gate: DataFrame) -> "CrawlRun":
        """Use already computed snapshot heads and gate (for example read back from storage)."""
        self._cache["heads"] = heads
        self._cache["gate"] = gate
        return self

    def _memo(self, name: str, build, stage: bool = False) -> DataFrame:
        if name not in self._cache:
            df = build()
            if stage:
                df = stage_table(df, name)
            self._cache[name] = df
        return self._cache[name]

    # ---- responses -------------------------------------------------------
    @property
    def heads(self) -> DataFrame:
        return self._memo(
            "heads", lambda: fx.snapshot_heads(self.fetches, self.as_of, heads=self._fetch_heads), stage=True
        )

    @property
    def fetch_heads(self) -> DataFrame:
        """Every fetch row without its body, written once; shared by runs at other cutoffs."""
        if self._fetch_heads is None:
            self._fetch_heads = stage_table(fx.fetch_heads(self.fetches), "fetch_heads")
        return self._fetch_heads

    @property
    def redirects(self) -> DataFrame:
        return self._memo("redirects", lambda: fx.redirect_resolve(self.heads))

    @property
    def gate(self) -> DataFrame:
        return self._memo("gate", lambda: fx.response_gate(self.heads, self.redirects), stage=True)

    def facts_of(self, pages: DataFrame) -> DataFrame:
        """Facts of the pages with a fetch_id in ``pages``, and perhaps of others.

        Reads only pages that no earlier step has read.
        """
        if self._facts is not None:
            return self._facts
        unread = pages.select("fetch_id").filter("fetch_id IS NOT NULL").distinct()
        for read in self._read:
            unread = unread.join(read.select("fetch_id"), "fetch_id", "left_anti")
        unread = stage_table(unread, "unread_pages")
        if not self._read or not unread.isEmpty():
            self._read.append(stage_table(page_facts(self.fetches, unread), "page_facts"))
        return reduce(DataFrame.unionByName, self._read)

    @property
    def facts(self) -> DataFrame:
        """Facts of every usable fetch; runs at other cutoffs can share them."""
        if self._facts is None:
            if self._read:
                self._facts = self.facts_of(self.fetches.filter(fx.own_usable(self.fetches)))
            else:
                self._facts = stage_table(page_facts(self.fetches), "page_facts")
        return self._facts

    @property
    def snapshot_pages(self) -> DataFrame:
        """fetch_id of snapshot rows that are ok for their own key, no redirect."""
        return self._memo(
            "snapshot_pages",
            lambda: self.gate.filter((F.col("outcome") == "ok") & (F.col("hops") == 0)).select(
                F.col("final_fetch_id").alias("fetch_id"), "lookup_key"
            ),
        )

    @property
    def parsed_pages(self) -> DataFrame:
        """Parsed text, title and anchors of the snapshot's own usable pages."""
        return self._memo(
            "parsed_pages",
            lambda: parse_usable(self.fetches, self.snapshot_pages.select("fetch_id")),
            stage=True,
        )

    @property
    def page_facts(self) -> DataFrame:
        """Facts of the snapshot's own pages (one per snapshot lookup key)."""
        return self._memo("page_facts", lambda: self.facts_of(self.snapshot_pages).join(self.snapshot_pages, "fetch_id"))

    # ---- roster and sites --------------------------------------------------
    @property
    def roster(self) -> DataFrame:
        return self._memo(
            "roster",
            lambda: self.roster_raw.select(
                "roster_id",
                F.col("list_name") if "list_name" in self.roster_raw.columns else F.lit("").alias("list_name"),
                normalize_url(F.col("website")).alias("website"),
            ),
        )

    @property
    def sites(self) -> DataFrame:
        """Distinct non-empty start URLs with their homepage visit."""

        def build() -> DataFrame:
            s = (
                self.roster.filter(F.col("website") != "")
                .select("website")
                .distinct()
                .withColumn("lookup_key", lookup_key(F.col("website")))
                .withColumn("_parseable", url_is_parseable(F.col("website")))
            )
            return _gate_join(s, self.gate)

        return self._memo("sites", build, stage=True)

    @property
    def homepage_facts(self) -> DataFrame:
        """Ok homepages with title and anchors."""

        def build() -> DataFrame:
            ok = self.sites.filter(F.col("outcome") == "ok").select("website", "final_fetch_id")
            f = self.facts_of(ok.select(F.col("final_fetch_id").alias("fetch_id"))).select(
                F.col("fetch_id").alias("_f_id"), "title", "links")
            # Many start URLs can redirect to one district homepage.
            cond = F.col("final_fetch_id") == F.col("_f_id")
            j = join_hot_aware(ok, "final_fetch_id", f, "_f_id", cond, "inner")
            return j.select("website", "final_fetch_id", "title", "links")

        return self._memo("homepage_facts", build, stage=True)

    @property
    def homepages(self) -> DataFrame:
        """Ok homepages with title and annotated anchors."""

        def build() -> DataFrame:
            anchors = lk.annotate_links(F.col("links"), F.col("website"))
            return self.homepage_facts.select("website", "final_fetch_id", "title", anchors.alias("anchors"))

        return self._memo("homepages", build, stage=True)

    @property
    def titles(self) -> DataFrame:
        """Title of every ok homepage."""
        return self._memo("titles", lambda: self.homepage_facts.select("website", "title"))

    @property
    def frontiers(self) -> DataFrame:
        """Per ok homepage: candidate URLs, probe URLs and the frontier."""

        def build() -> DataFrame:
            # Resolving a link costs far more than the tests of its own text, so few are resolved.
            anchors = lk.annotate_links(F.filter("links", lk.worth_resolving), F.col("website"))
            h = self.homepage_facts.select(
                "website",
                lk.candidate_urls(anchors).alias("candidates"),
                lk.probe_urls(F.col("website")).alias("probes"),
            )
            return h.withColumn("frontier", lk.frontier_urls(F.col("candidates"), F.col("probes")))

        return self._memo("frontiers", build, stage=True)

    @property
    def visits(self) -> DataFrame:
        """Per site: rank 0 homepage and ranks 1..10 frontier visits."""

        def build() -> DataFrame:
            home = self.sites.select(
                "website", F.lit(0).alias("page_rank"), F.col("website").alias("url"),
                "outcome", "error_class", "error_message", "final_fetch_id", "final_status",
            )
            sub = lk.explode_ranked(self.frontiers, "frontier", "page_rank", "url", ["website"])
            sub = sub.withColumn("lookup_key", lookup_key(F.col("url"))).withColumn(
                "_parseable", url_is_parseable(F.col("url"))
            )
            sub = _gate_join(sub, self.gate, hot_aware=True).drop("lookup_key")
            return home.unionByName(sub)

        return self._memo("visits", build, stage=True)

    @property
    def visited_pages(self) -> DataFrame:
        """fetch_id of the page behind each ok visit."""
        return self.visits.filter("outcome = 'ok'").select(F.col("final_fetch_id").alias("fetch_id"))

    @property
    def visit_pages(self) -> DataFrame:
        """Visits with the ranked numbers and hits of their page (ok visits)."""

        def build() -> DataFrame:
            v = self.visits
            f = self.facts_of(self.visited_pages).select(F.col("fetch_id").alias("_f_id"), "mentions_fax", "ranked", "hits")
            cond = (F.col("outcome") == "ok") & (F.col("final_fetch_id") == F.col("_f_id"))
            j = join_hot_aware(v, "final_fetch_id", f, "_f_id", cond, "left")
            return j.drop("_f_id")

        return self._memo("visit_pages", build)

    @property
    def site_results(self) -> DataFrame:
        """One row per site: ordered visits and the site-level results."""

        def build() -> DataFrame:
            v = self.visit_pages.select(
                "website",
                F.struct(
                    "page_rank", "url", "outcome", "error_class", "error_message",
                    F.coalesce("hits", F.array()).alias("hits"),
                ).alias("v"),
            )
            g = v.groupBy("website").agg(F.array_sort(F.collect_list("v")).alias("visits"))
            return with_site_columns(g)

        return self._memo("site_results", build, stage=True)

    # ---- report ------------------------------------------------------------
    @property
    def report(self) -> DataFrame:
        def build() -> DataFrame:
            titles = self.titles
            s = self.site_results.select("website", "faxes_joined", "found_on", "errors").join(
                titles, "website", "left"
            ).withColumnRenamed("website", "_s_website")
            # One row per website on the site side; a website listed by many
            # roster rows is joined by a bounded broadcast.
            r = join_hot_aware(
                self.roster, "website", s, "_s_website", F.col("website") == F.col("_s_website"), "left"
            )
            return r.select(
                "roster_id",
                "website",
                F.coalesce("title", F.lit("")).alias("site_title"),
                F.coalesce("faxes_joined", F.lit(NOT_FOUND)).alias("fax_numbers"),
                F.coalesce("found_on", F.lit("")).alias("found_on"),
                F.when(F.col("website") == "", F.lit(EMPTY_URL))
                .otherwise(F.coalesce("errors", F.lit("")))
                .alias("errors"),
            )

        return self._memo("report", build)

    def for_roster(self, site_table: DataFrame, roster_cols=("roster_id",)) -> DataFrame:
        """Join a per-site table back to roster rows by website."""
        return self.roster.select(*roster_cols, "website").join(site_table, "website", "inner")


def homepage_message(outcome: Column, error_class: Column, error_message: Column) -> Column:
    """The message a failed homepage gives; null for an ok homepage.

    A missing message prints as 'None', as the original report's text did.
    """
    return (
        F.when(outcome == "error",
               F.concat(F.lit("Homepage error: "), error_class, F.lit(": "), F.coalesce(error_message, F.lit("None"))))
        .when(outcome == "skipped", F.lit(HOMEPAGE_SKIPPED))
    )


def _message(v: Column) -> Column:
    return (
        F.when(v["page_rank"] == 0, homepage_message(v["outcome"], v["error_class"], v["error_message"]))
        .when(v["outcome"] == "error", F.concat(F.lit("Error fetching "), v["url"], F.lit(": "), v["error_class"]))
    )


def site_faxes_array(visits: Column) -> Column:
    """Distinct numbers across a site's visits; the first visit's hit wins.

    Visits are sorted by page_rank; hits keep their page order. Result:
    array<struct<fax_pos, number, digits, score, context, url, page_rank>>.
    """
    flat = F.flatten(
        F.transform(
            visits,
            lambda v: F.transform(
                v["hits"],
                lambda h: F.struct(
                    h["digits"].alias("digits"),
                    v["page_rank"].alias("page_rank"),
                    h["hit_rank"].alias("hit_rank"),
                    h["number"].alias("number"),
                    h["score"].alias("score"),
                    h["context"].alias("context"),
                    v["url"].alias("url"),
                ),
            ),
        )
    )
    firsts = first_of_each(F.array_sort(flat), "digits")
    ordered = F.array_sort(
        F.transform(
            firsts,
            lambda h: F.struct(
                h["page_rank"].alias("page_rank"), h["hit_rank"].alias("hit_rank"),
                h["number"].alias("number"), h["digits"].alias("digits"),
                h["score"].alias("score"), h["context"].alias("context"), h["url"].alias("url"),
            ),
        )
    )
    return F.transform(
        ordered,
        lambda h, i: F.struct(
            (i + 1).alias("fax_pos"), h["number"].alias("number"), h["digits"].alias("digits"),
            h["score"].alias("score"), h["context"].alias("context"), h["url"].alias("url"),
            h["page_rank"].alias("page_rank"),
        ),
    )


def with_site_columns(sites: DataFrame) -> DataFrame:
    """Add the site-level results to sites with their ordered ``visits``.

    A homepage that is not ok ends the site: only its message counts.
    The texts are made from the finished arrays in a second step; in one step,
    Spark would work out each array anew for every column that uses it.
    """
    visits = F.col("visits")
    home_ok = F.element_at(visits, 1)["outcome"] == "ok"
    live = F.when(home_ok, visits).otherwise(F.slice(visits, 1, 1))
    sources = F.transform(
        F.filter(live, lambda v: (v["outcome"] == "ok") & (F.size(v["hits"]) > 0)),
        lambda v: F.struct(v["page_rank"].alias("page_rank"), v["url"].alias("url")),
    )
    messages = F.filter(F.transform(live, _message), lambda m: m.isNotNull())
    faxes = F.when(home_ok, site_faxes_array(visits)).otherwise(
        F.array().cast(
            "array<struct<fax_pos:int,number:string,digits:string,score:int,context:string,url:string,page_rank:int>>"
        )
    )
    arrays = sites.withColumns({"faxes": faxes, "sources": sources, "messages": messages})

    def text(array: str, part: Column) -> Column:
        return F.when(F.size(array) > 0, _joined(part))

    return arrays.select(
        *sites.columns,
        "faxes", text("faxes", F.col("faxes.number")).alias("faxes_joined"),
        "sources", text("sources", F.col("sources.url")).alias("found_on"),
        "messages", text("messages", F.col("messages")).alias("errors"),
    )
