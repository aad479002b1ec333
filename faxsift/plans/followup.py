"""What a team does with a finished report: whom to fax, what to fetch next, which websites to doubt."""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faxsift.functions.text import digits_of, distinct_words
from faxsift.functions.urls import host_key, lookup_key, normalize_url
from faxsift.operators.joins import join_hot_aware
from faxsift.operators.ordering import with_position
from faxsift.operators.fetches import redirect_resolve
from faxsift.operators.roster import match_key, roster_validation
from faxsift.plans.crawl import CrawlRun
from faxsift.plans.outputs import refetch_reason
from faxsift.session import stage_table

# Checked kinds of a line that nobody should fax.
DEAD_KINDS = ("voice", "disconnected")
# Redirects that say a page has moved for good.
MOVED_STATUSES = (301, 308)
PAUSE_MS = 500
NO_POSITION = 2**31 - 1


def fax_line(number: Column) -> Column:
    """A number's ten digits, without the country code 1; null for any other count of digits."""
    digits = digits_of(number)
    local = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(F.length(local) == 10, local)


def fax_send_list(run: CrawlRun, verifications: DataFrame) -> DataFrame:
    """(roster_id, org_name, line, status, score, send): the one line to fax for every roster row.

    Candidates are the lines that the site reports and those that a person
    checked as fax for this row. Lines last checked as voice or disconnected, at
    any site, are out. Checked fax lines come first, then the highest page
    score, the earliest place in the report and the smallest line. ``send`` marks
    the first roster row of each line, so that nobody gets a fax twice.

    The best line of a site is chosen once per website, not per roster row.
    """
    checks = verifications.select(
        "roster_id", fax_line(F.col("number")).alias("line"), F.lower(F.trim("kind")).alias("kind"),
        F.struct("verified_at", "verification_id").alias("at"),
    ).filter("line IS NOT NULL")
    status = checks.groupBy("line").agg(F.max_by("kind", "at").alias("status"))

    def best(lines: DataFrame, owner: str) -> DataFrame:
        """The preferred line of each owner; smaller choices are better."""
        choice = F.struct(
            (~F.col("status").eqNullSafe("fax")).alias("unconfirmed"), (-F.col("score")).alias("minus_score"),
            "fax_pos", "line", "status",
        )
        usable = ~F.coalesce(F.col("status").isin(*DEAD_KINDS), F.lit(False))
        return lines.join(status, "line", "left").filter(usable).groupBy(owner).agg(F.min(choice).alias(f"{owner}_choice"))

    hits = run.site_results.select("website", F.explode(F.flatten("visits.hits")).alias("h")).select(
        "website", fax_line(F.col("h.number")).alias("line"), "h.score", F.lit(NO_POSITION).alias("fax_pos"))
    faxes = run.site_results.select("website", F.explode("faxes").alias("h")).select(
        "website", fax_line(F.col("h.number")).alias("line"), "h.score", "h.fax_pos")
    reported = hits.unionByName(faxes).filter("line IS NOT NULL").groupBy("website", "line").agg(
        F.max("score").alias("score"), F.min("fax_pos").alias("fax_pos"))
    checked = checks.filter("kind = 'fax'").select(
        "roster_id", "line", F.lit(0).alias("score"), F.lit(NO_POSITION).alias("fax_pos")).distinct()

    rows = run.roster_raw.select("roster_id", "org_name", normalize_url(F.col("website")).alias("listed"))
    of_site = best(reported, "website")
    chosen = join_hot_aware(rows, "listed", of_site, "website", F.col("listed") == F.col("website"), "left").join(
        best(checked, "roster_id"), "roster_id", "left"
    ).select("roster_id", "org_name", F.least("website_choice", "roster_id_choice").alias("c"))
    chosen = stage_table(chosen.select(
        "roster_id", "org_name", "c.line", "c.status", (-F.col("c.minus_score")).cast("int").alias("score")), "lines")
    first = chosen.filter("line IS NOT NULL").groupBy("line").agg(F.min("roster_id").alias("roster_id"))
    return chosen.join(first.select("roster_id", F.lit(True).alias("first")), "roster_id", "left").select(
        "roster_id", "org_name", "line", "status", "score", F.coalesce("first", F.lit(False)).alias("send"))


def next_crawl_plan(run: CrawlRun, pause_ms: int = PAUSE_MS) -> DataFrame:
    """(lookup_key, url, host_key, needed_by, host_pos, start_ms): every page the roster needs, once.

    Each page takes the place of its first need: homepages before sub-pages, then
    in roster order. Hosts are crawled side by side, and ``start_ms`` keeps a pause
    between two requests to one host. Places come from a global sort, so a host
    that holds a large share of the pages is spread over tasks.
    """
    sites = roster_validation(run.roster_raw).filter("usable").groupBy(F.col("normalized").alias("website")).agg(
        F.min("roster_id").alias("first_id"), F.count_distinct("roster_id").alias("listed"))
    needs = run.visits.groupBy("website", lookup_key(F.col("url")).alias("lookup_key")).agg(
        F.min(F.struct("page_rank", "url")).alias("need"))
    pages = needs.join(sites, "website").groupBy("lookup_key").agg(
        F.min(F.struct("need.page_rank", "first_id", "need.url")).alias("first"), F.sum("listed").alias("needed_by"))
    placed = with_position(
        pages.select("lookup_key", "first", host_key(F.col("first.url")).alias("host_key"), "needed_by"),
        [F.col("host_key"), F.col("first.page_rank"), F.col("first.first_id"), F.col("lookup_key")])
    begins = placed.groupBy(F.col("host_key").alias("host")).agg(F.min("position").alias("begin"))
    placed = join_hot_aware(placed, "host_key", begins, "host", F.col("host_key") == F.col("host"), "inner")
    place = F.col("position") - F.col("begin")
    return placed.select("lookup_key", "first.url", "host_key", "needed_by", (place + 1).alias("host_pos"),
                         (place * pause_ms).alias("start_ms"))


def mended_roster(run: CrawlRun) -> DataFrame:
    """(roster_id, website, verdict) of every roster row: what to do with it in the next crawl.

    'unusable' rows cannot name a site, 'dead' ones failed in a way that trying again won't
    mend, and a 'repeat' names the site of an earlier row. The rest make the new
    roster: 'moved' rows at the address that permanent redirects lead to, 'kept' rows as they are.
    """
    lasting = run.heads.withColumn("location", F.when(F.col("status").isin(*MOVED_STATUSES), F.col("location")))
    moves = redirect_resolve(lasting).filter("hops > 0").select(F.col("lookup_key").alias("from_key"), F.col("final_key").alias("moved_to"))
    answered = F.col("outcome") != "error"
    sites = run.sites.join(moves, F.col("lookup_key") == F.col("from_key"), "left").select(
        F.col("website").alias("site"), F.when(answered, F.col("moved_to")).alias("moved_to"),
        (~answered & refetch_reason(F.col("error_class"), F.col("final_status")).isNull()).alias("dead"))
    rows = roster_validation(run.roster_raw).select("roster_id", "normalized", "usable")
    rows = join_hot_aware(rows, "normalized", sites, "site", F.col("normalized") == F.col("site"), "left")
    rows = stage_table(rows.select(
        "roster_id", F.coalesce("moved_to", "normalized").alias("website"), F.col("moved_to").isNotNull().alias("moved"),
        F.when(~F.col("usable"), "unusable").when(F.col("dead"), "dead").alias("out"),
    ).withColumn("match_key", match_key(F.col("website"))), "verdicts")
    first = rows.filter("out IS NULL").groupBy(F.col("match_key").alias("key")).agg(F.min("roster_id").alias("first_id"))
    rows = join_hot_aware(rows, "match_key", first, "key", F.col("match_key") == F.col("key"), "left")
    verdict = F.coalesce("out", F.when(F.col("first_id") < F.col("roster_id"), "repeat").when(F.col("moved"), "moved").otherwise("kept"))
    return rows.select("roster_id", "website", verdict.alias("verdict"))


def verification_worklist(run: CrawlRun, send_list: DataFrame) -> DataFrame:
    """(line, call_pos, sites, score, number, context, url): fax lines nobody has checked, most depended on first.

    ``send_list`` is the result of ``fax_send_list``. Number, context and url show where
    the line stands on the site of its first roster row.
    """
    listed = send_list.filter("line IS NOT NULL AND status IS NULL").join(run.roster.select("roster_id", "website"), "roster_id")
    lines = listed.groupBy("line").agg(
        F.count(F.lit(1)).alias("sites"), F.max("score").alias("score"), F.min_by("website", "roster_id").alias("website"))
    numbers = run.site_results.select("website", F.explode("faxes").alias("h")).groupBy("website", fax_line(F.col("h.number")).alias("line")).agg(
        F.min(F.struct("h.fax_pos", "h.number", "h.context", "h.url")).alias("first"))
    placed = with_position(lines.join(numbers, ["website", "line"], "left"), [F.desc("sites"), F.col("line")], "call_pos")
    return placed.select("line", "call_pos", "sites", "score", "first.number", "first.context", "first.url")


def composed(text: Column) -> Column:
    """Text in Unicode's composed form, where each accented letter is one character."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([t and normalize("NFC", t) for t in texts.to_pylist()], pa.string())

    return F.arrow_udf(run, "string")(text)


def site_identity_check(run: CrawlRun) -> DataFrame:
    """(roster_id, org_name, site_title, name_share, missing_words) of every row with a name and a usable homepage.

    ``name_share`` is the share of the name's different words that the homepage's
    title has too; low shares point to expired, reassigned or mistyped websites.
    """
    letters = r"\p{L}\p{M}\p{Nd}"
    words = lambda text: distinct_words(composed(F.col(text)), letters)
    rows = run.roster_raw.select("roster_id", "org_name", normalize_url(F.col("website")).alias("listed"))
    named = rows.withColumn("name_words", words("org_name")).filter(F.size("name_words") > 0)
    titles = run.titles.select("website", F.coalesce("title", F.lit("")).alias("site_title")).withColumn(
        "title_words", words("site_title"))
    both = join_hot_aware(named, "listed", titles, "website", F.col("listed") == F.col("website"), "inner")
    missing = F.array_except("name_words", "title_words")
    return both.select(
        "roster_id", "org_name", "site_title", (1 - F.size(missing) / F.size("name_words")).alias("name_share"),
        F.array_join(F.array_sort(missing), " ").alias("missing_words"))
