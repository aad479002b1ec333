"""E-mail addresses on the pages that the report visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faxsift.operators.joins import join_hot_aware
from faxsift.operators.pages import parse_usable
from faxsift.plans.crawl import CrawlRun
from faxsift.session import stage_table

# An address begins at the first letter or digit of a run of name characters, or where the
# last address ended. Looking only there keeps long runs without an '@' linear.
ADDRESS = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[._%+-]*+"
    r"([A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)"
)


def addresses(text: Column) -> Column:
    """The different e-mail addresses in a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(ADDRESS), F.lit(1)), F.lower))


def mail_target(href: Column) -> Column:
    """What a 'mailto:' link names before its '?', with percent escapes decoded."""
    target = F.regexp_extract(href, r"(?is)^mailto:([^?]*)", 1)
    # Only escapes are decoded: a plus sign and a percent sign without two hex digits stay.
    kept = F.replace(F.regexp_replace(target, "%(?![0-9A-Fa-f]{2})", "%25"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(kept)


def site_emails(run: CrawlRun) -> DataFrame:
    """(roster_id, email, page_rank, url, linked, sites): every address on a roster row's visited pages.

    ``page_rank`` and ``url`` name the first visit that shows it. ``linked`` tells
    whether any of the pages has a 'mailto:' link to it, and ``sites`` how many roster rows have it.
    """
    linked = F.array_distinct(F.flatten(F.transform(
        F.filter("links", lambda a: F.lower(F.left(a["href"], F.lit(7))) == "mailto:"), lambda a: addresses(mail_target(a["href"])))))
    pages = parse_usable(run.fetches, run.visited_pages).select(F.col("fetch_id"), addresses(F.col("text")).alias("shown"), linked.alias("linked"))
    pages = stage_table(pages.filter("size(shown) + size(linked) > 0"), "addresses")
    visits = run.visits.filter("outcome = 'ok'").select("website", "page_rank", "url", "final_fetch_id")
    # Every school below a district's host visits the same pages.
    found = join_hot_aware(visits, "final_fetch_id", pages, "fetch_id", F.col("final_fetch_id") == F.col("fetch_id"), "inner")
    of_site = stage_table(
        found.select("website", "page_rank", "url", "linked", F.explode(F.array_union("shown", "linked")).alias("email"))
        .groupBy("website", "email").agg(
            F.min(F.struct("page_rank", "url")).alias("first"), F.bool_or(F.array_contains("linked", F.col("email"))).alias("linked")),
        "site_emails")
    listed = run.roster.groupBy("website").agg(F.count_distinct("roster_id").alias("n"))
    sites = of_site.join(listed, "website").groupBy("email").agg(F.sum("n").alias("sites"))
    counted = join_hot_aware(of_site, "email", sites.withColumnRenamed("email", "of_email"), "of_email", F.col("email") == F.col("of_email"), "inner")
    return run.for_roster(counted).select(
        "roster_id", "email", F.col("first.page_rank").cast("int").alias("page_rank"), "first.url", "linked", "sites")
