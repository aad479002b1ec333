"""Choosing each site's sub-pages from its homepage anchors.

A homepage's anchors stay one array per site row. Filtering, resolving,
de-duplicating and capping are array expressions on that row, so link
selection needs no shuffle; per-link tables are produced by exploding the
array only when asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faxsift.functions.patterns import (
    DEAD_LINK_PREFIXES,
    KEYWORD,
    MAX_CANDIDATES,
    MAX_SUBPAGES,
    PROBE_PATHS,
)
from faxsift.functions.urls import apply_to_array, host_key, resolve_stages, site_root

LINK_FIELDS = ["link_pos", "href", "anchor_text", "scheme_ok", "url", "url_valid", "same_site", "keyword"]


def scheme_ok(href: Column) -> Column:
    """False for empty hrefs and mail, phone and script links (case-sensitive)."""
    dead = F.lit(False)
    for prefix in DEAD_LINK_PREFIXES:
        dead = dead | href.startswith(prefix)
    return (href != "") & ~dead


def has_keyword(link: Column) -> Column:
    """True when an anchor's href or text mentions a contact-like word."""
    return link["href"].rlike(KEYWORD) | link["anchor_text"].rlike(KEYWORD)


def worth_resolving(link: Column) -> Column:
    """True for anchors that can become candidates, as far as their own text tells."""
    return scheme_ok(link["href"]) & has_keyword(link)


def annotate_links(links: Column, website: Column) -> Column:
    """Every anchor of a homepage with its position, resolved URL and tests.

    ``website`` must be a plain column. Fields: link_pos, href, anchor_text,
    scheme_ok, url (resolved against the website), url_valid, same_site,
    keyword.
    """
    base = F.transform(
        links,
        lambda a, i: F.struct(
            i.alias("link_pos"),
            a["href"].alias("href"),
            a["anchor_text"].alias("anchor_text"),
            website.alias("base"),
            scheme_ok(a["href"]).alias("scheme_ok"),
        ),
    )
    arr, fields = apply_to_array(
        base, ["link_pos", "href", "anchor_text", "base", "scheme_ok"],
        resolve_stages("base", "href", "url"),
    )
    site_key = host_key(website)
    return F.transform(
        arr,
        lambda x: F.struct(
            x["link_pos"].alias("link_pos"),
            x["href"].alias("href"),
            x["anchor_text"].alias("anchor_text"),
            x["scheme_ok"].alias("scheme_ok"),
            x["url"].alias("url"),
            F.coalesce(x["url_valid"], F.lit(False)).alias("url_valid"),
            (host_key(x["url"]) == site_key).alias("same_site"),
            has_keyword(x).alias("keyword"),
        ),
    )


def kept_links(annotated: Column, level: str) -> Column:
    """Links that pass the filters up to ``level``.

    Levels in order: 'scheme', 'resolve', 'same_site', 'keyword'.
    """
    order = ["scheme", "resolve", "same_site", "keyword"]
    upto = order[: order.index(level) + 1]

    def keep(x: Column) -> Column:
        c = x["scheme_ok"]
        if "resolve" in upto:
            c = c & x["url_valid"]
        if "same_site" in upto:
            c = c & x["same_site"]
        if "keyword" in upto:
            c = c & x["keyword"]
        return c

    return F.filter(annotated, keep)


def candidate_urls(annotated: Column, limit: int = MAX_CANDIDATES) -> Column:
    """First ``limit`` distinct qualifying URLs in document order."""
    urls = F.transform(kept_links(annotated, "keyword"), lambda x: x["url"])
    return F.slice(F.array_distinct(urls), 1, limit)


def probe_urls(website: Column) -> Column:
    """The well-known paths at the website's host root, in fixed order."""
    root = site_root(website)
    return F.array(*[F.concat(root, F.lit(p)) for p in PROBE_PATHS])


def frontier_urls(candidates: Column, probes: Column, limit: int = MAX_SUBPAGES) -> Column:
    """Candidates then probes, first occurrence of each exact string, capped."""
    return F.slice(F.array_distinct(F.concat(candidates, probes)), 1, limit)


def explode_ranked(df: DataFrame, arr: str, pos_name: str, value_name: str, keys: list[str]) -> DataFrame:
    """One row per array element with a 1-based position column."""
    return df.select(*keys, F.posexplode(arr).alias("_pos", value_name)).select(
        *keys, (F.col("_pos") + 1).cast("int").alias(pos_name), value_name
    )
