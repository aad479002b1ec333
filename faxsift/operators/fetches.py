"""Stored responses: de-duplication, the per-URL snapshot, redirects and gating.

The fetch table is the largest input and its ``html`` column dominates its
size. ``fetch_snapshot`` (which must return bodies), ``fetch_dedup`` and the
parsing of pages (see ``operators.pages``) move bodies through one shuffle;
everything else that the report needs works on the narrow columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faxsift.functions.patterns import (
    HTML_TYPES,
    HTTP_ERROR,
    MAX_REDIRECTS,
    NOT_IN_SNAPSHOT,
    NOT_IN_SNAPSHOT_MESSAGE,
    REDIRECT_STATUSES,
    TOO_MANY_REDIRECTS,
    TOO_MANY_REDIRECTS_MESSAGE,
)
from faxsift.session import stage_table
from faxsift.functions.urls import apply_to_frame, lookup_key, lookup_key_stages, resolve_stages

FETCH_COLUMNS = (
    "fetch_id", "crawl_id", "url", "status", "content_type", "location", "html",
    "error_class", "error_message", "fetched_at", "landed_at",
)
SNAPSHOT_COLUMNS = (
    "lookup_key", "fetch_id", "crawl_id", "url", "status", "content_type", "location",
    "html", "error_class", "error_message", "fetched_at",
)


# DuckDB SQL for a URL's lookup key (the column ``url``), shared by the SQL below.
LOOKUP_KEY_SQL = r"""CASE WHEN strpos(split_part(url, '#', 1), '://') > 0 THEN
      lower(regexp_extract(split_part(url, '#', 1), '^(.*?)://([^/?]*)(.*)$', 1)) || '://' ||
      lower(regexp_extract(split_part(url, '#', 1), '^(.*?)://([^/?]*)(.*)$', 2)) ||
      CASE WHEN regexp_extract(split_part(url, '#', 1), '^(.*?)://([^/?]*)(.*)$', 3) = '' THEN '/'
           ELSE regexp_extract(split_part(url, '#', 1), '^(.*?)://([^/?]*)(.*)$', 3) END
    ELSE split_part(url, '#', 1) END"""

# SQL over the same tables (DuckDB dialect) stating what fetch_dedup returns.
FETCH_DEDUP_SQL = """
SELECT fetch_id, any_value(crawl_id) AS crawl_id, any_value(url) AS url, any_value(status) AS status,
       any_value(content_type) AS content_type, any_value(location) AS location, any_value(html) AS html,
       any_value(error_class) AS error_class, any_value(error_message) AS error_message,
       any_value(fetched_at) AS fetched_at, any_value(landed_at) AS landed_at, count(*)::BIGINT AS copies
FROM crawl_fetches GROUP BY fetch_id
"""

# SQL over the same tables (DuckDB dialect) stating what fetch_snapshot returns (no cutoff).
FETCH_SNAPSHOT_SQL = f"""
WITH k AS (SELECT DISTINCT {LOOKUP_KEY_SQL} AS lookup_key, * FROM crawl_fetches),
r AS (SELECT *, row_number() OVER (PARTITION BY lookup_key ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM k)
SELECT lookup_key, fetch_id, crawl_id, url, status, content_type, location, html, error_class, error_message, fetched_at
FROM r WHERE rn = 1
"""


def landed_by(fetches: DataFrame, as_of=None) -> DataFrame:
    """Fetch rows landed at or before ``as_of`` (all rows when it is None)."""
    if as_of is None:
        return fetches
    return fetches.filter(F.col("landed_at") <= F.lit(as_of).cast("timestamp"))


def fetch_dedup(fetches: DataFrame) -> DataFrame:
    """One row per fetch_id with the number of delivered copies.

    Copies of a fetch are identical, so any copy's columns stand for all.
    Partial aggregation collapses copies before the shuffle. Works on any
    projection that keeps ``fetch_id``: select only the columns needed so
    bodies stay out of the shuffle when they are not.
    """
    others = [c for c in fetches.columns if c != "fetch_id"]
    return (
        fetches.groupBy("fetch_id")
        .agg(F.first(F.struct(*others)).alias("r"), F.count(F.lit(1)).alias("copies"))
        .select("fetch_id", *[F.col("r")[c].alias(c) for c in others], "copies")
    )


def is_redirect(status: Column, location: Column) -> Column:
    return status.isin(*REDIRECT_STATUSES) & location.isNotNull()


def is_html_type(content_type: Column) -> Column:
    """True when the type is missing or empty, or names an HTML type."""
    lower = F.lower(content_type)
    named = F.lit(False)
    for t in HTML_TYPES:
        named = named | lower.contains(t)
    return content_type.isNull() | (content_type == "") | named


def own_usable(fetches: DataFrame) -> Column:
    """A fetch that is a usable HTML page by its own columns, no redirects."""
    status = F.col("status")
    return (
        F.col("error_class").isNull()
        & ~F.coalesce(status.between(400, 599), F.lit(False))
        & ~F.coalesce(is_redirect(status, F.col("location")), F.lit(False))
        & is_html_type(F.col("content_type"))
        & F.col("html").isNotNull()
        & (F.col("html") != "")
    )


def _latest(df: DataFrame, columns) -> DataFrame:
    """Latest fetch per lookup key; ties go to the larger fetch_id."""
    rest = [c for c in columns if c not in ("lookup_key", "fetched_at", "fetch_id")]
    pick = F.max_by(
        F.struct(*rest), F.struct(F.col("fetched_at"), F.col("fetch_id"))
    ).alias("r")
    latest = F.max(F.struct(F.col("fetched_at"), F.col("fetch_id"))).alias("k")
    return (
        df.groupBy("lookup_key")
        .agg(latest, pick)
        .select(
            "lookup_key",
            F.col("k.fetch_id").alias("fetch_id"),
            *[F.col("r")[c].alias(c) for c in rest],
            F.col("k.fetched_at").alias("fetched_at"),
        )
    )


def fetch_snapshot(fetches: DataFrame, as_of=None) -> DataFrame:
    """One stored response per lookup key, as landed by ``as_of``.

    The winner is the latest ``fetched_at``, then the larger ``fetch_id``;
    copies of one fetch count once because they are identical.
    """
    keyed = landed_by(fetches, as_of).withColumn("lookup_key", lookup_key(F.col("url")))
    return _latest(keyed, SNAPSHOT_COLUMNS).select(*SNAPSHOT_COLUMNS)


HEAD_COLUMNS = (
    "lookup_key", "fetch_id", "crawl_id", "url", "status", "content_type", "location",
    "has_body", "error_class", "error_message", "fetched_at",
)


def fetch_heads(fetches: DataFrame) -> DataFrame:
    """Every fetch row without its body: keyed, with ``has_body`` instead of ``html``.

    No shuffle. Computing it once lets snapshots at many cutoffs read a
    narrow table instead of the body column each time.
    """
    return fetches.select(
        lookup_key(F.col("url")).alias("lookup_key"),
        "fetch_id", "crawl_id", "url", "status", "content_type", "location",
        (F.col("html").isNotNull() & (F.col("html") != "")).alias("has_body"),
        "error_class", "error_message", "fetched_at", "landed_at",
    )


def snapshot_heads(fetches: DataFrame, as_of=None, heads: DataFrame | None = None) -> DataFrame:
    """The snapshot without bodies: what redirects, gating and lookups need.

    ``has_body`` replaces ``html`` so the shuffle carries one boolean
    instead of the page. Pass ``heads`` (``fetch_heads`` of the same
    fetches) to reuse an already narrowed table.
    """
    narrow = heads if heads is not None else fetch_heads(fetches)
    return _latest(landed_by(narrow, as_of), HEAD_COLUMNS).select(*HEAD_COLUMNS)


def _compose(first: DataFrame, then: DataFrame) -> DataFrame:
    """Follow ``first``'s jump, then ``then``'s jump from where it ended.

    Both are (key, end, hops) over redirecting keys; a key missing from
    ``then`` does not redirect, so the walk stays there.
    """
    t = then.select(F.col("key").alias("t_key"), F.col("end").alias("t_end"), F.col("hops").alias("t_hops"))
    return first.join(t, F.col("end") == F.col("t_key"), "left").select(
        "key",
        F.coalesce("t_end", "end").alias("end"),
        (F.col("hops") + F.coalesce("t_hops", F.lit(0))).alias("hops"),
    )


def redirect_edges(heads: DataFrame) -> DataFrame:
    """(key, end, hops=1) for every snapshot row that redirects.

    The target is ``location`` resolved against the row's own URL, keyed.
    """
    moves = heads.filter(is_redirect(F.col("status"), F.col("location"))).select(
        F.col("lookup_key").alias("key"), "url",
        # An empty reference means the row's own URL.
        F.when(F.col("location") == "", F.col("url")).otherwise(F.col("location")).alias("location"),
    )
    stages = resolve_stages("url", "location", "target") + lookup_key_stages("target", "end")
    return apply_to_frame(moves, stages).select("key", "end", F.lit(1).alias("hops"))


def redirect_resolve(heads: DataFrame, max_hops: int = MAX_REDIRECTS) -> DataFrame:
    """Final key, hop count and outcome for every snapshot key.

    Chains are followed by repeated squaring of the one-step redirect map:
    jumps of 2, 4, 8 and 16 steps are built with one self-join each and then
    combined into a jump of exactly ``max_hops`` steps, so the number of
    joins is logarithmic in the hop limit and cycles need no special case.
    A key still on a redirect after ``max_hops`` would need another
    redirect: 'too_many'. A chain that ends on a key with no snapshot row is
    'missing'; otherwise 'final'.
    """
    edges = stage_table(redirect_edges(heads), "redirect_jump_1")
    powers = {1: edges}
    p = 1
    while p * 2 <= max_hops:
        # Each jump table is read twice by the next; write it instead of
        # recomputing its whole chain of joins.
        powers[p * 2] = stage_table(_compose(powers[p], powers[p]), f"redirect_jump_{p * 2}")
        p *= 2
    walk = None
    remaining = max_hops
    for size in sorted(powers, reverse=True):
        if size <= remaining:
            walk = powers[size] if walk is None else _compose(walk, powers[size])
            remaining -= size
    nodes = heads.select(
        F.col("lookup_key").alias("n_key"),
        F.col("fetch_id").alias("n_fetch_id"),
        F.coalesce(is_redirect(F.col("status"), F.col("location")), F.lit(False)).alias("n_redirects"),
    )
    resolved = walk.join(nodes, F.col("end") == F.col("n_key"), "left").select(
        F.col("key").alias("lookup_key"),
        F.col("end").alias("final_key"),
        F.col("hops").cast("int").alias("hops"),
        F.when(F.col("n_key").isNull(), F.lit("missing"))
        .when(F.col("n_redirects"), F.lit("too_many"))
        .otherwise(F.lit("final"))
        .alias("outcome"),
        F.when(F.col("n_key").isNotNull() & ~F.col("n_redirects"), F.col("n_fetch_id"))
        .alias("final_fetch_id"),
    )
    direct = heads.filter(~F.coalesce(is_redirect(F.col("status"), F.col("location")), F.lit(False))).select(
        "lookup_key",
        F.col("lookup_key").alias("final_key"),
        F.lit(0).alias("hops"),
        F.lit("final").alias("outcome"),
        F.col("fetch_id").alias("final_fetch_id"),
    )
    return direct.unionByName(resolved)


def response_gate(heads: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Outcome per snapshot key from its final response: ok, skipped or error.

    Errors: too many redirects, a chain into a missing key, a transport
    failure, or status 400 to 599 (tested before the type). Skipped: a
    non-HTML type or no body. ``final_fetch_id`` is kept for ok and skipped.
    """
    if redirects is None:
        redirects = redirect_resolve(heads)
    final = heads.select(
        F.col("lookup_key").alias("f_key"),
        F.col("status").alias("f_status"),
        F.col("content_type").alias("f_type"),
        F.col("has_body").alias("f_body"),
        F.col("error_class").alias("f_class"),
        F.col("error_message").alias("f_message"),
    )
    j = redirects.join(final, (F.col("outcome") == "final") & (F.col("final_key") == F.col("f_key")), "left")
    status = F.col("f_status")
    http_error = F.coalesce(status.between(400, 599), F.lit(False))
    outcome = (
        F.when(F.col("outcome") == "too_many", "error")
        .when(F.col("outcome") == "missing", "error")
        .when(F.col("f_class").isNotNull(), "error")
        .when(http_error, "error")
        .when(~is_html_type(F.col("f_type")) | ~F.col("f_body"), "skipped")
        .otherwise("ok")
    )
    error_class = (
        F.when(F.col("outcome") == "too_many", F.lit(TOO_MANY_REDIRECTS))
        .when(F.col("outcome") == "missing", F.lit(NOT_IN_SNAPSHOT))
        .when(F.col("f_class").isNotNull(), F.col("f_class"))
        .when(http_error, F.lit(HTTP_ERROR))
    )
    error_message = (
        F.when(F.col("outcome") == "too_many", F.lit(TOO_MANY_REDIRECTS_MESSAGE))
        .when(F.col("outcome") == "missing", F.lit(NOT_IN_SNAPSHOT_MESSAGE))
        .when(F.col("f_class").isNotNull(), F.col("f_message"))
        .when(http_error, F.coalesce(F.col("f_message"), status.cast("string")))
    )
    return j.select(
        "lookup_key",
        outcome.alias("outcome"),
        error_class.alias("error_class"),
        error_message.alias("error_message"),
        F.when(outcome != "error", F.col("final_fetch_id")).alias("final_fetch_id"),
        F.col("f_status").alias("final_status"),
        F.col("final_key"),
        F.col("hops"),
        F.col("outcome").alias("redirect_outcome"),
    )
