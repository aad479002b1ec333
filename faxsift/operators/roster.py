"""Roster rows: start URLs, validation, host groups and duplicate listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faxsift.functions.patterns import WS_CLASS
from faxsift.functions.urls import normalize_url

# SQL over the same tables (DuckDB dialect) stating what url_normalize returns.
URL_NORMALIZE_SQL = r"""
WITH s AS (
  SELECT roster_id, regexp_replace(coalesce(website, ''),
    '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
    '', 'g') AS w
  FROM site_roster)
SELECT roster_id,
  CASE WHEN w = '' THEN '' WHEN starts_with(w, 'http://') OR starts_with(w, 'https://') THEN w
       ELSE 'http://' || w END AS website
FROM s
"""


# SQL (DuckDB dialect) stating what roster_validation returns.
ROSTER_VALIDATION_SQL = r"""
WITH n AS (""" + URL_NORMALIZE_SQL + r"""),
h AS (SELECT roster_id, website AS normalized, regexp_extract(website, '(?s)^.*?://([^/?#]*)', 1) AS host FROM n),
r AS (SELECT roster_id, normalized,
  CASE WHEN normalized = '' THEN 'empty'
       WHEN host = '' THEN 'no_host'
       WHEN regexp_matches(host, '[\[\]]')
         OR regexp_matches(host, '[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')
         OR strpos(host, '.') = 0 THEN 'bad_host' END AS reason FROM h)
SELECT roster_id, normalized, reason IS NULL AS usable, reason FROM r
"""


# SQL (DuckDB dialect) stating what duplicate_roster_sites returns.
DUPLICATE_ROSTER_SITES_SQL = r"""
WITH n AS (""" + URL_NORMALIZE_SQL + r"""),
p AS (SELECT roster_id, website,
        regexp_matches(website, '(?s)^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)(.*)$') AS ok,
        lower(regexp_extract(website, '(?s)^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)(.*)$', 1)) AS scheme,
        replace(lower(regexp_extract(website, '(?s)^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)(.*)$', 2)), 'www.', '') AS host,
        regexp_extract(website, '(?s)^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)(.*)$', 3) AS rest
      FROM n WHERE website <> ''),
k AS (SELECT roster_id, website,
        regexp_replace(CASE WHEN ok THEN (CASE WHEN scheme = 'https' THEN 'http' ELSE scheme END) || '://' || host || rest
                            ELSE website END, '/$', '') AS key
      FROM p),
g AS (SELECT key, count(*) AS group_size, min(roster_id) AS group_first_id FROM k GROUP BY key),
e AS (SELECT key, website, count(*) AS same FROM k GROUP BY key, website)
SELECT k.roster_id, g.group_first_id, e.same > 1 AS exact, g.group_size::BIGINT AS group_size
FROM k JOIN g USING (key) JOIN e USING (key, website)
WHERE g.group_size > 1
"""

# SQL (DuckDB dialect) stating what host_key_groups returns.
HOST_KEY_GROUPS_SQL = r"""
WITH n AS (""" + URL_NORMALIZE_SQL + r"""),
a AS (SELECT roster_id, website,
        regexp_extract(website, '(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) AS auth
      FROM n WHERE website <> ''),
h AS (SELECT roster_id, website,
        CASE WHEN regexp_matches(auth, '[\[\]]')
              AND NOT regexp_matches(auth, '^([^@\[\]]*@)?\[[0-9A-Fa-f:.]*:[0-9A-Fa-f:.]*\](:[0-9]*)?$') THEN ''
             ELSE replace(lower(auth), 'www.', '') END AS host_key
      FROM a)
SELECT host_key, count(*)::BIGINT AS sites, count(DISTINCT website)::BIGINT AS distinct_websites,
       min(roster_id) AS first_roster_id
FROM h GROUP BY host_key
"""


def url_normalize(roster: DataFrame) -> DataFrame:
    return roster.select("roster_id", normalize_url(F.col("website")).alias("website"))


def roster_validation(roster: DataFrame) -> DataFrame:
    """Usable start URLs and the reason a row cannot name a site."""
    n = normalize_url(F.col("website"))
    r = roster.select("roster_id", n.alias("normalized"))
    host = F.regexp_extract("normalized", r"(?s)^.*?://([^/?#]*)", 1)
    reason = (
        F.when(F.col("normalized") == "", "empty")
        .when(host == "", "no_host")
        .when(host.rlike(r"[\[\]]") | host.rlike(WS_CLASS) | ~host.contains("."), "bad_host")
    )
    return r.select("roster_id", "normalized", reason.isNull().alias("usable"), reason.alias("reason"))


def match_key(website) -> F.Column:
    """Start page identity up to scheme, host case, 'www.' and one final slash."""
    pat = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)(.*)$"
    scheme = F.lower(F.regexp_extract(website, pat, 1))
    scheme = F.when(scheme == "https", F.lit("http")).otherwise(scheme)
    host = F.replace(F.lower(F.regexp_extract(website, pat, 2)), F.lit("www."), F.lit(""))
    rest = F.regexp_extract(website, pat, 3)
    key = F.when(website.rlike(pat), F.concat(scheme, F.lit("://"), host, rest)).otherwise(website)
    return F.regexp_replace(key, "/$", "")


def duplicate_roster_sites(roster: DataFrame) -> DataFrame:
    """Rows naming the same start page as another row.

    Group sizes and exact-copy counts are aggregated per key and joined
    back, so a key shared by a third of the roster costs one partial
    aggregate per task, not a window over one partition.
    """
    r = roster.select("roster_id", normalize_url(F.col("website")).alias("website")).filter(F.col("website") != "")
    r = r.withColumn("key", match_key(F.col("website")))
    groups = r.groupBy("key").agg(F.count(F.lit(1)).alias("group_size"), F.min("roster_id").alias("group_first_id"))
    exact = r.groupBy("key", "website").agg(F.count(F.lit(1)).alias("same"))
    j = r.join(groups.filter(F.col("group_size") > 1), "key").join(exact, ["key", "website"])
    return j.select("roster_id", "group_first_id", (F.col("same") > 1).alias("exact"), "group_size")


