"""Health of the fetch table itself: history per URL, lateness, coverage, hosts.

All of these read ``fetch_dedup`` rows (one per fetch_id) and aggregate with
map-side partial aggregation; only ``body_size_quantiles`` looks at bodies,
and only their lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faxsift.functions.urls import first_host, lookup_key
from faxsift.operators.fetches import fetch_dedup, is_html_type

# SQL over the same tables (DuckDB dialect) stating what url_fetch_history returns.
URL_FETCH_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM crawl_fetches),
k AS (
  SELECT *, CASE WHEN strpos(split_part(url, '#', 1), '://') > 0 THEN
      lower(regexp_extract(split_part(url, '#', 1), '^(.*?)://([^/?]*)(.*)$', 1)) || '://' ||
      lower(regexp_extract(split_part(url, '#', 1), '^(.*?)://([^/?]*)(.*)$', 2)) ||
      CASE WHEN regexp_extract(split_part(url, '#', 1), '^(.*?)://([^/?]*)(.*)$', 3) = '' THEN '/'
           ELSE regexp_extract(split_part(url, '#', 1), '^(.*?)://([^/?]*)(.*)$', 3) END
    ELSE split_part(url, '#', 1) END AS lookup_key
  FROM d)
SELECT lookup_key, count(*)::BIGINT AS fetches, count(DISTINCT crawl_id)::BIGINT AS crawls,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(DISTINCT status)::BIGINT AS statuses, count(DISTINCT html)::BIGINT AS bodies,
       count(DISTINCT url)::BIGINT AS spellings
FROM k GROUP BY lookup_key
"""


def url_fetch_history(fetches: DataFrame) -> DataFrame:
    # Bodies are compared by SHA-256 digest so that only 32 bytes per fetch
    # reach the shuffle; equal digests stand for equal bodies.
    narrow = fetches.select(
        "fetch_id", "crawl_id", "url", "status", "fetched_at", F.sha2("html", 256).alias("body")
    )
    d = fetch_dedup(narrow).withColumn("lookup_key", lookup_key(F.col("url")))
    return d.groupBy("lookup_key").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("crawl_id").alias("crawls"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_distinct("status").alias("statuses"),
        F.count_distinct("body").alias("bodies"),
        F.count_distinct("url").alias("spellings"),
    )


LATE_FETCH_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT fetch_id, crawl_id, fetched_at, landed_at FROM crawl_fetches)
SELECT b.crawl_id,
       count(d.fetch_id)::BIGINT AS fetches,
       count(d.fetch_id) FILTER (WHERE (b.finished_at IS NOT NULL AND d.landed_at > b.finished_at)
            OR (b.finished_at IS NULL AND d.landed_at - d.fetched_at > INTERVAL 24 HOUR))::BIGINT AS late,
       max(floor(epoch_us(d.landed_at - d.fetched_at) / 1000000))::BIGINT AS max_delay_s
FROM crawl_batches b LEFT JOIN d ON d.crawl_id = b.crawl_id
GROUP BY b.crawl_id
"""


def late_fetch_audit(fetches: DataFrame, batches: DataFrame) -> DataFrame:
    """Fetches that landed after their crawl finished (or a day late)."""
    d = fetch_dedup(fetches.select("fetch_id", "crawl_id", "fetched_at", "landed_at"))
    b = batches.select("crawl_id", "finished_at")
    delay_us = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    late = F.when(
        F.col("finished_at").isNotNull(), F.col("landed_at") > F.col("finished_at")
    ).otherwise(delay_us > F.lit(24 * 3600 * 1_000_000))
    per = d.join(b, "crawl_id", "inner").groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(late).alias("late"),
        F.max(F.floor(delay_us / F.lit(1_000_000))).cast("long").alias("max_delay_s"),
    )
    return b.select("crawl_id").join(per, "crawl_id", "left").select(
        "crawl_id",
        F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches"),
        F.coalesce("late", F.lit(0)).cast("long").alias("late"),
        "max_delay_s",
    )


def response_class(status, error_class, content_type, html):
    """Class of a fetch from its own columns, without following redirects."""
    return (
        F.when(error_class.isNotNull(), "transport")
        .when(status.between(300, 399), "redirect")
        .when(status.between(400, 499), "client_error")
        .when(status.between(500, 599), "server_error")
        .when(
            status.between(200, 299) & content_type.isNotNull() & (content_type != "")
            & ~is_html_type(content_type),
            "non_html",
        )
        .when(html.isNull() | (html == ""), "empty")
        .otherwise("html")
    )


CRAWL_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT fetch_id, crawl_id, url, status, content_type, html, error_class FROM crawl_fetches),
c AS (
  SELECT crawl_id,
    CASE WHEN error_class IS NOT NULL THEN 'transport'
         WHEN status BETWEEN 300 AND 399 THEN 'redirect'
         WHEN status BETWEEN 400 AND 499 THEN 'client_error'
         WHEN status BETWEEN 500 AND 599 THEN 'server_error'
         WHEN status BETWEEN 200 AND 299 AND content_type IS NOT NULL AND content_type <> ''
              AND strpos(lower(content_type), 'text/html') = 0
              AND strpos(lower(content_type), 'application/xhtml+xml') = 0 THEN 'non_html'
         WHEN html IS NULL OR html = '' THEN 'empty'
         ELSE 'html' END AS class,
    CASE WHEN strpos(split_part(url, '#', 1), '://') > 0 THEN
      lower(regexp_extract(split_part(url, '#', 1), '^(.*?)://([^/?]*)(.*)$', 1)) || '://' ||
      lower(regexp_extract(split_part(url, '#', 1), '^(.*?)://([^/?]*)(.*)$', 2)) ||
      CASE WHEN regexp_extract(split_part(url, '#', 1), '^(.*?)://([^/?]*)(.*)$', 3) = '' THEN '/'
           ELSE regexp_extract(split_part(url, '#', 1), '^(.*?)://([^/?]*)(.*)$', 3) END
    ELSE split_part(url, '#', 1) END AS lookup_key
  FROM d)
SELECT crawl_id, class, count(*)::BIGINT AS fetches, count(DISTINCT lookup_key)::BIGINT AS urls
FROM c GROUP BY crawl_id, class
"""


def crawl_coverage(fetches: DataFrame) -> DataFrame:
    d = fetch_dedup(
        fetches.select(
            "fetch_id", "crawl_id", "url", "status", "content_type", "error_class",
            F.when(F.col("html").isNull() | (F.col("html") == ""), F.lit(None)).otherwise(F.lit("x")).alias("html"),
        )
    )
    cls = response_class(F.col("status"), F.col("error_class"), F.col("content_type"), F.col("html"))
    rows = d.select("crawl_id", cls.alias("class"), lookup_key(F.col("url")).alias("lookup_key"))
    return rows.groupBy("crawl_id", "class").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_distinct("lookup_key").alias("urls")
    )


HOST_FETCH_STATS_SQL = """
WITH d AS (SELECT DISTINCT fetch_id, url, status, error_class, fetched_at FROM crawl_fetches),
h AS (
  SELECT *, replace(lower(regexp_extract(url, '^.*?://([^/?#]*)', 1)), 'www.', '') AS host,
    CASE WHEN strpos(split_part(url, '#', 1), '://') > 0 THEN
      lower(regexp_extract(split_part(url, '#', 1), '^(.*?)://([^/?]*)(.*)$', 1)) || '://' ||
      lower(regexp_extract(split_part(url, '#', 1), '^(.*?)://([^/?]*)(.*)$', 2)) ||
      CASE WHEN regexp_extract(split_part(url, '#', 1), '^(.*?)://([^/?]*)(.*)$', 3) = '' THEN '/'
           ELSE regexp_extract(split_part(url, '#', 1), '^(.*?)://([^/?]*)(.*)$', 3) END
    ELSE split_part(url, '#', 1) END AS lookup_key
  FROM d)
SELECT host, count(*)::BIGINT AS fetches, count(DISTINCT lookup_key)::BIGINT AS urls,
       count(*) FILTER (WHERE error_class IS NOT NULL OR status BETWEEN 400 AND 599)::BIGINT AS errors,
       (count(*) FILTER (WHERE error_class IS NOT NULL OR status BETWEEN 400 AND 599))::DOUBLE / count(*) AS error_rate,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM h GROUP BY host
"""


def host_fetch_stats(fetches: DataFrame) -> DataFrame:
    d = fetch_dedup(fetches.select("fetch_id", "url", "status", "error_class", "fetched_at"))
    host = F.replace(F.lower(first_host(F.col("url"))), F.lit("www."), F.lit(""))
    failed = F.col("error_class").isNotNull() | F.coalesce(F.col("status").between(400, 599), F.lit(False))
    rows = d.select(host.alias("host"), lookup_key(F.col("url")).alias("lookup_key"), failed.alias("failed"), "fetched_at")
    return rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("lookup_key").alias("urls"),
        F.count_if("failed").alias("errors"),
        (F.count_if("failed") / F.count(F.lit(1))).alias("error_rate"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def body_size_quantiles(fetches: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate body-length quantiles per crawl; counts and maxima exact.

    ``percentile_approx`` keeps a bounded sketch per task and merges them,
    so a crawl with most of the bodies never lands in one task whole.
    """
    d = fetch_dedup(fetches.select("fetch_id", "crawl_id", F.length("html").alias("n")))
    lens = d.filter(F.col("n").isNotNull()).select("crawl_id", "n")
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return lens.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("bodies"), q.alias("q"), F.max("n").cast("long").alias("max_len")
    ).select(
        "crawl_id", "bodies",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
        "max_len",
    )
