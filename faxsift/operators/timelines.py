"""Looking back along ordered events, one timeline per key.

A plain window would send all events of a key to one task, and one host or one
page can have a large share of them. Here events are first ordered within
hours, and only each hour's last value is carried on to later hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faxsift.functions.urls import first_host, lookup_key
from faxsift.operators.fetches import fetch_dedup
from faxsift.session import stage_table

HOUR = 3600 * 1_000_000


def latest_value(events: DataFrame, key: str, order: list[str], value: Column, name: str, before: bool = False) -> DataFrame:
    """``events`` with a column ``name``: the latest non-null ``value`` of the same key up to each event.

    ``order`` lists the columns that order a key's events, a timestamp first;
    together they name one event. With ``before`` the event's own value does not count.
    """
    rows = events.withColumn("_value", value).withColumn("_hour", F.floor(F.unix_micros(order[0]) / F.lit(HOUR)))
    upto = Window.partitionBy(key, "_hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(key, "_hour").agg(
        F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_last"))
    carried = hours.select(F.col(key).alias("_key"), F.col("_hour").alias("_at"), F.last("_last", True).over(earlier).alias("_carried"))
    return (
        rows.withColumn("_own", F.last("_value", True).over(upto))
        .join(carried, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_hour") == F.col("_at")))
        .select(*events.columns, F.coalesce("_own", "_carried").alias(name))
    )


# SQL over the same tables (DuckDB dialect) stating what host_outages returns for a gap of 24 hours.
HOST_OUTAGES_SQL = r"""
WITH d AS (SELECT DISTINCT fetch_id, fetched_at, replace(lower(regexp_extract(url, '^.*?://([^/?#]*)', 1)), 'www.', '') AS host,
    error_class IS NOT NULL OR coalesce(status BETWEEN 500 AND 599, false) AS failed,
    CASE WHEN strpos(split_part(url, '#', 1), '://') > 0 THEN
      lower(regexp_extract(split_part(url, '#', 1), '^(.*?)://([^/?]*)(.*)$', 1)) || '://' ||
      lower(regexp_extract(split_part(url, '#', 1), '^(.*?)://([^/?]*)(.*)$', 2)) ||
      CASE WHEN regexp_extract(split_part(url, '#', 1), '^(.*?)://([^/?]*)(.*)$', 3) = '' THEN '/'
           ELSE regexp_extract(split_part(url, '#', 1), '^(.*?)://([^/?]*)(.*)$', 3) END
    ELSE split_part(url, '#', 1) END AS lookup_key
  FROM crawl_fetches),
p AS (SELECT *, lag(failed) OVER w AS after_failure, lag(fetched_at) OVER w AS before_at FROM d WINDOW w AS (PARTITION BY host ORDER BY fetched_at, fetch_id)),
o AS (SELECT *, sum((NOT coalesce(after_failure AND fetched_at - before_at <= INTERVAL 24 HOUR, false))::INT)
             OVER (PARTITION BY host ORDER BY fetched_at, fetch_id) AS outage FROM p WHERE failed)
SELECT arg_min(fetch_id, (fetched_at, fetch_id)) AS first_fetch_id, host, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
       count(*)::BIGINT AS failures, count(DISTINCT lookup_key)::BIGINT AS pages
FROM o GROUP BY host, outage
"""


def host_outages(fetches: DataFrame, gap_hours: float = 24) -> DataFrame:
    """One row per run of failed fetches of a host, with no answer and no longer ``gap_hours`` in between.

    A fetch failed when there was no response or the server reported an error of
    its own (500 to 599). Anything else is an answer, a missing page included.
    """
    events = fetch_dedup(fetches.select("fetch_id", "url", "status", "error_class", "fetched_at")).select(
        "fetch_id", "fetched_at",
        F.replace(F.lower(first_host(F.col("url"))), F.lit("www."), F.lit("")).alias("host"),
        lookup_key(F.col("url")).alias("lookup_key"),
        (F.col("error_class").isNotNull() | F.coalesce(F.col("status").between(500, 599), F.lit(False))).alias("failed"),
    )
    order = ["fetched_at", "fetch_id"]
    events = latest_value(stage_table(events, "events"), "host", order, F.struct("failed", "fetched_at"), "previous", before=True)
    waited = F.unix_micros("fetched_at") - F.unix_micros("previous.fetched_at")
    goes_on = F.coalesce(F.col("previous.failed") & (waited <= F.lit(int(gap_hours * HOUR))), F.lit(False))
    failed = stage_table(events.filter("failed").withColumn("begins", ~goes_on).drop("previous"), "failed")
    named = latest_value(failed, "host", order, F.when(F.col("begins"), F.col("fetch_id")), "first_fetch_id")
    return named.groupBy("first_fetch_id").agg(
        F.first("host").alias("host"), F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("ended_at"),
        F.count(F.lit(1)).alias("failures"), F.count_distinct("lookup_key").alias("pages"))
