"""How often pages change, estimated from fetches at irregular times, and when to fetch them again."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faxsift.functions.urls import lookup_key
from faxsift.operators.joins import join_hot_aware
from faxsift.operators.timelines import latest_value
from faxsift.session import stage_table

USUAL_DAYS = 30.0
DAY = 86_400 * 1_000_000


def likeliest_rates(quiet: DataFrame, changed: DataFrame, precision: float = 1e-9) -> DataFrame:
    """(key, rate): changes per day that make each key's intervals likeliest.

    ``quiet`` has one row per key with the days of its intervals without a change;
    ``changed`` has the intervals with one: key, days and how many are that long (n).
    Every key needs a positive ``quiet.days`` and a row in ``changed``.

    The likeliest rate is where the sum of days / (exp(rate * days) - 1) over changed
    intervals equals the quiet days. The sum is convex and falls with the rate, so
    Newton's steps from below close in on it without passing it.
    """
    changed = stage_table(changed, "changed")
    first = changed.groupBy("key").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("days")).alias("span"))
    rates = stage_table(quiet.join(first, "key").select(
        "key", F.col("days").alias("quiet"), (F.col("n") / (F.col("days") + F.col("span") / 2)).alias("rate")), "rates")
    moved = math.inf
    while moved > precision:
        known = rates.select(F.col("key").alias("rate_key"), "rate")
        terms = join_hot_aware(changed, "key", known, "rate_key", F.col("key") == F.col("rate_key"), "inner")
        grown = F.expm1(F.col("rate") * F.col("days"))
        terms = terms.groupBy("key").agg(
            F.sum(F.col("n") * F.col("days") / grown).alias("sum"),
            F.sum(F.col("n") * F.col("days") ** 2 / (grown * -F.expm1(-F.col("rate") * F.col("days")))).alias("slope"))
        step = (F.col("sum") - F.col("quiet")) / F.col("slope")
        rates = stage_table(rates.join(terms, "key").select(
            "key", "quiet", (F.col("rate") + step).alias("rate"), F.abs(step / F.col("rate")).alias("moved")), "rates")
        moved = rates.agg(F.max("moved")).first()[0] or 0.0
    return rates.select("key", "rate")


def page_refetch_times(fetches: DataFrame, facts: DataFrame, usual_days: float = USUAL_DAYS) -> DataFrame:
    """(lookup_key, intervals, changes, wait_days, last_fetched_at) of every page that was fetched and usable.

    An interval lies between consecutive fetches at different times, and has a change
    if their accepted numbers differ. After ``wait_days`` a change is as likely as
    not. Two made-up intervals of ``usual_days``, one with a change and one without, keep the
    estimate sensible for pages with few fetches.
    """
    numbers = facts.select("fetch_id", F.array_sort(F.array_distinct("hits.digits")).alias("numbers"))
    events = fetches.select("fetch_id", lookup_key(F.col("url")).alias("lookup_key"), "fetched_at").dropDuplicates(["fetch_id"])
    events = latest_value(stage_table(events.join(numbers, "fetch_id"), "events"), "lookup_key", ["fetched_at", "fetch_id"],
                          F.struct("fetched_at", "numbers"), "previous", before=True)
    days = (F.unix_micros("fetched_at") - F.unix_micros("previous.fetched_at")) / F.lit(DAY)
    events = stage_table(events.select(
        "lookup_key", "fetched_at", F.when(days > 0, days).alias("days"), (F.col("numbers") != F.col("previous.numbers")).alias("changed")),
        "intervals")
    pages = stage_table(events.groupBy("lookup_key").agg(
        F.count("days").alias("intervals"), F.count_if(F.col("changed") & F.col("days").isNotNull()).alias("changes"),
        F.coalesce(F.sum(F.when(~F.col("changed"), F.col("days"))), F.lit(0.0)).alias("quiet"),
        F.max("fetched_at").alias("last_fetched_at")).withColumn("quiet", F.col("quiet") + usual_days), "pages")
    changing = pages.filter("changes > 0").select(F.col("lookup_key").alias("key"), F.col("quiet").alias("days"))
    changed = events.filter("changed AND days IS NOT NULL").select(F.col("lookup_key").alias("key"), "days").unionByName(
        changing.select("key", F.lit(usual_days).alias("days"))).groupBy("key", "days").agg(F.count(F.lit(1)).alias("n"))
    rates = likeliest_rates(changing, changed)
    # With the made-up change alone the equation has a closed solution.
    never = F.log1p(F.lit(usual_days) / F.col("quiet")) / usual_days
    return pages.join(rates, F.col("lookup_key") == F.col("key"), "left").select(
        "lookup_key", "intervals", "changes", (F.lit(math.log(2)) / F.coalesce("rate", never)).alias("wait_days"), "last_fetched_at")
