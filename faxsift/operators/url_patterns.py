"""URL patterns that lead to fax numbers, as a tree of paths merged from its leaves.

Each page stands under the pattern of its whole path. Patterns with too few
pages hand them to the pattern above, so that what remains is as long as the
number of pages allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faxsift.session import stage_table


def path_parts(url: Column) -> Column:
    """The non-empty parts of a URL's path, lower-cased, with '0' for each run of digits."""
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(/[^?#]*)", 1)
    return F.filter(F.split(F.regexp_replace(F.lower(path), r"[0-9]+", "0"), "/"), lambda part: part != "")


def _pattern(parts: Column, depth: Column) -> Column:
    return F.concat(F.lit("/"), F.array_join(F.slice(parts, F.lit(1), depth), "/"))


def fax_url_patterns(pages: DataFrame, least: int = 20) -> DataFrame:
    """(pattern, pages, hits, hit_share) from one row per page with its url and whether it has a fax number (hit).

    From the longest patterns to those with one part, a pattern with fewer than
    ``least`` pages, including those it was handed, hands all of them to the pattern without
    its last part. Pages add up to the number of pages.
    """
    paths = stage_table(
        pages.select(path_parts(F.col("url")).alias("parts"), F.col("hit").cast("bigint").alias("hit"))
        .groupBy("parts").agg(F.count(F.lit(1)).alias("pages"), F.sum("hit").alias("hits")), "paths")
    # Where even all pages below a pattern are too few, none of them can stay there:
    # every page starts at its longest pattern with enough of them.
    prefixes = paths.select("parts", "pages", F.explode(F.sequence(F.lit(0), F.size("parts"))).alias("depth"))
    enough = (
        prefixes.groupBy("depth", _pattern(F.col("parts"), F.col("depth")).alias("pattern")).agg(F.sum("pages").alias("below"))
        .filter((F.col("below") >= least) | (F.col("depth") == 0)).select("depth", "pattern")
    )
    starts = (
        prefixes.withColumn("pattern", _pattern(F.col("parts"), F.col("depth"))).join(enough, ["depth", "pattern"])
        .groupBy("parts").agg(F.max("depth").alias("depth")).join(paths, "parts")
    )
    held = stage_table(
        starts.groupBy(F.slice("parts", F.lit(1), F.col("depth")).alias("parts")).agg(F.sum("pages").alias("pages"), F.sum("hits").alias("hits")),
        "patterns")
    few = (F.col("pages") < least) & (F.size("parts") > 0)
    while depth := held.filter(few).agg(F.max(F.size("parts"))).first()[0]:
        handed = few & (F.size("parts") == depth)
        held = stage_table(
            held.withColumn("parts", F.when(handed, F.slice("parts", 1, depth - 1)).otherwise(F.col("parts")))
            .groupBy("parts").agg(F.sum("pages").alias("pages"), F.sum("hits").alias("hits")), "patterns")
    return held.select(_pattern(F.col("parts"), F.size("parts")).alias("pattern"), "pages", "hits",
                       (F.col("hits") / F.col("pages")).alias("hit_share"))
