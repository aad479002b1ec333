"""Keeping the rows of a large table whose ids are in a given set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faxsift.session import stage_table


def rows_with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids`` (a doc_id column, repeats allowed, null matches null)."""
    return split_by_ids(docs, ids)[0]


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: rows whose doc_id is in ``ids``, as in ``rows_with_ids``, and all others.

    Sixty-four neighbouring ids become one row with a bit each. For ids without
    large gaps the set then takes half a byte per document, so up to tens of
    millions of documents Spark can broadcast it and the texts stay where they
    are. It decides by the written size; larger sets take a shuffle join.
    """
    bits = stage_table(
        ids.groupBy(F.shiftright("doc_id", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(doc_id & 63 as int)))").alias("bits")),
        "ids",
    )
    chosen = F.expr("coalesce(shiftrightunsigned(bits, cast(doc_id & 63 as int)) & 1 = 1, true)")
    own = docs["doc_id"]
    inside = F.shiftright(own, 6).eqNullSafe(bits["word"]) & chosen
    return docs.join(bits, inside, "left_semi"), docs.join(bits, inside, "left_anti")
