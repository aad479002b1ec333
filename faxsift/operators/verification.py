"""Measuring found numbers against hand checks, and learning from them."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faxsift.functions.text import digits_of, distinct_words
from faxsift.session import stage_table


def checked_pairs(verifications: DataFrame) -> DataFrame:
    """(roster_id, digits, kind): the latest check per site and number."""
    v = verifications.select(
        "roster_id", digits_of(F.col("number")).alias("digits"),
        F.lower(F.trim("kind")).alias("kind"), "verified_at", "verification_id",
    )
    latest = v.groupBy("roster_id", "digits").agg(
        F.max_by("kind", F.struct("verified_at", "verification_id")).alias("kind")
    )
    return latest


def verification_eval(site_faxes: DataFrame, roster: DataFrame, verifications: DataFrame) -> DataFrame:
    checked = checked_pairs(verifications)
    reported = site_faxes.select("roster_id", "digits").distinct().withColumn("reported", F.lit(True))
    j = reported.join(checked, ["roster_id", "digits"], "full_outer")
    j = j.join(roster.select("roster_id", "list_name"), "roster_id", "inner")
    rep = F.coalesce(F.col("reported"), F.lit(False))
    per = j.groupBy("list_name").agg(
        F.count_if(rep & (F.col("kind") == "fax")).alias("true_fax"),
        F.count_if(rep & F.col("kind").isNotNull() & (F.col("kind") != "fax")).alias("wrong_kind"),
        F.count_if(rep & F.col("kind").isNull()).alias("unchecked"),
        F.count_if(~rep & (F.col("kind") == "fax")).alias("missed"),
    )
    lists = roster.select("list_name").distinct()
    per = lists.join(per, "list_name", "left").select(
        "list_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("true_fax", "wrong_kind", "unchecked", "missed")]
    )
    div1 = F.col("true_fax") + F.col("wrong_kind")
    div2 = F.col("true_fax") + F.col("missed")
    return per.withColumn("precision", F.when(div1 > 0, F.col("true_fax") / div1)).withColumn(
        "recall", F.when(div2 > 0, F.col("true_fax") / div2)
    )


def verified_fax_lookup(contact_numbers: DataFrame, verifications: DataFrame) -> DataFrame:
    v = verifications.filter(F.lower(F.trim("kind")) == "fax").select(
        "verification_id", "roster_id", digits_of(F.col("number")).alias("digits")
    )
    c = contact_numbers.select("roster_id", "digits", "accepted", "page_rank", "url", "score")
    j = v.join(c, ["roster_id", "digits"], "left")
    return j.select(
        "verification_id", "roster_id", "digits",
        F.col("page_rank").isNotNull().alias("found"),
        F.coalesce("accepted", F.lit(False)).alias("accepted"),
        "page_rank", "url", "score",
    )


def score_precision(contact_numbers: DataFrame, verifications: DataFrame) -> DataFrame:
    j = contact_numbers.join(checked_pairs(verifications), ["roster_id", "digits"], "inner")
    return j.groupBy("score", "accepted").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("kind") == "fax").alias("fax"),
        F.count_if(F.col("kind") == "voice").alias("voice"),
        F.count_if(~F.col("kind").isin("fax", "voice")).alias("other"),
    ).withColumn("fax_share", F.col("fax") / F.col("checked"))


FEATURES = (
    "near_label", "wide_label", "accepted", "on_homepage", "leading_one",
    "parenthesised", "dotted", "phone_word", "label_before", "page_rank",
)


def number_features(contact_numbers: DataFrame) -> DataFrame:
    """Numeric features of a found number from its score, place and context."""
    ctx = F.lower(F.col("context"))
    num = F.col("number")
    # Context text before the number's first occurrence in it.
    before = F.expr("substring(lower(context), 1, greatest(instr(lower(context), lower(number)) - 1, 0))")
    return contact_numbers.select(
        "roster_id", "digits", "number",
        (F.col("score") >= 11).cast("double").alias("near_label"),
        F.col("score").isin(6, 16).cast("double").alias("wide_label"),
        F.col("accepted").cast("double").alias("accepted"),
        (F.col("page_rank") == 0).cast("double").alias("on_homepage"),
        (F.length("digits") == 11).cast("double").alias("leading_one"),
        num.contains("(").cast("double").alias("parenthesised"),
        num.contains(".").cast("double").alias("dotted"),
        ctx.rlike(r"phone|tel\b|call|voice|main").cast("double").alias("phone_word"),
        before.rlike(r"(fax|facsimile)[^0-9]{0,12}$").cast("double").alias("label_before"),
        F.col("page_rank").cast("double").alias("page_rank"),
    )


def fax_number_classifier(contact_numbers: DataFrame, verifications: DataFrame, seed: int = 7) -> DataFrame:
    """Score every found number's chance of being a fax line.

    A logistic regression (Spark ML, trained on the executors) learns from
    numbers a person checked as fax or voice. Output per (roster_id,
    digits): the probability, the predicted label, the checked kind when
    there is one, and whether the row was held out of training (a fifth of
    checked rows, by a hash of the key) so accuracy can be read off it.
    """
    feats = number_features(contact_numbers)
    feats = feats.select(
        "roster_id", "digits", "number", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FEATURES]
    )
    checked = checked_pairs(verifications).filter(F.col("kind").isin("fax", "voice"))
    rows = feats.join(checked, ["roster_id", "digits"], "left")
    holdout = (F.abs(F.xxhash64("roster_id", "digits", F.lit(seed))) % 5) == 0
    rows = rows.withColumn("label", F.when(F.col("kind") == "fax", 1.0).when(F.col("kind") == "voice", 0.0))
    rows = rows.withColumn("held_out", F.col("label").isNotNull() & holdout)
    # Training reads its rows once per iteration: write them once instead of
    # recomputing the crawl each time.
    assembled = stage_table(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows), "classifier_rows"
    )
    train = assembled.filter(F.col("label").isNotNull() & ~F.col("held_out"))
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(train)
    scored = model.transform(assembled)
    return scored.select(
        "roster_id", "digits", "number",
        vector_to_array("probability")[1].alias("fax_probability"),
        (F.col("prediction") == 1.0).alias("predicted_fax"),
        "kind", "held_out",
    )


def voice_fax_conflicts(site_faxes: DataFrame, contact_numbers: DataFrame, verifications: DataFrame) -> DataFrame:
    """Numbers one site reports as fax and a check at another site found to be a voice line.

    (digits, side, roster_id, url), side 'fax' for reporting sites and 'voice'
    for checked ones. A site is in conflict when the number's other side has a
    site besides itself, which two counts per number tell; no pairs are formed.
    """
    pair = ["digits", "roster_id"]
    fax = site_faxes.groupBy(*pair).agg(F.min_by("url", "fax_pos").alias("url"))
    voice = checked_pairs(verifications).filter("kind = 'voice'").select(*pair)
    sides = (
        fax.select(*pair, F.lit(1).alias("fax"), F.lit(0).alias("voice"))
        .unionByName(voice.select(*pair, F.lit(0).alias("fax"), F.lit(1).alias("voice")))
        .groupBy(*pair).agg(F.max("fax").alias("fax"), F.max("voice").alias("voice"))
    )
    totals = sides.groupBy("digits").agg(F.sum("fax").alias("all_fax"), F.sum("voice").alias("all_voice"))
    known = sides.join(totals.filter("all_fax > 0 AND all_voice > 0"), "digits")
    reporting = known.filter("fax = 1 AND all_voice > voice").select(*pair).join(fax, pair)
    checked = known.filter("voice = 1 AND all_fax > fax").select(*pair).join(contact_numbers.select(*pair, "url"), pair, "left")
    return reporting.withColumn("side", F.lit("fax")).unionByName(checked.withColumn("side", F.lit("voice"))).select(
        "digits", "side", "roster_id", "url")


def label_word_evidence(contact_numbers: DataFrame, verifications: DataFrame) -> DataFrame:
    """(word, fax, voice, fax_share): how often each word stands near checked fax and voice numbers.

    A word counts once per number. A word cut off by the end of the context
    counts as it stands. High shares suggest further labels for fax numbers.
    """
    checked = checked_pairs(verifications).filter(F.col("kind").isin("fax", "voice"))
    near = contact_numbers.join(checked, ["roster_id", "digits"]).select("kind", F.explode(distinct_words(F.col("context"))).alias("word"))
    return near.groupBy("word").agg(
        F.count_if(F.col("kind") == "fax").alias("fax"), F.count_if(F.col("kind") == "voice").alias("voice"),
    ).withColumn("fax_share", F.col("fax") / (F.col("fax") + F.col("voice")))
