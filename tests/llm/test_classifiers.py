"""Learned operators on held-out texts, and main texts of made-up pages."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from faxsift.llm import article_text, language_id, quality, queries, toxicity
from faxsift.llm.article_text import extract_articles, main_text
from faxsift.llm.ngrams import hashed_ngrams, text_blocks

SOUNDS = {"aa": ["ka", "lo", "mi", "vo"], "bb": ["sch", "tz", "ung", "ein"], "cc": ["ção", "lh", "nha", "ei"]}


def prose(rng, sounds, n):
    return " ".join("".join(rng.choices(sounds, k=3)) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def labelled(spark):
    """Three invented languages; toxic texts hold an invented insult."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        lang = rng.choice(list(SOUNDS))
        toxic = rng.random() < 0.3
        text = prose(rng, SOUNDS[lang], rng.choice([8, 60]))
        rows.append((i, text + " Zorgblat" * toxic + " " + prose(rng, SOUNDS[lang], 5), lang, int(toxic)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")


def test_languages_of_unseen_texts(spark, labelled):
    model = language_id.train(labelled.filter("doc_id % 4 != 2"))
    found = labelled.filter("doc_id % 4 = 2").select("lang", language_id.language_column(spark, F.col("text"), model).alias("p"))
    rows = found.collect()
    assert sum(r["p"]["lang"] == r["lang"] for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r["p"]["score"] <= 1 for r in rows)


def test_texts_without_letters_have_no_language(spark, labelled, no_docs):
    odd = spark.createDataFrame([(None,), ("",), ("12 %!\n",), ("\U0001f600",)], "text string")
    for model in (language_id.train(labelled), language_id.train(no_docs)):
        found = odd.select(language_id.language_column(spark, F.col("text"), model).alias("p")).collect()
        assert {tuple(r["p"]) for r in found} == {("und", 0.0)}


def test_language_scores_are_those_of_a_direct_count(spark, monkeypatch):
    """Many languages and small steps give the posterior that plain counting gives."""
    rng = random.Random(6)
    rows = [(f"l{i % 150:04}", prose(rng, SOUNDS["aa"], 2)) for i in range(170)] + [(None, "x"), ("l0000", None)]
    monkeypatch.setattr(language_id, "WEIGHTS_PER_STEP", 50_000)
    model = language_id.train(spark.createDataFrame(rows, "lang string, text string"))
    assert len(model.languages) == 150

    def buckets(text):
        (points, _, _), = text_blocks([text.lower()], 2)
        return [b for each in hashed_ngrams(points, language_id.ORDERS, language_id.BUCKET_BITS) for b in each[points > 0]]

    chosen = ["l0000", "l0001", "l0149"]
    counts = {lang: Counter(b for name, text in rows if name == lang and text for b in buckets(text)) for lang in chosen}
    texts = ["kalomi vo", rows[1][1]]
    _, scores = language_id.predict_texts(model, texts)
    assert all(0 < s <= 1 for s in scores)
    for lang, count in counts.items():
        total = sum(count.values()) + 0.5 * 2 ** 16
        at = model.languages.index(lang)
        assert np.allclose(model.weights[buckets(texts[0]), at], [np.log((count[b] + 0.5) / total) for b in buckets(texts[0])])
        assert model.prior[at] == np.log(sum(name == lang and text is not None for name, text in rows))
    full = model.prior + sum(model.weights[b].astype(float) for b in buckets(texts[1]))
    assert np.isclose(scores[1], 1 / np.exp(full - full.max()).sum())


def test_toxicity_of_unseen_texts(spark, labelled):
    model = toxicity.learn_toxicity(labelled, labelled.filter("doc_id % 4 != 2").select("doc_id", "toxic"))
    rows = labelled.filter("doc_id % 4 = 2").select("toxic", toxicity.toxicity_column(spark, F.col("text"), model).alias("s")).collect()
    assert sum((r["s"] >= 0.3) == r["toxic"] for r in rows) >= 0.97 * len(rows)


def test_toxicity_weighs_ngrams_by_direct_counts(spark, monkeypatch):
    """With equal learned weights, a score is the sum of the log-count ratios of the n-grams that a text contains."""
    monkeypatch.setattr(toxicity, "fit_logistic", lambda rows, target, weight, n, **_: (np.ones(n), 0.25))
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(["kalo", "mivo", "loka"] + ["zorg"] * (i % 3 == 0), k=4)), int(i % 3 == 0)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))

    def buckets(text):
        (points, _, _), = text_blocks([f" {text} "], 5)
        return {int(b) for each in hashed_ngrams(points, toxicity.ORDERS, toxicity.BUCKET_BITS) for b in each[points > 0]}

    found = [Counter(b for _, text, toxic in rows if toxic == label for b in buckets(text)) for label in (0, 1)]
    ratio = {b: np.log((found[1][b] + 1) / 22) - np.log((found[0][b] + 1) / 42) for b in found[0] | found[1] if found[0][b] + found[1][b] >= 5}
    assert len(ratio) < toxicity.FEATURES
    texts = ["kalo zorg", "Mivo  LOKA kalo", "", None]
    want = [1 / (1 + np.exp(-0.25 - sum(ratio.get(b, 0) for b in buckets(t)))) for t in ("kalo zorg", "mivo loka kalo", "", "")]
    assert model.score(texts) == pytest.approx(want)
    assert want[0] > 0.5 > want[1]


def test_one_round_of_the_accuracy_model():
    """Three labellers over 10 texts, worked out one labeller and one class at a time."""
    patterns, counts = [(1, 1, 0), (-1, 1, 1), (-1, -1, 0)], [6, 3, 1]
    good = [0.9 * 0.3 ** votes.count(-1) for votes in patterns]
    likely = []
    for share, assumed in (([1 - g for g in good], 0.3), (good, 0.005)):
        class_size = sum(s * n for s, n in zip(share, counts))
        chance = [class_size + 1] * 3
        for k in range(3):
            said = {v: sum(s * n for s, n, votes in zip(share, counts, patterns) if votes[k] == v) for v in (-1, 1)}
            bad = (said[-1] + assumed * 0.5) / (said[-1] + said[1] + 0.5)
            chance = [c * {-1: bad, 1: 1 - bad, 0: 1}[votes[k]] for c, votes in zip(chance, patterns)]
        likely.append(chance)
    want = [g / (b + g) for b, g in zip(*likely)]
    assert quality.label_model(np.array(patterns), np.array(counts), rounds=1) == pytest.approx(want)


def test_toxicity_without_labels(spark, docs, no_docs):
    none = spark.createDataFrame([(1, None), (None, 1), (2, 0)], "doc_id bigint, toxic int")
    assert toxicity.learn_toxicity(docs, none) is None
    assert toxicity.learn_toxicity(no_docs, none) is None


def test_quality_tells_prose_from_junk(spark):
    """Junk invented for the test: symbols, shouting, repeated words, fragments."""
    rng = random.Random(9)
    rows = []
    for i in range(400):
        text = "\n".join(prose(rng, SOUNDS["aa"], 12) for _ in range(6))
        if i % 5 == 0:
            text = [text.replace(" ", "%%% "), text.upper().replace(" ", "!! "), " ".join(w for w in text.split() for _ in range(9))][i // 5 % 3]
        rows.append((i, text))
    rows += [(None, None), (900, ""), (901, " ")]
    got = quality.score_quality(spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("score", F.lit(1))).collect()
    assert len(got) == len(rows)
    known = [r for r in got if r["doc_id"] is not None and r["doc_id"] < 400]
    assert sum(r["good"] == (r["doc_id"] % 5 != 0) for r in known) >= 0.97 * len(known)
    assert all(0 <= r["score"] <= 1 and 0 <= r["weak_label"] <= 1 for r in got)


@pytest.fixture
def learned_from(monkeypatch):
    """How many texts each model was fitted to."""
    sizes = []
    for module in (quality, toxicity):
        def fit(rows, target, *rest, real=module.fit_logistic, **options):
            sizes.append(len(target))
            return real(rows, target, *rest, **options)
        monkeypatch.setattr(module, "fit_logistic", fit)
    return sizes


def test_an_id_on_many_rows_gives_one_toxicity_text(spark, labelled, learned_from):
    labels = labelled.filter("doc_id < 40").select("doc_id", "toxic")
    many = spark.range(500).selectExpr("0L AS doc_id", "concat('text ', id) AS text")
    toxicity.learn_toxicity(labelled.select("doc_id", "text").unionByName(many), labels)
    assert learned_from == [40]


def test_repeated_and_missing_ids_do_not_swell_the_quality_sample(spark, learned_from, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_TEXTS", 100)
    docs = spark.range(1500).selectExpr(
        "CASE WHEN id < 500 THEN id WHEN id < 1000 THEN 7 END AS doc_id", "concat('Some text ', if(id < 1250, id, 0)) AS text")
    quality.learn_quality(docs)
    assert 60 <= learned_from[0] <= 140


def test_quality_of_nothing(no_docs):
    assert quality.score_quality(no_docs).count() == 0


def test_scores_agree_with_stored_labels(spark, tiny, small):
    labels = spark.read.parquet(os.path.join(small, "labels.parquet"))
    scored = queries.text_quality(spark, small).join(labels, "doc_id")
    assert scored.filter(F.col("good") == (F.col("quality") == 1)).count() >= 0.9 * scored.count()
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    named = queries.document_languages(spark, small).join(docs, "doc_id").filter("held_out")
    assert named.filter("lang_pred = lang").count() >= 0.98 * named.count()


PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var a = "</p><p>no";</script></head>
<body class="has-sidebar"><div id="header"><a href="/">Home</a> The site for everything</div>
<nav><ul><li><a>News</a><li><a>Sport</a></ul></nav>
<div class="cookie-notice">This site stores cookies, and you may refuse them all if you like to.</div>
<div class="text">%s</div>
<div class="sidebar"><p>Most read this week: a long list of other stories that nobody asked for.</p></div>
<div id="comments"><p>I read all of this and would like everybody to know what I think.</p></div>
<form><label>Your address</label><input></form><footer>&copy; Company</footer></body></html>"""
BODY = """<h1>A &lt;title&gt;</h1><p>The first paragraph is long enough to count as text, with <a href="x">a link</a>
   and a line&nbsp;break &amp; more.<p>Short.</p><div class="ad-box">Buy this now, it is the best thing that you can buy!</div>
<p>The second paragraph is also long enough to be seen as part of the story here.</p>"""
TEXT = ("A <title>\n\nThe first paragraph is long enough to count as text, with a link and a line break & more.\n\nShort.\n\n"
        "The second paragraph is also long enough to be seen as part of the story here.")


def test_main_text_without_and_with_an_article_element():
    assert main_text(PAGE % BODY) == TEXT
    assert main_text(PAGE % f"<article>{BODY}<p>End</p></article>") == TEXT + "\n\nEnd"


@pytest.mark.parametrize("box", ["<main>%s</main>", '<div class="content">%s</div>', "<div>%s</div>"])
def test_an_advert_inside_the_article_cuts_nothing_off(box):
    long, closing = ["A sentence of the story. " * 40] * 3, ["The closing words of the story. " * 8] * 2
    parts = ["".join(f"<p>{p}</p>\n" for p in some) for some in (long, closing)]
    page = f"<body>{box % '<div class=ad>Buy this now!</div>'.join(parts)}<div>Imprint</div></body>"
    assert main_text(page) == "\n\n".join(p.strip() for p in long + closing)


def test_a_short_title_above_a_share_bar_stays():
    page = "<main><h1>Title</h1><p>A lead.</p><div class='share'>Share this</div>%s</main><p>Imprint</p>" % ("<p>%s</p>" % ("Text. " * 99) * 3)
    assert main_text(page).split("\n\n") == ["Title", "A lead."] + [("Text. " * 99).strip()] * 3


@pytest.mark.parametrize("box", [
    'article class="post category-social"', 'article class="category-social"', 'div class="post tag-search"',
    'div class="content sidebar-right"', 'div class="page sidebar-right"'])
def test_a_topic_or_layout_in_a_name_does_not_hide_the_article(box):
    story = ["The story begins here. " * 9, "It ends here. " * 9]
    page = f"""<body><nav>Menu</nav><{box}>{''.join(f'<p>{p}</p>' for p in story)}<div class="ad-box">Buy this now!</div></{box.split()[0]}>
<div class="comments-area">{'<article class="comment-body"><p>I have read it.</p></article>' * 2}</div></body>"""
    assert main_text(page) == "\n\n".join(p.strip() for p in story)
    assert main_text(f'<div id="sticky-footer">{page}</div>') == main_text(page)


def test_long_comments_and_teasers_do_not_replace_the_article():
    story, other = "The story in full. " * 9, "<p>%s</p>" % ("Somebody else's words. " * 30)
    for aside in ('div class="comment-list"', 'div class="sidebar"', 'article class="comment"', 'div class="site-footer"'):
        assert main_text(f"<div class='content'><p>{story}</p></div><{aside}>{other}</{aside.split()[0]}>") == story.strip()
    assert main_text(f"<div class='content'>{other}</div><article class='teaser-card'>{story}</article>") == other[3:-4].strip()


def test_odd_pages(spark):
    rows = [(1, "u", None, ""), (2, "u", "", ""), (3, None, "plain &eacute; text", "plain é text"), (None, "u", "<p>a<br>b <", "a b <"),
            (5, "u", "<nav>menu<article><p>Body</article>", "Body"), (5, "u", "<p>a <![foo[x]]> b</p><p cla", "a b"),
            (6, "u", "<li>" * 30_000 + "x", "x"), (7, "u", "<nav>only a menu</nav>", "")]
    pages = spark.createDataFrame([(*r[:3], "extra") for r in rows], "page_id bigint, url string, html string, text string")
    got = sorted((tuple(r) for r in extract_articles(pages).collect()), key=repr)
    assert got == sorted(((i, u, t, len(t)) for i, u, _, t in rows), key=repr)


LONG = "<p>" + "Long text about the school and its people. " * 6 + "</p>"


@pytest.mark.parametrize("page, blocks", [
    ("<div>Site</div><div><h2>Opening hours</h2><p>We open at nine.</p><ul><li><a>One</a><li><a>Two</a></ul>" + LONG + "</div>",
     ["Opening hours", "We open at nine.", LONG]),
    ("<table><tr><td>" + LONG + "</td></tr> <tr><td><p>Short one.</p></td></tr><tr><td>" + LONG + "</td></tr></table>",
     [LONG, "Short one.", LONG]),
    ("<article>" + LONG + "<section id='search'><p>Find it</p></section><div id='comments-on-the-budget'>Money</div></article>",
     [LONG, "Find it", "Money"]),
])
def test_short_blocks_of_the_article_stay(page, blocks):
    """Invented pages."""
    assert main_text(page) == "\n\n".join(b.replace("<p>", "").replace("</p>", "").strip() for b in blocks)


@pytest.mark.parametrize("page", [PAGE % BODY, f"<article>{BODY}</article>", f"<main>{BODY}</main>"])
def test_window_sums_decide_on_every_page(page, monkeypatch):
    assert main_text(page)
    monkeypatch.setattr(article_text, "text_stretches", lambda weights, least: [])
    assert main_text(page) == ""


def test_articles_of_no_pages(spark):
    assert extract_articles(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
