"""What the corpus scorers learn from when a table is larger than their samples; every text here is made up for the test."""

import pytest
from pyspark.sql import functions as F

from tests.llm.test_text_operators import prose
from tierload.llm import language, quality, toxicity

ENGLISH = "the thing was bringing nothing to the king and the morning was singing"
GERMAN = "die Zeitung und die Meinung der Wohnung sind nicht die Hoffnung der Leute"


def test_rare_languages_are_known(spark):
    rows = [("en", f"{ENGLISH} {i}") for i in range(3000)] + [("de", GERMAN)]
    model = language.fit_text_model(spark.createDataFrame(rows, "lang string, text string"), max_rows=20)
    assert model.languages == ("de", "en")
    assert language.text_evidence(GERMAN, model)[0] == 0


def test_texts_in_other_languages_go_and_short_ones_stay(spark):
    polish = "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw"
    letters = "xkq wvzj pqlm zzrt bnmk qwpo tyxz vbnq lkjh gfds"
    texts = [*((ENGLISH, "en"), (GERMAN, "de")) * 20, (polish, "en"), (letters, "de"), ("the king", "en"), ("die Wohnung", "de"), ("the king Xerxes", "en")]
    table = spark.createDataFrame([(i, t, lang, "s") for i, (t, lang) in enumerate(texts)], "doc_id long, text string, lang string, source string")
    model = language.fit_text_model(table.where("doc_id < 40"))
    found = {r.doc_id: r for r in language.identify_languages(language.document_evidence(table, model), model.languages).collect()}
    assert [(found[i].language, found[i].kept) for i in range(40, 45)] == [("und", False), ("und", False), ("en", True), ("de", True), ("en", True)]


@pytest.fixture(scope="module")
def early(spark):
    """The text among many whose hash is the smallest."""
    texts = spark.range(5000).select(F.concat(F.lit("And and and and and and and and and and "), "id").alias("text"))
    return texts.orderBy(F.xxhash64("text")).first().text


def test_a_text_with_many_copies_does_not_fill_the_samples(spark, early):
    good = [f"The {prose(i, 9)} of the {prose(i + 50, 9)}, and it is so." for i in range(60)]
    bad = [" ".join(f"{w}$$$" for w in prose(i, 40).split()) for i in range(20)]
    table = spark.createDataFrame([(t,) for t in [*good, *bad, *[early] * 200]], "text string")
    model = quality.fit_quality(table, max_rows=100)
    assert min(quality.quality_score(t, model) for t in good) >= 0.5 > max(quality.quality_score(t, model) for t in bad)

    rows = [(int(i % 4 == 0), f"{prose(i)} {'blarg vexil' if i % 4 == 0 else 'fine'}") for i in range(120)] + [(0, early)] * 200
    taught = toxicity.fit_toxicity(spark.createDataFrame(rows, "toxic int, text string"), max_rows=150)
    assert toxicity.toxicity(f"{prose(5000)} vexil blarg", taught)[0] >= 0.5

    rows = [("en", early)] * 200 + [("en", ENGLISH), ("de", GERMAN)]
    model = language.fit_text_model(spark.createDataFrame(rows, "lang string, text string"), max_rows=100)
    assert language.text_evidence(ENGLISH, model)[1] == 0 and language.text_evidence(GERMAN, model)[0] == 0
