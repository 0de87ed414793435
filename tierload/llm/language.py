"""Language identification by Bayesian fusion of several kinds of evidence.

A text's word endings give a likelihood for each language of the collection, and one for any other language, in which all endings are as likely. To it come the language that the document declares, and a prior for its
host. Both are learnt by grouped aggregation over all rows: how often each declaration goes with each language, and
which languages each host, address suffix and the whole collection use, where a small host leans on its suffix and a small suffix on the whole.
"""

from __future__ import annotations

import re
import zlib
from html import unescape
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierload.llm.common import WordTable, different_texts, in_share, map_rows, read_table, store

BUCKETS = 4096
#: The text model is fitted on about so many different texts at most, in equal parts for each language, chosen by hash.
TRAINING_ROWS = 10_000
#: But with many languages, on so many of each.
TEXTS_OF_EACH = 50
#: The share of words in any text, such as names, whose endings say nothing of its language.
STRANGE_WORDS = 0.1
#: What stands for a language that the collection does not have.
UNKNOWN = "und"
#: A text counts as so many independent words at most, so that other evidence is heard.
WORDS_HEARD = 20
PRIOR_ROWS = 10.0
MIN_PROBABILITY = 0.5
#: The columns that hold what is known of a row's language.
EVIDENCE = ["text_log", "declared", "suffix", "host"]
LETTERS = re.compile(r"[^\W\d_]+")
HIDDEN = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.IGNORECASE | re.DOTALL)
DECLARED = re.compile(r"<html[^>]*?\blang\s*=\s*[\"']?([a-z]{2})", re.IGNORECASE)


class TextModel(NamedTuple):
    languages: tuple[str, ...]
    log_odds: np.ndarray  # buckets x (languages and any other language)


def ending(chunk: bytes) -> int:
    """The bucket of a word's last three letters; 0 for what has no letters."""
    words = LETTERS.findall(chunk.decode("utf-8", "replace").lower())
    return 1 + zlib.crc32(words[-1][-3:].encode()) % (BUCKETS - 1) if words else 0


ENDINGS = WordTable(ending)


def endings(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8", "replace").split()
    found = np.fromiter(map(ENDINGS.__getitem__, words), "i8", len(words))
    return found[found > 0]


def fit_text_model(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> TextModel:
    """Word endings by language from about ``max_rows`` different texts of (text, lang); rows without a language are ignored.

    Every language of the table is known, however rare. A language gives endings that it has not shown as much weight as it has shown
    different ones.
    """

    def count(languages, texts):
        for language, text in zip(languages, texts):
            buckets, n = np.unique(endings(text), return_counts=True)
            yield [language] * len(buckets), buckets, np.minimum(n, 20)

    rows = labelled.where("lang is not null").select("lang", "text")
    texts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(different_texts().alias("n")).collect()}
    if not texts:
        return TextModel((UNKNOWN,), np.repeat([[0.0, -1.0]], BUCKETS, 0))
    languages = tuple(sorted(texts))
    part = max(TEXTS_OF_EACH, max_rows // len(languages))
    shares = F.create_map(*(F.lit(x) for language, n in texts.items() for x in (language, part / n)))
    sample = rows.where(in_share(shares[F.col("lang")])).distinct()
    table = np.zeros((BUCKETS, len(languages)))
    for r in map_rows(sample, count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect():
        table[r["bucket"], languages.index(r["lang"])] += r["n"]
    different = np.maximum((table > 0).sum(0), 1)
    likely = (table + different / BUCKETS) / (table.sum(0) + different)
    likely = (1 - STRANGE_WORDS) * likely + STRANGE_WORDS / BUCKETS
    return TextModel(languages, np.log(np.column_stack([likely, np.full(BUCKETS, 1 / BUCKETS)])))


def text_evidence(text: str | None, model: TextModel) -> list[float]:
    """The log-likelihood of the text in each language and in any other, up to a constant; all 0 for a text without words."""
    found = endings(text)
    if not len(found):
        return [0.0] * model.log_odds.shape[1]
    total = model.log_odds[found].sum(0) * min(1.0, WORDS_HEARD / len(found))
    return (total - total.max()).tolist()


def evidence_of(model: TextModel) -> Column:
    @F.pandas_udf("array<double>")
    def evidence(texts):
        import pandas as pd

        return pd.Series([text_evidence(t, model) for t in texts])

    return evidence("text")


def probabilities(log: Column) -> Column:
    """An array of log-probabilities, up to a constant, as probabilities."""
    top = F.array_max(log)
    odds = F.transform(log, lambda x: F.exp(x - top))
    return F.transform(odds, lambda x: x / F.aggregate(odds, F.lit(0.0), lambda a, b: a + b))


def usage(rows: DataFrame, by: list[str], size: int) -> DataFrame:
    """For each value of ``by`` the expected number of its rows in each of ``size`` languages, as an array."""
    counts = [F.sum(F.col("share")[i]) for i in range(size)]
    return rows.groupBy(*by).agg(F.array(*counts).alias("used"))


def blend(used: Column, wider: Column) -> Column:
    """Shares of languages from counts that lean on wider shares as on ``PRIOR_ROWS`` further rows."""
    total = F.aggregate(used, F.lit(PRIOR_ROWS), lambda a, b: a + b)
    return F.zip_with(used, wider, lambda n, p: (n + PRIOR_ROWS * p) / total)


def identify_languages(evidence: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """``evidence`` plus ``language``, ``probability`` and ``kept``; an empty table gives an empty result.

    It needs columns text_log (array from ``text_evidence``), declared, suffix and host; null or unknown values are evidence of their own kind
    for declarations and say nothing for hosts beyond what all such rows say. Rows in none of ``languages`` with a probability of at least
    one half, and rows without words, are not kept. ``language`` is "und" where another language is the most likely.
    """
    size = len(languages) + 1
    others = [c for c in evidence.columns if c not in EVIDENCE]
    known = evidence.select(F.struct(F.lit(0), *others).alias("row"), *EVIDENCE, probabilities(F.col("text_log")).alias("share"))
    known = known.withColumn("declared", F.when(F.lower("declared").isin(*languages), F.lower("declared")).otherwise("other"))
    known = known.withColumn("suffix", F.coalesce("suffix", F.lit(""))).withColumn("host", F.coalesce("host", F.lit("")))
    grouped = store(usage(known, ["declared", "suffix", "host"], size), "language-use")

    def summed(by: list[str], name: str) -> DataFrame:
        return grouped.groupBy(*by).agg(F.array(*(F.sum(F.col("used")[i]) for i in range(size))).alias(name))

    whole = [n or 0.0 for n in summed([], "all_used").first()["all_used"]]
    rows = sum(whole)
    overall = [(n + 1) / (rows + size) for n in whole]
    by_suffix = summed(["suffix"], "used").select("suffix", blend(F.col("used"), F.array(*map(F.lit, overall))).alias("wider"))
    by_host = summed(["suffix", "host"], "used").join(by_suffix, "suffix").select("suffix", "host", blend(F.col("used"), F.col("wider")).alias("prior"))
    # How likely each language's rows are to declare each value: at most one row per language and one for the rest.
    declared = {r["declared"]: r["used"] for r in summed(["declared"], "used").collect()}
    says = {d: [float(np.log((declared.get(d, [0.0] * size)[i] + 1) / (whole[i] + size))) for i in range(size)] for d in (*languages, "other")}
    said = F.coalesce(*(F.when(F.col("declared") == d, F.array(*map(F.lit, logs))) for d, logs in says.items()))

    joined = known.join(by_host, ["suffix", "host"], "left")
    log = F.zip_with(F.zip_with("text_log", said, lambda a, b: a + b), F.transform("prior", lambda x: F.log(x)), lambda a, b: a + b)
    joined = joined.withColumn("posterior", probabilities(log))
    best = F.array_max("posterior")
    position = F.array_position("posterior", best).cast("int")
    heard = F.array_min("text_log") < 0
    return joined.select(
        *(F.col(c) if c in EVIDENCE else F.col("row")[c].alias(c) for c in evidence.columns),
        F.element_at(F.array(*map(F.lit, (*languages, UNKNOWN))), position).alias("language"),
        best.alias("probability"),
        (heard & (best >= MIN_PROBABILITY) & (position <= len(languages))).alias("kept"),
    )


def page_text(html: str | None) -> str:
    """What a reader sees of a page, roughly: no tags, scripts, styles or comments."""
    return unescape(HIDDEN.sub(" ", html or ""))


def page_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """Rows (page_id, text_log, declared, suffix, host) from pages (page_id, url, html)."""

    def run(page_ids, urls, htmls):
        hosts = [re.match(r"[^:/?#]*://([^/?#:]*)", u or "") for u in urls]
        hosts = [m.group(1).lower() if m else None for m in hosts]
        declared = [m.group(1).lower() if (m := DECLARED.search(h or "")) else None for h in htmls]
        yield page_ids, [text_evidence(page_text(h), model) for h in htmls], declared, [h and h.rpartition(".")[2] for h in hosts], hosts

    return map_rows(pages.select("page_id", "url", "html"), run, "page_id long, text_log array<double>, declared string, suffix string, host string")


def document_evidence(docs: DataFrame, model: TextModel) -> DataFrame:
    """``docs`` (text, lang, source) with text_log, declared, suffix and host set; the source takes the place of the host."""
    return docs.withColumns({"text_log": evidence_of(model), "declared": F.col("lang"), "suffix": F.lit(None).cast("string"), "host": F.col("source")})


def language_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document and of every web page; doc_id is null for pages, page_id for documents."""
    docs = read_table(spark, sf_dir, "documents")
    pages = read_table(spark, sf_dir, "pages")
    model = fit_text_model(docs)
    documents = document_evidence(docs.select("doc_id", "text", "lang", "source"), model)
    documents = documents.select("doc_id", F.lit(None).cast("long").alias("page_id"), *EVIDENCE)
    evidence = documents.unionByName(page_evidence(pages, model).withColumn("doc_id", F.lit(None).cast("long")))
    return identify_languages(store(evidence, "language-evidence"), model.languages).select("doc_id", "page_id", "language", "probability", "kept")
