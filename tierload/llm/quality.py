"""Text quality from weak labels.

Several rough labellers look for one fault or one merit each; they overlap, and say nothing of documents without it. Expectation-maximisation over the counts of vote patterns
estimates how accurate each labeller is and how likely a document with a given pattern is good. Those posterior labels train a linear
scorer on hashed word shapes, which then judges every document.
"""

from __future__ import annotations

import re
import zlib
from operator import eq
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierload.llm.common import WordTable, map_rows, read_table, sample_texts, store

BUCKETS = 1024
#: The linear scorer is fitted on about so many different texts at most, chosen by hash.
TRAINING_ROWS = 10_000
ABSTAIN = -1
#: The bucket that holds the share of words equal to the one before; shapes use the others.
REPEATS = 0
#: Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = {
    *"the of and to in is that it for was on are as with by this be at from or".split(),
    *"le la les de des du et un une en que qui dans pour par est sur au il".split(),
    *"der die das und in zu den mit von ist im für auf ein eine nicht als".split(),
    *"el los las del y que en un una por con para se no su al es".split(),
}
RUNS = re.compile(r"(.)\1+")
PLAIN = re.compile(r"[\"'(\[«¿¡]*[^\W\d_]+(?:['’-][^\W\d_]+)*[\"')\]».,;:!?]?")


class QualityModel(NamedTuple):
    weights: np.ndarray
    offset: float


def shape(word: str) -> str:
    """The kinds of characters in a word: a for lower case, A for upper case, 0 for digits, others as they are; repeats once."""
    kinds = "".join("a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c for c in word)
    return RUNS.sub(r"\1", kinds)[:12]


def word_code(chunk: bytes) -> int:
    """The bucket of a word's shape, followed by flags: plain, capitals, no letters or digits, function word."""
    word = chunk.decode("utf-8", "replace")
    letters = word.strip(".,;:!?\"'()").lower()
    flags = (
        bool(PLAIN.fullmatch(word)),
        len(word) > 2 and word.isupper(),
        not any(map(str.isalnum, word)),
        letters in FUNCTION_WORDS,
    )
    return (1 + zlib.crc32(shape(word).encode()) % (BUCKETS - 1)) << 5 | sum(f << i for i, f in enumerate(flags))


CODES = WordTable(word_code, 600_000)


def describe(text: str | None) -> tuple[list[int], np.ndarray]:
    """The labellers' votes on a whole text, and the shares of its word shapes by bucket."""
    words = (text or "").encode("utf-8", "replace").split()
    n = len(words)
    if not n:
        return [0] + [ABSTAIN] * 6, np.zeros(BUCKETS)
    codes = np.fromiter(map(CODES.__getitem__, words), "i8", n)
    plain, capitals, marks, function = [(codes >> i & 1).mean() for i in range(4)]
    repeats = sum(map(eq, words, words[1:])) / n
    votes = [
        0 if plain < 0.7 and n >= 8 else ABSTAIN,
        0 if capitals > 0.4 else ABSTAIN,
        0 if marks > 0.15 else ABSTAIN,
        0 if repeats > 0.08 and n >= 10 else ABSTAIN,
        0 if n >= 200 and function < 0.005 else ABSTAIN,
        1 if plain >= 0.9 and repeats < 0.03 and capitals <= 0.4 else ABSTAIN,
        1 if function >= 0.08 and repeats < 0.03 else ABSTAIN,
    ]
    shares = np.bincount(codes >> 5, minlength=BUCKETS) / n
    shares[REPEATS] = repeats
    return votes, shares


def combine_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that a document with each pattern of votes is good, by expectation-maximisation.

    ``patterns`` holds 1, 0 or -1 (no vote) for each labeller. At first a document with a fault counts as bad; labellers are taken as
    independent given the quality, and a vote weighs by how much more often it is given to good than to bad documents.
    """
    said = [(patterns == v).astype("f8") for v in (0, 1)]
    posterior = np.where(said[0].any(1), 0.05, 0.95)
    for _ in range(rounds):
        good, bad = counts * posterior, counts * (1 - posterior)
        log_odds = np.full(len(patterns), np.log((good.sum() + 1) / (bad.sum() + 1)))
        for v in (0, 1):
            of_good = (good @ said[v] + 0.1 + 0.9 * v) / (good.sum() + 2)
            of_bad = (bad @ said[v] + 1 - 0.9 * v) / (bad.sum() + 2)
            log_odds += said[v] @ np.log(of_good / of_bad)
        new = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        if abs(new - posterior).max() < 1e-6:
            return new
        posterior = new
    return posterior


def fit_linear(x: np.ndarray, y: np.ndarray, steps: int = 400, ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on the square roots of shares, by accelerated gradient steps."""
    used = np.flatnonzero(x.any(0))
    weights = np.zeros(x.shape[1])
    x = np.sqrt(x[:, used]).astype("f8")
    w, ahead, b, ahead_b = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0.0, 0.0
    for i in range(steps):
        error = y - 1 / (1 + np.exp(-(x @ ahead + ahead_b)))
        new, new_b = ahead + 2.0 * (x.T @ error / len(x) - ridge * ahead), ahead_b + 2.0 * error.mean()
        pull = i / (i + 3)
        ahead, ahead_b = new + pull * (new - w), new_b + pull * (new_b - b)
        w, b = new, new_b
    weights[used] = w
    return weights, float(b)


def fit_quality(docs: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from ``docs`` (text) without any given labels. The votes on all documents count; about ``max_rows`` different texts at most train the scorer."""

    def votes(texts):
        yield ["".join("01-"[v] for v in describe(t)[0]) for t in texts],

    seen = map_rows(docs.select("text"), votes, "votes string").groupBy("votes").count().collect()  # at most 3 ** 7 patterns
    if not seen:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    patterns = np.array([["01-".index(v) if v != "-" else ABSTAIN for v in r["votes"]] for r in seen])
    good = dict(zip([r["votes"] for r in seen], combine_votes(patterns, np.array([r["count"] for r in seen], "f8")).tolist()))

    def examples(texts):
        found = [describe(t) for t in texts]
        used = [np.flatnonzero(s) for _, s in found]
        yield [good.get("".join("01-"[v] for v in own), 0.5) for own, _ in found], used, [s[u] for u, (_, s) in zip(used, found)]

    sample = store(sample_texts(docs.select("text"), max_rows).distinct(), "quality-sample")
    rows = map_rows(sample, examples, "good double, buckets array<int>, shares array<double>").toPandas()
    x = np.zeros((len(rows), BUCKETS), "f4")
    for i, (buckets, shares) in enumerate(zip(rows.buckets, rows.shares)):
        x[i, buckets] = shares
    return QualityModel(*fit_linear(x, rows.good.to_numpy("f8")))


def quality_score(text: str | None, model: QualityModel) -> float:
    """From 0 (bad) to 1 (good); a text without words scores 0."""
    if not (text or "").strip():
        return 0.0
    _, shares = describe(text)
    return float(1 / (1 + np.exp(-np.clip(np.sqrt(shares) @ model.weights + model.offset, -30, 30))))


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``quality_score``, in place of one of that name."""

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series([quality_score(t, model) for t in texts], dtype="f8")

    return docs.withColumn("quality_score", score("text"))


def document_quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document and whether it is good enough to keep."""
    docs = read_table(spark, sf_dir, "documents")
    scored = with_quality(docs.select("doc_id", "text"), fit_quality(docs))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))
