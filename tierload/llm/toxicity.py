"""Toxic passages as maximum-scoring segments of a text.

Words and word beginnings that labelled toxic documents use more often than others form a lexicon; each entry scores its log-odds under a
Dirichlet prior taken from all labelled documents, every other word a small negative amount. A linear scan
finds all maximal-scoring segments of a text. The best one is set against the extreme-value distribution of the best segment
that a clean text of the same length reaches by chance, and a logistic fit turns that into a score from 0 to 1.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierload.llm.common import WordTable, map_rows, read_table, sample_texts, store

#: The model is fitted on about so many different labelled texts at most, chosen by hash.
TRAINING_ROWS = 20_000
PREFIXES = (4, 5, 6)
#: Log-likelihood ratio that an entry of the lexicon needs: about six toxic documents that hold it and no clean one.
EVIDENCE = 26.0
PRIOR_DOCUMENTS = 20.0
OTHER_WORD = -0.1
#: Stands for the best segment of a text that has none, however short it is.
NOTHING_FOUND = -10.0
LETTERS = re.compile(r"[^\W\d_]+")


class Segment(NamedTuple):
    """Words ``start`` up to ``end`` (not included) of the white-space separated text."""

    start: int
    end: int
    score: float


class ToxicityModel(NamedTuple):
    lexicon: tuple[tuple[str, float], ...]
    decay: float
    slope: float
    offset: float


def word_features(chunk: str) -> set[str]:
    """Each word of the chunk, and its beginnings with a hyphen."""
    words = LETTERS.findall(chunk.lower())
    return {*words} | {f"{w[:k]}-" for w in words for k in PREFIXES if len(w) > k}


@lru_cache(maxsize=2)
def word_scores(lexicon: tuple[tuple[str, float], ...]) -> WordTable:
    known = dict(lexicon)
    return WordTable(lambda chunk: max((known.get(f, 0.0) for f in word_features(chunk.decode("utf-8", "replace"))), default=0.0))


def segments(text: str | None, lexicon: tuple[tuple[str, float], ...]) -> tuple[int, list[Segment]]:
    """The number of words and all maximal-scoring segments, in order; linear in the text's length."""
    words = (text or "").encode("utf-8", "replace").split()
    scores = np.fromiter(map(word_scores(lexicon).__getitem__, words), "f8", len(words))
    # Each candidate: start, end, total score before it and up to its end.
    found: list[tuple[int, int, float, float]] = []
    total, last = 0.0, 0
    for i in np.flatnonzero(scores).tolist():
        before = total + OTHER_WORD * (i - last)
        total, last = before + float(scores[i]), i + 1
        new = (i, i + 1, before, total)
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j -= 1
            if j < 0 or found[j][3] >= new[3]:
                break
            new = (found[j][0], new[1], found[j][2], new[3])
            del found[j:]
        found.append(new)
    return len(words), [Segment(a, b, high - low) for a, b, low, high in found]


def surprise(words: int, best: float, decay: float) -> float:
    """How far the best segment exceeds what chance gives in a text of so many words, on the scale of the extreme-value distribution."""
    return decay * best - math.log(words + 1) if best > 0 else NOTHING_FOUND


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and offset by Newton's method; the ridge keeps them finite where the classes are separable."""
    centre, scale = (x.mean(), x.std() or 1.0) if len(x) else (0.0, 1.0)
    a = np.stack([(x - centre) / scale, np.ones(len(x))], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + ridge * np.eye(2), a.T @ (y - p) - ridge * w)
        w += np.clip(step, -5, 5)
        if abs(step).max() < 1e-9:
            break
    return float(w[0] / scale), float(w[1] - w[0] * centre / scale)


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Rows (text, toxic) of about ``max_rows`` different labelled texts at most, chosen by hash, from docs (doc_id, text) and labels (doc_id, toxic).

    Ids and hashes alone are joined. Those chosen are few, as ``max_rows`` bounds them, so they go to every task and only their texts move.
    """
    hashed = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    keys = hashed.select("doc_id", "text_hash").join(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id")
    keys = store(keys.groupBy("text_hash").agg(F.min("toxic").alias("toxic"), F.min("doc_id").alias("doc_id")), "labelled-texts")
    chosen = keys.where(F.col("text_hash") / F.lit(2.0**64) + 0.5 <= max_rows / max(1, keys.count()))
    return hashed.join(F.broadcast(chosen), ["doc_id", "text_hash"]).select("text", "toxic")


def fit_toxicity(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from rows (text, toxic 0/1); null labels are ignored and equal texts count once.

    About ``max_rows`` different texts are used at most. Without any toxic row every text scores low.
    """
    rows = labelled.where("toxic is not null").select("toxic", F.coalesce("text", F.lit("")).alias("text"))
    rows = store(sample_texts(rows, max_rows).groupBy("text").agg(F.min("toxic").alias("toxic")).select("toxic", "text"), "toxicity-sample")
    n = {bool(r["toxic"]): r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = n.get(True, 0), n.get(False, 0)
    if not toxic or not clean:
        return ToxicityModel((), 1.0, 0.0, 5.0 if toxic else -5.0)

    def features(labels, texts):
        for label, text in zip(labels, texts):
            own = sorted({f for c in set(text.split()) for f in word_features(c)})
            yield own, [int(label == 1)] * len(own)

    seen = map_rows(rows, features, "feature string, toxic int").groupBy("feature").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    c = F.col("n") - F.col("t")
    share = toxic / (toxic + clean)
    ratio = 2 * (F.col("t") * F.log(F.col("t") / F.col("n") / share) + F.when(c > 0, c * F.log(c / F.col("n") / (1 - share))).otherwise(0.0))
    seen = seen.where("t > 0").where((F.col("t") / F.col("n") > share) & (ratio >= EVIDENCE))
    prior = PRIOR_DOCUMENTS * F.col("n") / (toxic + clean)
    odds = F.log((F.col("t") + prior) / (toxic + PRIOR_DOCUMENTS)) - F.log((c + prior) / (clean + PRIOR_DOCUMENTS))
    lexicon = tuple(sorted((r["feature"], r["odds"]) for r in seen.select("feature", odds.alias("odds")).collect()))

    def best(labels, texts):
        found = [segments(t, lexicon) for t in texts]
        yield labels, [w for w, _ in found], [max((s.score for s in f), default=0.0) for _, f in found], [len(f) for _, f in found]

    sample = map_rows(rows, best, "toxic int, words long, best double, hits long").toPandas()
    clean_rows = sample[sample.toxic == 0]
    # The rate at which clean text shows a segment, and with it the decay of the best segment's distribution.
    rate = (clean_rows.hits.sum() + 0.5) / (clean_rows.words.sum() + 1)
    decay = math.log(1 / rate) / max([s for _, s in lexicon], default=1.0)
    x = np.array([surprise(w, b, decay) for w, b in zip(sample.words, sample.best)])
    return ToxicityModel(lexicon, decay, *fit_logistic(x, sample.toxic.to_numpy("f8")))


def toxicity(text: str | None, model: ToxicityModel) -> tuple[float, list[Segment]]:
    """A score from 0 to 1 and the passages that chance does not explain."""
    words, found = segments(text, model.lexicon)
    value = surprise(words, max((s.score for s in found), default=0.0), model.decay)
    score = 1 / (1 + math.exp(-max(-30.0, min(30.0, model.slope * value + model.offset))))
    return score, [s for s in found if surprise(words, s.score, model.decay) > 0]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Rows (doc_id, score, passages) for every document; passages are (start, end, score) in words of the whole text."""

    def run(doc_ids, texts):
        found = [toxicity(t, model) for t in texts]
        yield doc_ids, [s for s, _ in found], [[p._asdict() for p in passages] for _, passages in found]

    return map_rows(docs.select("doc_id", "text"), run, "doc_id long, score double, passages array<struct<start:long,end:long,score:double>>")


def toxic_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt without the fifth of the labels that is held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic").where(~held_out)
    scores = score_toxicity(docs, fit_toxicity(labelled_texts(docs, labels)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
