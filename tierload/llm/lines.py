"""Line deduplication against levelled sorted runs of line hashes.

A line's key is the line without white space at its ends, ASCII letters in lower case. The runs hold one entry per
key and batch: in how many documents it stands and the largest document id that holds it. Each new batch is merge-joined with
the runs, which tells its new keys from those already held, and becomes a run of its own.
When a level has as many runs as the fan-out, they are compacted into one run of the next level.
"""

from __future__ import annotations

from functools import reduce
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierload.llm.common import map_rows, read_table, small_table, store

WHITE_SPACE = b" \t\n\x0b\f\r"
MIN_LENGTH = 40
MIN_DOCUMENTS = 5
BATCHES = 4
FAN_OUT = 3
RUN = "key binary, docs long, keeper long, again boolean"


def line_key(line: str, min_length: int = MIN_LENGTH) -> bytes | None:
    """A 128-bit hash of the line's key, or None for a key of fewer than ``min_length`` characters."""
    if len(line) < min_length:
        return None
    key = line.encode("utf-8", "replace").strip(WHITE_SPACE).lower()
    if len(key) < min_length or not key.isascii() and len(key.decode()) < min_length:
        return None
    return blake2b(key, digest_size=16).digest()


def line_keys(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Rows (doc_id, key), one for each different key of a document's whole text."""

    def run(doc_ids, texts):
        found = [(i, k) for i, t in zip(doc_ids, texts) for k in {line_key(x, min_length) for x in (t or "").split("\n")} if k]
        yield [i for i, _ in found], [k for _, k in found]

    return map_rows(docs.select("doc_id", "text"), run, "doc_id long, key binary")


class LineRuns:
    """Levelled sorted runs of line keys; a run of level i holds about fan_out**i batches.

    Exactly one entry of a key has ``again`` false: the one of the batch that brought the key first.
    """

    def __init__(self, spark: SparkSession, fan_out: int = FAN_OUT):
        self.fan_out = fan_out
        self.levels: list[list[DataFrame]] = [[]]
        self.empty = small_table(spark, [], RUN)

    def rows(self) -> DataFrame:
        """All entries of all runs."""
        return reduce(DataFrame.unionByName, (run for level in self.levels for run in level), self.empty)

    def add(self, batch: DataFrame) -> DataFrame:
        """Add a batch of (doc_id, key) rows as a run of its own and return the keys that no earlier run holds."""
        held = self.rows().where("not again").select("key", F.lit(True).alias("held"))
        counts = batch.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
        run = counts.join(held, "key", "left").select("key", "docs", "keeper", F.col("held").isNotNull().alias("again"))
        run = store(run.sortWithinPartitions("key"), "line-run")
        self._put(run, 0)
        return run.where("not again").select("key")

    def _put(self, run: DataFrame, level: int) -> None:
        if len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fan_out:
            full, self.levels[level] = self.levels[level], []
            merged = add_up(reduce(DataFrame.unionByName, full)).sortWithinPartitions("key")
            self._put(store(merged, "line-run"), level + 1)

    def frequent(self, min_docs: int = MIN_DOCUMENTS) -> DataFrame:
        """Rows (key, keeper) of the keys that stand in at least ``min_docs`` documents."""
        return add_up(self.rows()).where(F.col("docs") >= min_docs).select("key", "keeper")


def add_up(entries: DataFrame) -> DataFrame:
    return entries.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"), F.min("again").alias("again"))


def drop_repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_docs: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus n_lines (before), n_dropped and n_sole: how many different repeated lines stay here only.

    A line whose key has ``min_length`` characters and stands in ``min_docs`` documents stays only in the document with the
    largest doc_id that holds it, there as often as it stood. A null text has one empty line and stays null. Rows with a null doc_id
    are counted but lose nothing; rows that share a doc_id count as one document each and are treated alike. Other columns stay as they are.
    """
    spark = docs.sparkSession
    keys = line_keys(docs, min_length).withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int"))
    keys = store(keys, "line-keys", "batch")
    runs = LineRuns(spark)
    for batch in range(batches):
        runs.add(keys.where(F.col("batch") == batch))
    frequent = store(runs.frequent(min_docs), "frequent-lines")
    found = keys.join(frequent, "key").where("doc_id <= keeper").groupBy("doc_id")
    drops = found.agg(*(F.collect_set(F.when(c, F.col("key"))).alias(n) for n, c in (("keys", F.expr("doc_id < keeper")), ("sole", F.expr("doc_id = keeper")))))

    @F.pandas_udf("text string, n_lines long, n_dropped long, n_sole long")
    def without(texts: pd.Series, drops: pd.Series, soles: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drop, sole in zip(texts, drops, soles):
            lines = (text or "").split("\n")
            if drop is None:
                rows.append((text, len(lines), 0, 0))
                continue
            gone = {bytes(k) for k in drop}
            own = [line_key(x, min_length) for x in lines]
            kept = [x for x, k in zip(lines, own) if k not in gone]
            rows.append(("\n".join(kept) if gone else text, len(lines), len(lines) - len(kept), len({bytes(k) for k in sole} & {*own})))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped", "n_sole"])

    # Spark would run a deterministic function once for the result and again for a filter on it.
    without = without.asNondeterministic()
    drops = drops.select(F.col("doc_id").alias("_id"), F.col("keys").alias("_keys"), F.col("sole").alias("_sole"))
    joined = docs.join(drops, docs["doc_id"] == drops["_id"], "left").withColumn("_kept", without("text", "_keys", "_sole"))
    kept = [F.col("_kept.text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped", "n_sole")]
    return joined.select(*kept, "_kept.n_lines", "_kept.n_dropped", "_kept.n_sole")


def deduplicated_lines_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its lines, how many repeated ones it loses, and a digest of the text that stays."""
    docs = drop_repeated_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
