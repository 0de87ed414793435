"""The training-corpus pipeline: each stage reads what the stage before it kept, and the last one packs sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierload.llm.bpe import vocabulary_path
from tierload.llm.common import read_table, small_batches, store
from tierload.llm.language import document_evidence, fit_text_model, identify_languages
from tierload.llm.lines import drop_repeated_lines
from tierload.llm.ngram_join import similar_groups
from tierload.llm.packing import pack_documents
from tierload.llm.quality import fit_quality, with_quality


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality scorer rejects, those without words among them."""
    small_batches(spark)
    return with_quality(docs, fit_quality(docs)).where("quality_score >= 0.5").select(*docs.columns)


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably in none of the collection's languages, and set ``lang`` to the language found."""
    small_batches(spark)
    model = fit_text_model(docs)
    whole = docs.select(F.struct("*").alias("document"), "text", "lang", "source")
    evidence = store(document_evidence(whole, model).drop("text", "lang", "source"), "language-evidence")  # read twice
    found = identify_languages(evidence, model.languages).where("kept")
    return found.select(*(F.col("language").alias("lang") if c == "lang" else F.col("document")[c].alias(c) for c in docs.columns))


def drop_line_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated lines out of the texts; documents of which nothing is left go. ``n_sole`` counts the repeated lines that stay in a document only."""
    small_batches(spark)
    own = {c: f"own_{c}" for c in docs.columns if c in ("n_lines", "n_dropped")}
    kept = drop_repeated_lines(docs.withColumnsRenamed(own)).where("n_dropped = 0 or trim(text) != ''").withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns if c != "n_sole"), "n_sole")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (5-word n-grams, similarity of 0.8 or more).

    It is the one with the most repeated lines that stand nowhere else (``n_sole``), and of several the one with the largest doc_id.
    Rows are told apart by doc_id and text: repeated rows are kept once, and a row without a doc_id goes if its group has another member.
    """
    small_batches(spark)
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = similar_groups(rows.select(F.col("_row").alias("doc_id"), "text"), size=5, percent=80)
    groups = groups.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group")).distinct()
    sole = F.col("n_sole") if "n_sole" in docs.columns else F.lit(0)
    members = store(rows.select("_row", "doc_id", sole.alias("sole")).join(groups, "_row"), "near-copies")
    kept = members.groupBy("_group").agg(F.max(F.struct("sole", "doc_id", "_row")).alias("best")).select("best._row")
    copies = members.join(kept, "_row", "left_anti").select("_row")
    repeated = members.groupBy("_row").count().where("count > 1").select("_row")
    left = rows.join(copies, "_row", "left_anti")
    if not repeated.isEmpty():
        left = left.join(repeated, "_row", "left_anti").unionByName(left.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return left.select(*(c for c in docs.columns if c != "n_sole"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every remaining document into token pieces and place them in 2048-token sequences, ids included."""
    small_batches(spark)
    return pack_documents(docs, vocabulary_path(), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_language),
    ("line deduplication", drop_line_repeats),
    ("n-gram similarity join", drop_near_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; each result is written as Parquet and reread as the next stage's input."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
