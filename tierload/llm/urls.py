"""URL filtering with association rules.

Given rules decide the addresses they fit. Those decisions are the labels from which frequent-pattern growth mines
combinations of URL tokens that go with blocking or allowing; rules of low support or confidence are pruned. Other addresses are
matched with the mined rules through an inverted index from tokens to rules.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierload.llm.common import read_table, store

#: Host and start of the path, with the decision for them and all subdomains.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8
DEFAULT = "allow"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_parts(pages: DataFrame) -> DataFrame:
    """``pages`` plus host (A-Z in lower case) and path of their ``url``; both are empty without ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.translate(host, UPPER, LOWER), "path": path})


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, else null."""
    cases = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(f"/{path}"))
        cases.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*cases, F.lit(None).cast("string"))


def url_tokens() -> Column:
    """Host labels and path segments without digits, each once."""
    labels = F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.filter(F.split("path", "/"), lambda x: ~x.rlike(r"\d") & (x != "")), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.concat(labels, segments))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rows (rule_id, tokens, decision, confidence, support) mined from rows (tokens, decision).

    At most ``1 / min_support`` tokens are frequent, so the number of rules does not grow with the pages.
    """
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit("="), "decision")).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    mined = mined.where(F.startswith(F.col("consequent")[0], F.lit("="))).where(~F.exists("antecedent", lambda x: F.startswith(x, F.lit("="))))
    return mined.select(
        F.xxhash64(F.array_sort("antecedent"), "consequent").alias("rule_id"),
        F.col("antecedent").alias("rule_tokens"),
        F.expr("substring(consequent[0], 2)").alias("decision"),
        "confidence",
        "support",
    )


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` (with tokens) plus ``mined``: the decision of the surest mined rule all of whose tokens a page has; more support, then more tokens win ties.

    Pages with the same tokens are matched once. The index lists each rule under one of its tokens.
    """
    kinds = pages.groupBy(F.array_sort("tokens").alias("tokens")).agg(F.count("*").alias("pages"))
    index = rules.withColumn("token", F.array_min("rule_tokens"))
    hits = kinds.withColumn("token", F.explode("tokens")).join(index, "token").where(F.size(F.array_except("rule_tokens", "tokens")) == 0)
    surest = F.max_by("decision", F.struct("confidence", "support", F.size("rule_tokens"), "rule_id")).alias("mined")
    # Stored, so that Spark can split frequent tokens in the join below.
    found = store(hits.groupBy("tokens").agg(surest), "matched-rules")
    return pages.withColumn("tokens", F.array_sort("tokens")).join(found, "tokens", "left").drop("tokens")


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``pages`` (with ``url``) plus host, path, rule and verdict (allow or block).

    The longest fitting given rule decides; without one the surest mined rule, and without that the page is allowed. Null and malformed
    addresses have no host and are allowed. Without labelled pages nothing is mined. Other columns stay as they are, but for those
    with the name of a result.
    """
    decision = F.coalesce(*(F.when(F.col("rule") == r, F.lit(d)) for r, d in rules.items()))
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    pages = pages.select(F.struct(*own).alias("page"), "url")
    judged = with_parts(pages).withColumn("rule", fitting_rule(rules)).withColumn("decision", decision).withColumn("tokens", url_tokens())
    mined = mine_rules(judged.where("decision is not null"))
    verdict = F.coalesce("decision", "mined", F.lit(DEFAULT)).alias("verdict")
    return match_rules(judged, mined).select(*(F.col("page")[c].alias(c) for c in own), "host", "path", "rule", verdict)


def judged_pages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's address with the rule that fits it and the verdict."""
    return judge_urls(read_table(spark, sf_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
