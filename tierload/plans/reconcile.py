"""Delivered ratings against the fact table: what became of each row, and how lost ones are loaded after all.

A rating can be delivered and still be missing from the facts: it came after its week's run, or its batch was refused
because two ratings of it contradicted each other. ``repair_facts`` loads what is certain and sets the contradictions aside in a quarantine table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tierload.functions.time import month_key
from tierload.plans.backfill import LAST_DROP, backfill_gold
from tierload.plans.replay import Schedule
from tierload.plans.silver import batch_stats, mark_string, read_feed, typed_ratings
from tierload.plans.warehouse import Warehouse, log_entry, new_run_id, read_gold_ratings, settle_log
from tierload.session import new_work_dir, use_utc
from tierload.sources.published import Publication, publish, published
from tierload.sources.sinks import write_months
from tierload.sources.storage import delete_own_path, list_partition_values
from tierload.specs import DROP_COLUMN, GOLD_RATING_SCHEMA, RATING_COLUMNS, RATING_KEY, as_utc

#: Later events await the next scheduled run.
LOADED_UNTIL = as_utc(LAST_DROP)
OUTCOMES = ["unusable", "stored", "differing", "pending", "lost"]


def usable() -> F.Column:
    """Whether a typed rating row has all its values; a rating that is no number is missing."""
    complete = F.lit(True)
    for c in RATING_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return complete & ~F.isnan("rating")


def rating_outcomes(feed: DataFrame, facts: DataFrame, loaded_until: datetime = LOADED_UNTIL) -> DataFrame:
    """Per drop: the rows delivered, and how many of them have each outcome; repeats count each time.

    ``unusable`` rows lack a value; ``stored`` ones equal their fact, ``differing`` ones have a fact with another rating; without a fact, events from
    ``loaded_until`` on are ``pending`` and others ``lost``. Each delivered row is shuffled once, to meet its fact.
    """
    rows = typed_ratings(feed).withColumn("n", F.lit(1))
    held = facts.select(*RATING_KEY, F.col("rating").alias("held"), F.lit(True).alias("found"))
    joined = rows.where(usable()).join(held, RATING_KEY, "left")
    outcome = (
        F.when(F.col("found") & F.col("rating").eqNullSafe(F.col("held")), "stored")
        .when(F.col("found"), "differing")
        .when(F.col("timestamp") >= F.lit(as_utc(loaded_until)), "pending")
        .otherwise("lost")
    )
    known = joined.select(DROP_COLUMN, "n", outcome.alias("outcome")).unionByName(rows.where(~usable()).select(DROP_COLUMN, "n", F.lit("unusable").alias("outcome")))
    counts = [F.sum(F.when(F.col("outcome") == o, F.col("n")).otherwise(0)).alias(o) for o in OUTCOMES]
    return known.groupBy(DROP_COLUMN).agg(F.sum("n").alias("delivered"), *counts)


def missing_ratings(feed: DataFrame, facts: DataFrame, loaded_until: datetime = LOADED_UNTIL) -> DataFrame:
    """Delivered keys without a fact: (key, rating, ratings), where ``ratings`` lists the contradictory ones with their drop dates and is null for a key with one rating."""
    rows = typed_ratings(feed).where(usable() & (F.col("timestamp") < F.lit(as_utc(loaded_until))))
    # Deliveries are in whole seconds, which take less room in a shuffle than microseconds.
    key = ["user_id", "item_id", "seconds"]
    seconds = F.unix_seconds("timestamp")
    held = facts.where(F.timestamp_seconds(seconds) == F.col("timestamp")).select("user_id", "item_id", seconds.alias("seconds"))
    rows = rows.select("user_id", "item_id", seconds.alias("seconds"), "rating", DROP_COLUMN).join(held, key, "left_anti")
    keys = rows.groupBy(*key).agg(
        F.min("rating").alias("rating"), F.max("rating").alias("most"), F.collect_set(F.struct("rating", DROP_COLUMN)).alias("ratings")
    )
    single = F.col("rating") == F.col("most")
    keys = keys.withColumn("timestamp", F.timestamp_seconds("seconds"))
    return keys.select(*RATING_KEY, F.when(single, F.col("rating")).alias("rating"), F.when(~single, F.col("ratings")).alias("ratings"))


def repair_facts(spark: SparkSession, wh: Warehouse, feed: DataFrame, load_time: datetime, loaded_until: datetime = LOADED_UNTIL) -> int:
    """Load the delivered ratings that the fact table of ``wh`` lacks; returns how many. A second repair adds nothing.

    A key with one rating is inserted into its month, as new files beside the stored ones: no stored fact is touched, nor any other
    month. Keys with contradictory ratings go to ``quarantine/ratings``, which is replaced. Inserted rows are also listed in ``repairs/ratings``, by load and month. They are staged first, and written there before
    the facts, so a repair that stopped can be run again.
    """
    run_id = new_run_id()
    staged = wh.staging(run_id, "repair")
    missing_ratings(feed, read_gold_ratings(spark, wh), loaded_until).write.parquet(staged)
    missing = spark.read.parquet(staged)
    aside = missing.where("ratings is not null").select(*RATING_KEY, F.explode("ratings").alias("r")).select(*RATING_KEY, "r.*")
    aside.write.mode("overwrite").parquet(wh.path("quarantine", "ratings"))
    found = missing.where("ratings is null").select(*RATING_COLUMNS).withColumn("month", month_key("timestamp"))
    n, top = batch_stats(found)
    if n:
        write_months(found, f"{wh.path('repairs', 'ratings')}/load={run_id}", sort_by="timestamp")
        log = [log_entry("ratings", mark_string(top), n, load_time)]
        publish(found, wh.gold("ratings"), "month", run_id, log, sort_by="timestamp", add=True)
        settle_log(spark, wh, "ratings")
    delete_own_path(spark, wh.path("staging", run_id))
    return n


def read_repaired_ratings(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The fact table with a flag ``repaired`` for the rows that repairs inserted.

    While the files of a repair stand in the table, they tell its rows. Only months that a later load has rewritten are compared with the list of inserted rows.
    """
    root, listed = wh.gold("ratings"), wh.path("repairs", "ratings")
    parts = (published(spark, root) or Publication()).parts
    own, moved = set(), {}
    for load in list_partition_values(spark, listed, "load"):
        for month in list_partition_values(spark, f"{listed}/load={load}", "month"):
            folder = f"load={load}/month={month}"
            if folder in parts.get(month, []):
                own.add(folder)
            else:
                moved.setdefault(month, []).append(f"{listed}/{folder}")

    def facts(folders: list[str], repaired: Column) -> DataFrame:
        return read_gold_ratings(spark, wh, folders).withColumn("repaired", repaired)

    stored = [(month, folder) for month, folders in parts.items() for folder in folders if folder not in own]
    flagged = facts([f for month, f in stored if month not in moved], F.lit(False)).unionByName(facts([*own], F.lit(True)))
    if moved:
        keys = spark.read.schema(GOLD_RATING_SCHEMA).parquet(*(p for paths in moved.values() for p in paths)).select(*RATING_KEY).distinct()
        rewritten = facts([f for month, f in stored if month in moved], F.lit(False)).drop("repaired")
        rewritten = rewritten.join(keys.withColumn("found", F.lit(True)), RATING_KEY, "left")
        flagged = flagged.unionByName(rewritten.withColumn("repaired", F.col("found").isNotNull()).drop("found"))
    return flagged


def _loaded_warehouse(spark: SparkSession, data_dir: str, name: str) -> tuple[Warehouse, DataFrame]:
    use_utc(spark)
    wh = Warehouse(new_work_dir(spark, name))
    feed = read_feed(spark, data_dir, "ratings")
    backfill_gold(spark, wh, feed, Schedule(last_drop=LAST_DROP))
    return wh, feed


def reconcile_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop, what became of every delivered rating after all scheduled runs."""
    wh, feed = _loaded_warehouse(spark, data_dir, "reconcile-ratings")
    return rating_outcomes(feed, read_gold_ratings(spark, wh))


def repair_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after the ratings that scheduled runs lost have been loaded."""
    wh, feed = _loaded_warehouse(spark, data_dir, "repair-ratings")
    repair_facts(spark, wh, feed, LOADED_UNTIL)
    return read_repaired_ratings(spark, wh)


# DuckDB statement for reconcile_ratings_job; %s takes the statement of the fact table.
RECONCILE_SQL = """
WITH RECURSIVE facts AS (%s),
delivered AS (SELECT *, make_timestamp(CAST(timestamp AS BIGINT) * 1000000) AS ts FROM rating_feed),
judged AS (
  SELECT d.drop_date,
         CASE WHEN d.user_id IS NULL OR d.item_id IS NULL OR d.rating IS NULL OR isnan(d.rating) OR d.timestamp IS NULL THEN 'unusable'
              WHEN f.rating = d.rating THEN 'stored' WHEN f.user_id IS NOT NULL THEN 'differing'
              WHEN d.ts >= TIMESTAMP '2001-07-01' THEN 'pending' ELSE 'lost' END AS outcome
  FROM delivered d LEFT JOIN facts f ON f.user_id = d.user_id AND f.item_id = d.item_id AND f.timestamp = d.ts)
SELECT drop_date, count(*) AS delivered, count(*) FILTER (outcome = 'unusable') AS unusable, count(*) FILTER (outcome = 'stored') AS stored,
       count(*) FILTER (outcome = 'differing') AS differing, count(*) FILTER (outcome = 'pending') AS pending, count(*) FILTER (outcome = 'lost') AS lost
FROM judged GROUP BY drop_date
"""
