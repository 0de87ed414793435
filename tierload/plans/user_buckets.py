"""A type 2 user history stored in hash buckets, so that a weekly load rewrites only the buckets of users that it adds or changes.

Most users of a weekly batch are re-sent as they were. The load first finds the others, then merges and publishes their buckets; all of them
switch at once, and the files of every other bucket stay as they are.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tierload.operators.merge import compare_batch, merge_scd2
from tierload.plans.replay import accepted_user_batches, user_history
from tierload.plans.silver import clean_users, read_feed
from tierload.session import new_work_dir, use_utc
from tierload.sources.published import publish, read_published
from tierload.specs import DROP_COLUMN, GOLD_USER_SCHEMA, USER_KEY, USER_TRACKED, as_utc

BUCKETS = 256
BUCKET_SCHEMA = T.StructType([*GOLD_USER_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])


def user_bucket() -> Column:
    """The bucket of a user, 0 to 255, also for negative ids."""
    return F.pmod("user_id", F.lit(BUCKETS)).cast("int")


def store_history(history: DataFrame, root: str) -> None:
    """Publish a whole history as a bucketed table."""
    publish(history.select(*GOLD_USER_SCHEMA.fieldNames(), user_bucket().alias("bucket")), root, "bucket")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return read_published(spark, root, BUCKET_SCHEMA)


def merge_into_buckets(spark: SparkSession, root: str, batch: DataFrame, as_of: datetime) -> list[int]:
    """Type 2 merge of a batch with unique users at ``as_of``; returns the buckets rewritten, none if the batch changes nobody."""
    batch = batch.withColumn("bucket", user_bucket())
    judged = compare_batch(read_history(spark, root), batch, USER_KEY, USER_TRACKED)
    touched = sorted(r["bucket"] for r in judged.where("changed or not has_current").select("bucket").distinct().collect())
    if touched:
        stored = read_published(spark, root, BUCKET_SCHEMA, {str(b) for b in touched})
        publish(merge_scd2(stored, batch.where(F.col("bucket").isin(touched)), USER_KEY, USER_TRACKED, as_of), root, "bucket")
    return touched


def bucket_report(spark: SparkSession, root: str, as_of: datetime, rewritten: list[int]) -> DataFrame:
    """Per bucket with versions: how many there are, how many the load at ``as_of`` opened and closed, and whether it rewrote the bucket."""
    at = F.lit(as_utc(as_of))
    counts = read_history(spark, root).groupBy("bucket").agg(
        F.count("*").alias("versions"), F.count_if(F.col("valid_from") == at).alias("opened"), F.count_if(F.col("valid_to") == at).alias("closed")
    )
    return counts.withColumn("rewritten", F.col("bucket").isin(rewritten))


def partial_user_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the last user drop that changed anybody into the bucketed history as it stood before, and report what each bucket went through."""
    use_utc(spark)
    root = new_work_dir(spark, "user-buckets")
    silver = clean_users(read_feed(spark, data_dir, "users"))
    last = user_history(silver).agg(F.max(F.to_date("valid_from"))).first()[0]
    if last is None:
        return spark.createDataFrame([], "bucket int, versions bigint, opened bigint, closed bigint, rewritten boolean")
    store_history(user_history(silver, last - timedelta(days=1)), root)
    batch = accepted_user_batches(silver.where(F.col(DROP_COLUMN) == F.lit(last))).drop(DROP_COLUMN)
    return bucket_report(spark, root, as_utc(last), merge_into_buckets(spark, root, batch, as_utc(last)))
