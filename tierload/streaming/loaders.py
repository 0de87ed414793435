"""Micro-batch loaders for rating facts and the type 2 user history.

A drop may arrive in any number of files, so the stream is one of completion markers: whoever lands a drop
writes its files under ``drops/drop=<date>`` and then its marker under ``complete``. A micro-batch takes whole drops only, in
drop order, and with them every earlier drop that is complete but not yet loaded, whatever the files' times. The
``foreachBatch`` steps are safe to replay: progress lives in the stream checkpoint, the
mark lives in the warehouse load log, fact upserts are keyed and a user merge
at an instant that is not after the current versions is refused. A restart
after a failure therefore neither loses nor doubles a drop.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from tierload.functions.time import month_key, wall_clock
from tierload.operators.watermark import latest_mark
from tierload.plans.replay import accepted_user_batches, user_history
from tierload.plans.silver import clean_users, mark_string, typed_ratings
from tierload.plans.warehouse import (
    Warehouse,
    closed_on,
    ensure_tables,
    log_entry,
    new_run_id,
    read_gold_users,
    settle_log,
    upsert_months,
)
from tierload.session import use_utc
from tierload.sources.files import scan_or_empty
from tierload.sources.load_log import watermark_read
from tierload.sources.published import publish
from tierload.sources.storage import delete_own_path
from tierload.specs import DROP_COLUMN, RATING_COLUMNS, RATING_KEY, UTC, as_utc


MARKER_SCHEMA = f"{DROP_COLUMN} date"


def land_drops(rows: DataFrame, landing: str) -> None:
    """Add whole drops to a landing folder: first their files, written by any number of tasks, then a marker for each."""
    named = rows.withColumn("drop", F.col(DROP_COLUMN).cast("string"))
    named.write.mode("append").partitionBy("drop").parquet(f"{landing}/drops")
    named.select(DROP_COLUMN, "drop").distinct().coalesce(1).write.mode("append").partitionBy("drop").parquet(f"{landing}/complete")


def drop_markers(spark: SparkSession, landing: str, drops_per_batch: int = 1) -> DataFrame:
    """The completion markers of a landing folder as a stream, at most ``drops_per_batch`` at once."""
    return spark.readStream.schema(MARKER_SCHEMA).option("maxFilesPerTrigger", drops_per_batch).parquet(f"{landing}/complete/*")


def due_drops(spark: SparkSession, landing: str, schema: T.StructType, markers: DataFrame, done: str) -> tuple[DataFrame | None, list]:
    """The rows of all complete drops up to the newest marker that the table ``done`` does not list, and their dates.

    Only drop dates reach the driver.
    """
    newest = markers.agg(F.max(DROP_COLUMN)).first()[0]
    if newest is None:
        return None, []
    complete = spark.read.schema(MARKER_SCHEMA).parquet(f"{landing}/complete/*").where(F.col(DROP_COLUMN) <= F.lit(newest))
    loaded = scan_or_empty(spark, done, complete.schema)
    dates = sorted(r[0] for r in complete.distinct().join(loaded, DROP_COLUMN, "left_anti").collect())
    if not dates:
        return None, []
    return spark.read.schema(schema).parquet(*(f"{landing}/drops/drop={d}" for d in dates)), dates


def drop_stream(
    spark: SparkSession, wh: Warehouse, landing: str, schema: T.StructType, checkpoint: str, drops_per_batch: int, name: str, load
):
    """Start a stream that hands whole drops to ``load(rows)`` and then notes them as loaded. Returns the query."""
    done = wh.path("stream_log", name)

    def step(markers: DataFrame, epoch_id: int) -> None:
        rows, dates = due_drops(spark, landing, schema, markers, done)
        if dates:
            load(rows)
            spark.createDataFrame([(d,) for d in dates], MARKER_SCHEMA).coalesce(1).write.mode("append").parquet(done)

    stream = drop_markers(spark, landing, drops_per_batch).writeStream.foreachBatch(step)
    return stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def distinct_deliveries(rows: DataFrame) -> DataFrame:
    """Complete rating rows, distinct within their drop. ``repeated`` tells whether the drop has another rating of the same (user, movie, instant).

    One shuffle, by that key, serves both. Sorted rows take less memory than tables of them, which a task would build over all it reads.
    """
    complete = typed_ratings(rows).dropna(subset=RATING_COLUMNS).repartition(*RATING_KEY)
    in_drop = [*RATING_KEY, DROP_COLUMN]
    same = Window.partitionBy(*in_drop, "rating").orderBy("rating")
    first = complete.withColumn("delivery", F.row_number().over(same)).where("delivery = 1").drop("delivery")
    return first.withColumn("repeated", F.count("*").over(Window.partitionBy(*in_drop)) > 1)


def load_rating_drops(
    spark: SparkSession, wh: Warehouse, rows: DataFrame, mark: datetime | None, load_time: datetime
) -> tuple[dict, datetime | None]:
    """Load the drops of one micro-batch in drop order; returns each drop's status and the new mark.

    Per drop: rows distinct over the four source columns, complete rows only, rows newer than the
    running mark; a drop whose surviving rows repeat a (user, movie, instant) key is refused and
    moves no mark. One aggregate gives every drop's greatest instant and greatest repeated-key
    instant, from which the marks and refusals follow in order on the driver (one value per drop).
    The accepted rows then upsert the touched months in one merge, and the log gains one row per accepted
    drop, last of all, so a replay re-upserts the same values. No key is left twice: each accepted drop
    only adds rows newer than all of the drops before it.
    """
    run_id = new_run_id()
    staged = wh.staging(run_id, "ratings")
    clean = distinct_deliveries(rows)
    clean.write.parquet(staged)
    clean = spark.read.schema(clean.schema).parquet(staged)
    per_drop = clean.groupBy(DROP_COLUMN).agg(
        wall_clock(F.max("timestamp")).alias("top"),
        wall_clock(F.max(F.when(F.col("repeated"), F.col("timestamp")))).alias("dup_top"),
    )
    status, accepted = {}, []
    for r in sorted(per_drop.collect(), key=lambda r: r[DROP_COLUMN]):
        top, dup = as_utc(r["top"]), (as_utc(r["dup_top"]) if r["dup_top"] is not None else None)
        if mark is not None and top <= mark:
            status[r[DROP_COLUMN]] = "empty"
        elif dup is not None and (mark is None or dup > mark):
            status[r[DROP_COLUMN]] = "rejected"
        else:
            status[r[DROP_COLUMN]] = "loaded"
            accepted.append((r[DROP_COLUMN], mark))
            mark = top
    if accepted:
        marks = spark.createDataFrame(accepted, f"{DROP_COLUMN} date, mark timestamp")
        kept = clean.join(F.broadcast(marks), DROP_COLUMN).where(
            F.col("mark").isNull() | (F.col("timestamp") > F.col("mark"))
        )
        counts = kept.groupBy(DROP_COLUMN).agg(
            F.count(F.lit(1)).alias("records_loaded"),
            wall_clock(F.max("timestamp")).alias("top"),
            F.collect_set(month_key("timestamp")).alias("months"),
        ).collect()
        source = kept.select(*RATING_COLUMNS, month_key("timestamp").alias("month"))
        months = sorted({m for r in counts for m in r["months"]})
        log = [log_entry("ratings", mark_string(r["top"]), int(r["records_loaded"]), load_time) for r in counts]
        upsert_months(spark, source, wh.gold("ratings"), months, log=sorted(log, key=lambda x: x[1]))
        settle_log(spark, wh, "ratings")
    delete_own_path(spark, wh.path("staging", run_id))
    return status, mark


def incremental_ratings(
    spark: SparkSession, wh: Warehouse, landing: str, schema: T.StructType, checkpoint: str, drops_per_batch: int = 1
):
    """Start the rating stream; each micro-batch's drops are loaded in drop order. Returns the query.

    The running mark is read once from the warehouse log when the stream starts and then carried
    from batch to batch; the log stays the durable copy a restart reads.
    """
    use_utc(spark)
    ensure_tables(spark, wh)
    settle_log(spark, wh, "ratings")
    state = {"mark": latest_mark(watermark_read(spark, wh.silver_log), "ratings")}

    def load(rows: DataFrame) -> None:
        _, state["mark"] = load_rating_drops(spark, wh, rows, state["mark"], datetime.now(UTC))

    return drop_stream(spark, wh, landing, schema, checkpoint, drops_per_batch, "ratings", load)


def load_user_drops(spark: SparkSession, wh: Warehouse, rows: DataFrame, load_time: datetime) -> datetime | None:
    """Type 2 merge of the drops of one micro-batch, in drop order, each at midnight UTC of its date.

    Drops at or before the start of the newest current version are already applied and are skipped,
    so a replayed micro-batch changes nothing. The open versions and the drops go through the same
    set-based history builder as a full replay; only the ``open`` partition and the partitions of
    versions closed now are rewritten. Returns the newest version start afterwards.
    """
    settle_log(spark, wh, "users")
    current = read_gold_users(spark, wh, current_only=True).persist()
    latest = current.agg(wall_clock(F.max("valid_from"))).first()[0]
    silver = clean_users(rows)
    if latest is not None:
        silver = silver.where(F.col(DROP_COLUMN).cast("timestamp") > F.lit(as_utc(latest)))
    silver = silver.persist()
    accepted = accepted_user_batches(silver)
    loaded = accepted.groupBy(DROP_COLUMN).agg(
        F.count(F.lit(1)).alias("n"), F.max("user_id").alias("top")
    ).collect()
    if loaded:
        history = user_history(silver, current=current).withColumn("closed_on", closed_on(F.col("valid_to")))
        log = [log_entry("users", str(r["top"]), int(r["n"]), load_time) for r in sorted(loaded, key=lambda r: r[DROP_COLUMN])]
        publish(history, wh.gold("users"), "closed_on", log=log)
        settle_log(spark, wh, "users")
        latest = max(as_utc(r[DROP_COLUMN]) for r in loaded)
    silver.unpersist()
    current.unpersist()
    return latest


def users_scd2(
    spark: SparkSession, wh: Warehouse, landing: str, schema: T.StructType, checkpoint: str, drops_per_batch: int = 1
):
    """Start the user stream: each drop is cleaned, checked and type 2 merged at its midnight UTC."""
    use_utc(spark)
    ensure_tables(spark, wh)

    def load(rows: DataFrame) -> None:
        load_user_drops(spark, wh, rows, datetime.now(UTC))

    return drop_stream(spark, wh, landing, schema, checkpoint, drops_per_batch, "users", load)
