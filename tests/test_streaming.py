"""Streams over drops that arrive in several files, out of order; all rows are made up for the test."""

from datetime import date, datetime

from tierload.plans.warehouse import Warehouse, ensure_tables, read_gold_ratings, read_gold_users
from tierload.streaming.loaders import distinct_deliveries, incremental_ratings, land_drops, load_rating_drops, users_scd2

RATINGS = "drop_date date, user_id long, item_id long, rating double, timestamp long"
USERS = "drop_date date, user_id long, age int, gender string, occupation string, zip_code string"
FIRST, SECOND, THIRD = date(1997, 10, 5), date(1997, 10, 12), date(1997, 10, 19)


def test_ratings_of_multi_file_drops_all_load_once(spark, scratch):
    def drop(day, start):
        return [(day, u, 1, 4.0, start + u) for u in range(6)]

    first, second, third = (drop(d, 875_000_000 + i * 600_000) for i, d in enumerate((FIRST, SECOND, THIRD)))
    landing, wh = f"{scratch}/ratings", Warehouse(f"{scratch}/wh")
    # The later drop lands before the earlier one.
    land_drops(spark.createDataFrame(second, RATINGS).repartition(3), landing)
    land_drops(spark.createDataFrame(first, RATINGS).repartition(3), landing)
    schema = spark.createDataFrame([], RATINGS).schema
    incremental_ratings(spark, wh, landing, schema, f"{scratch}/progress").awaitTermination()
    assert read_gold_ratings(spark, wh).count() == 12
    land_drops(spark.createDataFrame(third, RATINGS).repartition(3), landing)
    incremental_ratings(spark, wh, landing, schema, f"{scratch}/progress").awaitTermination()
    assert read_gold_ratings(spark, wh).count() == 18


def test_users_of_multi_file_drops_all_load(spark, scratch):
    rows = [(d, u, 30, "F", job, "01234") for d, job in ((FIRST, "writer"), (SECOND, "artist")) for u in range(4)]
    landing, wh = f"{scratch}/users", Warehouse(f"{scratch}/wh")
    land_drops(spark.createDataFrame(rows, USERS).repartition(4), landing)
    users_scd2(spark, wh, landing, spark.createDataFrame([], USERS).schema, f"{scratch}/progress").awaitTermination()
    history = read_gold_users(spark, wh)
    assert history.count() == 8 and history.where("valid_to is null").count() == 4


def test_deliveries_are_shuffled_once_and_sorted(spark):
    plan = distinct_deliveries(spark.createDataFrame([(FIRST, 1, 1, 4.0, 875_000_000)], RATINGS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Aggregate" not in plan


def test_drops_of_one_batch_follow_each_other(spark, scratch):
    at = 875_000_000
    rows = [
        (FIRST, 1, 1, 4.0, at), (FIRST, 1, 1, 4.0, at), (FIRST, 2, 1, 3.0, at + 1), (FIRST, None, 1, 3.0, at + 9),
        (SECOND, 1, 1, 5.0, at), (SECOND, 1, 1, 4.0, at), (SECOND, 3, 1, 2.0, at + 2),  # contradictory, but not newer than the first drop
        (THIRD, 4, 1, 2.0, at + 3), (THIRD, 4, 1, 1.0, at + 3), (THIRD, 5, 1, 1.0, at + 4),
    ]
    wh = Warehouse(f"{scratch}/wh")
    ensure_tables(spark, wh)
    status, _ = load_rating_drops(spark, wh, spark.createDataFrame(rows, RATINGS), None, datetime(2001, 7, 1))
    assert status == {FIRST: "loaded", SECOND: "loaded", THIRD: "rejected"}
    assert sorted((r.user_id, r.rating) for r in read_gold_ratings(spark, wh).collect()) == [(1, 4.0), (2, 3.0), (3, 2.0)]
    assert [r.records_loaded for r in spark.read.parquet(wh.silver_log).orderBy("max_value").collect()] == [2, 1]
