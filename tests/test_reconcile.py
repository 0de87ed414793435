"""Delivered ratings against the fact table, its repair, and the change feed of the movie dimension."""

from datetime import datetime

import pytest
from tierload.plans import dimensions, reconcile
from tierload.plans.silver import clean_movies, read_feed
from tierload.plans.warehouse import Warehouse, read_gold_ratings, upsert_months


def test_delivered_rows_are_grouped_only_by_drop(spark, sf_small):
    feed = read_feed(spark, sf_small, "ratings")
    facts = spark.createDataFrame([], "user_id long, item_id long, rating double, timestamp timestamp")
    plan = reconcile.rating_outcomes(feed, facts)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1


def test_repaired_rows_are_known_without_a_join_until_their_month_is_rewritten(spark, scratch):
    """Ratings made up for the test; user 3 contradicts themself."""
    at = 880_000_000
    rows = [(datetime(1998, 1, 4).date(), u, 1, r, at + days * 86_400) for u, r, days in [(1, 4.0, 0), (2, 3.0, 0), (2, 3.0, 0), (3, 1.0, 0), (3, 2.0, 0), (4, 5.0, 60)]]
    feed = spark.createDataFrame(rows, "drop_date date, user_id long, item_id long, rating double, timestamp long")
    facts = feed.selectExpr("user_id", "item_id", "rating", "timestamp_seconds(timestamp) AS timestamp", "date_format(timestamp_seconds(timestamp), 'yyyy-MM') AS month")
    wh = Warehouse(f"{scratch}/wh")
    upsert_months(spark, facts.where("user_id = 1"), wh.gold("ratings"))

    def flags():
        return {r.user_id: (r.rating, r.repaired) for r in reconcile.read_repaired_ratings(spark, wh).collect()}

    assert reconcile.repair_facts(spark, wh, feed, datetime(2001, 7, 2)) == 2
    assert flags() == {1: (4.0, False), 2: (3.0, True), 4: (5.0, True)}
    assert "Join" not in reconcile.read_repaired_ratings(spark, wh)._jdf.queryExecution().optimizedPlan().toString()
    upsert_months(spark, facts.where("user_id = 1").withColumn("rating", reconcile.F.lit(1.0)), wh.gold("ratings"))
    assert flags() == {1: (1.0, False), 2: (3.0, True), 4: (5.0, True)}


@pytest.mark.parametrize("data", ["sf_small", "odd_dir"])
def test_movie_changes_replay_the_dimension(spark, request, data):
    path = request.getfixturevalue(data)
    changes = sorted(dimensions.movie_changes_job(spark, path).collect(), key=lambda r: r.drop_date)
    values = ["movie_title", "release_date", "imdb_url", "primary_genre"]
    state = {}
    for r in changes:
        before = state.get(r.item_id)
        assert (r.change == "insert") == (before is None)
        if before is not None:
            assert r.changed_columns == ",".join(c for c in values if r[c] != before[c]) != ""
        state[r.item_id] = r
    final = {r.item_id: r for r in dimensions.movie_dimension_until(spark, path).collect()}
    assert state.keys() == final.keys() and all(state[i][c] == final[i][c] for i in final for c in values)


def test_movie_changes_of_refused_and_repeated_drops(spark):
    from datetime import date

    rows = [(date(1998, 1, 4), "A"), (date(1998, 1, 11), "A "), (date(1998, 1, 18), "B"), (date(1998, 1, 18), "C"), (date(1998, 1, 25), "a")]
    feed = spark.createDataFrame([(d, 1, t, "1-Jan-1990", None, "3d") for d, t in rows], "drop_date date, item_id long, movie_title string, release_date string, IMDb_URL string, primary_genre string")
    found = sorted((r.drop_date.day, r.change, r.changed_columns) for r in dimensions.movie_changes(clean_movies(feed)).collect())
    assert found == [(4, "insert", None), (25, "update", "movie_title")]
