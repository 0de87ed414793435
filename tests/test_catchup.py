"""Catching up all scheduled runs at once gives what running them one by one gives."""

from datetime import date
from tierload.plans.replay import run_bounds, run_tops
from tierload.plans.warehouse import  read_gold_ratings


def test_silver_and_gold_runs_follow_from_one_aggregate(spark):
    """Three made-up runs; the second repeats a key."""
    rows = "(DATE'1998-01-04', 10, false), (DATE'1998-01-11', 20, true), (DATE'1998-01-18', 30, false)"
    assigned = spark.sql(f"SELECT run_start, timestamp_seconds(at) AS timestamp, repeated FROM VALUES {rows} AS t(run_start, at, repeated)")
    tops = run_tops(assigned)
    for refuse, days in ((False, [4, 11, 18]), (True, [4, 18])):
        found = run_bounds(None, refuse, tops)  # reads no table
        assert found == run_bounds(assigned, refuse) and [day.day for day, _ in found] == days
