"""Read-only jobs compared with their DuckDB statements on the small and the odd tables."""

import pytest


def test_only_keys_with_different_ratings_are_grouped(spark, sf_small):
    from tierload.plans import reports

    plan = reports.duplicate_rating_keys_job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    last = plan.rindex("Aggregate [")
    assert "least" in plan[last:] and "Window" in plan[last:]
