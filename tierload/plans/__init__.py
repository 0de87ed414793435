"""Composed jobs: bronze landing, silver cleaning, gold merges, backfills and whole runs.

Every ``*_job`` function takes ``(spark, data_dir)`` (the folder holding the
feed tables) plus keyword parameters with documented defaults, and returns a
DataFrame. Jobs that write use a fresh folder under ``spark.checkpoint.dir``.
"""
