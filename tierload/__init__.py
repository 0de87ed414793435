"""tierload: incremental bronze, silver and gold warehouse loading on Spark.

The package is a set of DataFrame operators (``functions``, ``operators``),
storage helpers (``sources``), composed batch jobs (``plans``) and
Structured Streaming loaders (``streaming``) for a weekly movie-rating
warehouse: raw drops of ratings, movies and users are validated, cleaned,
filtered by run window and high-water mark, filed by month, and merged into a
type 1 movie dimension, a type 2 user dimension and a month-partitioned
rating fact table.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "specs", "session"]
