"""Gold dimension jobs: type 1 movies, type 2 users, their merge steps and audits."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tierload.functions.time import mark_text
from tierload.operators import merge as M
from tierload.operators.clean import conform_schema
from tierload.operators.quality import check_batch
from tierload.plans.replay import accepted_movie_batches, accepted_user_batches, movie_dimension, user_history
from tierload.plans.reports import PREVIOUS_RUN_DATE, RUN_DATE
from tierload.plans.silver import clean_movies, clean_users, movies_for_run, read_feed, users_for_run
from tierload.plans.warehouse import (
    Warehouse,
    new_run_id,
    closed_on,
    read_gold_movies,
    read_gold_users,
)
from tierload.session import new_work_dir, use_utc
from tierload.sources.load_log import seed_log
from tierload.sources.published import publish
from tierload.sources.storage import delete_own_path
from tierload.specs import (
    DROP_COLUMN,
    GOLD_USER_SCHEMA,
    MOVIE_KEY,
    USER_KEY,
    USER_TRACKED,
    UTC,
    as_utc,
)


def user_history_until(spark: SparkSession, data_dir: str, until: date | None = None) -> DataFrame:
    """The type 2 user history after loading every user drop up to ``until`` in order."""
    use_utc(spark)
    return user_history(clean_users(read_feed(spark, data_dir, "users")), until)


def movie_dimension_until(spark: SparkSession, data_dir: str, until: date | None = None) -> DataFrame:
    """The type 1 movie dimension after loading every movie drop up to ``until`` in order."""
    use_utc(spark)
    return movie_dimension(clean_movies(read_feed(spark, data_dir, "movies")), until)


def batch_log_rows(batches: DataFrame, dataset: str, cursor: str, as_text) -> DataFrame:
    """One log row per accepted non-empty batch, stamped with its run instant (one row per drop)."""
    return (
        batches.groupBy(DROP_COLUMN)
        .agg(F.max(cursor).alias("top"), F.count(F.lit(1)).alias("records_loaded"))
        .select(
            F.lit(dataset).alias("dataset_name"),
            as_text(F.col("top")).alias("max_value"),
            "records_loaded",
            F.col(DROP_COLUMN).cast("timestamp_ntz").alias("processing_time"),
        )
        .orderBy("processing_time")
        .coalesce(1)
    )


def _staged(spark: SparkSession, wh: Warehouse, df: DataFrame, run_id: str, name: str) -> DataFrame:
    """Write the cleaned drops once and read them back: the replay and its log both read them."""
    path = wh.staging(run_id, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def gold_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type 1 movie dimension after every movie drop in order, refused drops skipped.

    Staged and published once: the replay is written to staging, checked for a unique key, and the
    gold table is replaced from staging; one log row per accepted non-empty drop.
    """
    use_utc(spark)
    wh = Warehouse(new_work_dir(spark, "gold-movies"))
    run_id = new_run_id()
    silver = _staged(spark, wh, clean_movies(read_feed(spark, data_dir, "movies")), run_id, "silver_movies")
    stage = wh.staging(run_id, "movies")
    movie_dimension(silver).write.parquet(stage)
    staged = spark.read.parquet(stage)
    broken = check_batch(staged, MOVIE_KEY, not_null={"null_title": "movie_title"})
    if broken:
        raise ValueError(f"replayed movie dimension breaks its constraints: {broken}")
    publish(staged, wh.gold("movies"))
    rows = batch_log_rows(accepted_movie_batches(silver), "movies", "release_date", mark_text)
    seed_log(rows, wh.silver_log)
    delete_own_path(spark, wh.path("staging", run_id))
    return read_gold_movies(spark, wh)


def movie_changes(silver_movies: DataFrame) -> DataFrame:
    """Every insert and real change that loading the drops in order makes to the type 1 movie dimension.

    A movie's row before a load is that of the latest accepted drop that carried it, so one window per movie finds what a load changed,
    though the dimension itself keeps no past. ``changed_columns`` names the columns of an update that differ, null equal to null only.
    """
    values = ["movie_title", "release_date", "imdb_url", "primary_genre"]
    before = F.lag(F.struct(*values)).over(Window.partitionBy("item_id").orderBy(DROP_COLUMN))
    rows = accepted_movie_batches(silver_movies).withColumn("_before", before)
    changed = F.concat_ws(",", *(F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in values))
    insert = F.col("_before").isNull()
    rows = rows.withColumn("changed_columns", F.when(~insert, changed)).where(insert | (F.col("changed_columns") != ""))
    return rows.select(DROP_COLUMN, "item_id", F.when(insert, "insert").otherwise("update").alias("change"), "changed_columns", *values)


def movie_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed of the movie dimension, for copies that follow it."""
    use_utc(spark)
    return movie_changes(clean_movies(read_feed(spark, data_dir, "movies")))


def gold_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type 2 user history after every user drop in order, refused drops skipped.

    Written partitioned by ``closed_on`` ('open' for current versions), the layout weekly merges use
    so that they rewrite only current versions and the versions they close.
    """
    use_utc(spark)
    wh = Warehouse(new_work_dir(spark, "gold-users"))
    run_id = new_run_id()
    silver = _staged(spark, wh, clean_users(read_feed(spark, data_dir, "users")), run_id, "silver_users")
    history = user_history(silver).withColumn("closed_on", closed_on(F.col("valid_to")))
    publish(history, wh.gold("users"), "closed_on")
    rows = batch_log_rows(accepted_user_batches(silver), "users", "user_id", lambda c: c.cast("string"))
    seed_log(rows, wh.silver_log)
    delete_own_path(spark, wh.path("staging", run_id))
    return read_gold_users(spark, wh)


def _merge_inputs(spark: SparkSession, data_dir: str, target_until: date, run_date: date):
    history = user_history_until(spark, data_dir, target_until)
    batch = users_for_run(spark, data_dir, run_date)
    return history, batch, as_utc(run_date)


def attributes_changed_job(
    spark: SparkSession, data_dir: str, target_until: date = PREVIOUS_RUN_DATE, run_date: date = RUN_DATE
) -> DataFrame:
    """Per batch user with a current version: whether occupation or zip code changed."""
    history, batch, _ = _merge_inputs(spark, data_dir, target_until, run_date)
    return M.attributes_changed(history, batch, USER_KEY, USER_TRACKED)


def new_user_keys_job(
    spark: SparkSession, data_dir: str, target_until: date = PREVIOUS_RUN_DATE, run_date: date = RUN_DATE
) -> DataFrame:
    """Batch users with no current version yet."""
    history, batch, _ = _merge_inputs(spark, data_dir, target_until, run_date)
    return M.new_keys(history, batch, USER_KEY)


def changed_user_keys_job(
    spark: SparkSession, data_dir: str, target_until: date = PREVIOUS_RUN_DATE, run_date: date = RUN_DATE
) -> DataFrame:
    """Batch users whose current version differs in a tracked attribute."""
    history, batch, _ = _merge_inputs(spark, data_dir, target_until, run_date)
    return M.changed_keys(history, batch, USER_KEY, USER_TRACKED)


def expire_versions_job(
    spark: SparkSession, data_dir: str, target_until: date = PREVIOUS_RUN_DATE, run_date: date = RUN_DATE
) -> DataFrame:
    """Current versions of changed users, closed at the load instant."""
    history, batch, t = _merge_inputs(spark, data_dir, target_until, run_date)
    return M.expire_versions(history, batch, USER_KEY, USER_TRACKED, t)


def open_versions_job(
    spark: SparkSession, data_dir: str, target_until: date = PREVIOUS_RUN_DATE, run_date: date = RUN_DATE
) -> DataFrame:
    """New current versions of changed users from their batch rows, opened at the load instant."""
    history, batch, t = _merge_inputs(spark, data_dir, target_until, run_date)
    return M.open_versions(history, batch, USER_KEY, USER_TRACKED, t)


def merge_users_job(
    spark: SparkSession, data_dir: str, target_until: date = PREVIOUS_RUN_DATE, run_date: date = RUN_DATE
) -> DataFrame:
    """One type 2 merge of a user batch into the history; a batch with a repeated user or a long
    gender is refused and the history is returned unchanged."""
    history, batch, t = _merge_inputs(spark, data_dir, target_until, run_date)
    if check_batch(batch, USER_KEY, max_length={"long_gender": ("gender", 1)}):
        return history
    return M.merge_scd2(history, batch, USER_KEY, USER_TRACKED, t)


def merge_movies_job(
    spark: SparkSession, data_dir: str, target_until: date = PREVIOUS_RUN_DATE, run_date: date = RUN_DATE
) -> DataFrame:
    """One type 1 merge of a movie batch; a batch with a repeated movie is refused (target unchanged)."""
    target = movie_dimension_until(spark, data_dir, target_until)
    source = movies_for_run(spark, data_dir, run_date)
    if check_batch(source, MOVIE_KEY):
        return target
    return M.merge_scd1(target, source, MOVIE_KEY)


def conform_users_job(spark: SparkSession, data_dir: str, run_date: date = RUN_DATE) -> DataFrame:
    """A silver user batch shaped into the gold layout with version columns opened at the run instant."""
    use_utc(spark)
    batch = users_for_run(spark, data_dir, run_date)
    t = as_utc(run_date)
    constants = {"valid_from": F.lit(t), "valid_to": F.lit(None), "is_current": F.lit(True)}
    return conform_schema(batch, GOLD_USER_SCHEMA, constants)


def users_as_of_job(spark: SparkSession, data_dir: str, instant: datetime = datetime(1999, 1, 1, tzinfo=UTC)) -> DataFrame:
    """Point-in-time view: the version of each user valid at ``instant``."""
    history = user_history_until(spark, data_dir)
    t = F.lit(as_utc(instant))
    valid = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    return history.where(valid).select("user_id", "gender", "age", "occupation", "zip_code", "valid_from")


def user_version_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: versions held, start of the current version, start of the first version."""
    history = user_history_until(spark, data_dir)
    return history.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(F.when(F.col("is_current"), F.col("valid_from"))).alias("current_from"),
        F.min("valid_from").alias("first_from"),
    )




def user_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load instant of the user history: users first loaded, users given a new version, versions closed.

    One aggregate over the history; a version that is not its user's first is a change.
    """
    history = user_history_until(spark, data_dir)
    first = F.min("valid_from").over(Window.partitionBy("user_id"))
    versions = history.withColumn("is_first", F.col("valid_from") == first)
    opened = versions.groupBy(F.col("valid_from").alias("loaded_at")).agg(
        F.count_if("is_first").alias("new_users"), F.count_if(~F.col("is_first")).alias("changed_users")
    )
    closed = history.where(F.col("valid_to").isNotNull()).groupBy(F.col("valid_to").alias("loaded_at")).agg(
        F.count(F.lit(1)).alias("closed_versions")
    )
    return opened.join(closed, "loaded_at", "full_outer").select(
        "loaded_at",
        F.coalesce("new_users", F.lit(0)).alias("new_users"),
        F.coalesce("changed_users", F.lit(0)).alias("changed_users"),
        F.coalesce("closed_versions", F.lit(0)).alias("closed_versions"),
    )


# DuckDB statements for the dimension jobs. __TOK(x)__ maps null tokens to NULL, __STRIP(x)__ removes
# edge Unicode white space, __TITLE(x)__ title-cases runs of letters.
_SQL_WS = r"'^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$'"


def _sql(text: str) -> str:
    import re

    def tok(m):
        return f"(CASE WHEN {m.group(1)} IN ('NaN','NA','N/A','null','None','') THEN NULL ELSE {m.group(1)} END)"

    def strip(m):
        return f"regexp_replace({m.group(1)}, {_SQL_WS}, '', 'g')"

    def title(m):
        return (
            f"array_to_string(list_transform(regexp_extract_all(regexp_replace({m.group(1)}, {_SQL_WS}, '', 'g'), "
            r"'(\pL+|\PL+)'), lambda r: CASE WHEN regexp_matches(r, '^\pL') THEN upper(r[1]) || lower(r[2:]) "
            "ELSE r END), '')"
        )

    text = re.sub(r"__TOK\((\w+)\)__", tok, text)
    text = re.sub(r"__STRIP\((\w+)\)__", strip, text)
    return re.sub(r"__TITLE\((\w+)\)__", title, text)


_SILVER_USERS_CTE = _sql(
    """
raw AS (
  SELECT DISTINCT drop_date, user_id, age, __TOK(gender)__ AS g, __TOK(occupation)__ AS o, __TOK(zip_code)__ AS z
  FROM user_feed WHERE user_id IS NOT NULL),
silver AS (
  SELECT drop_date, user_id, age, upper(__STRIP(g)__) AS gender, __TITLE(o)__ AS occupation, __STRIP(z)__ AS zip_code
  FROM raw)
"""
)

_GOLD_USERS_CTE = _sql(
    """
raw AS (
  SELECT DISTINCT drop_date, user_id, age, __TOK(gender)__ AS g, __TOK(occupation)__ AS o, __TOK(zip_code)__ AS z
  FROM user_feed WHERE user_id IS NOT NULL AND drop_date <= __UNTIL__),
silver AS (
  SELECT drop_date, user_id, age, upper(__STRIP(g)__) AS gender, __TITLE(o)__ AS occupation, __STRIP(z)__ AS zip_code
  FROM raw),
refused AS (
  SELECT DISTINCT drop_date FROM silver GROUP BY drop_date, user_id
  HAVING count(*) > 1 OR count(*) FILTER (WHERE length(gender) > 1) > 0),
accepted AS (SELECT * FROM silver WHERE drop_date NOT IN (SELECT drop_date FROM refused)),
steps AS (
  SELECT *, row_number() OVER w AS step,
         lag(coalesce(occupation, '')) OVER w AS prev_o, lag(coalesce(zip_code, '')) OVER w AS prev_z
  FROM accepted WINDOW w AS (PARTITION BY user_id ORDER BY drop_date)),
opened AS (
  SELECT user_id, gender, age, occupation, zip_code, CAST(drop_date AS TIMESTAMP) AS valid_from FROM steps
  WHERE step = 1 OR prev_o <> coalesce(occupation, '') OR prev_z <> coalesce(zip_code, '')),
history AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to FROM opened)
"""
)

_HISTORY_BEFORE = _GOLD_USERS_CTE.replace("__UNTIL__", "DATE '1998-03-29'")
_GOLD_USERS_CTE = _GOLD_USERS_CTE.replace("__UNTIL__", "DATE '2999-12-31'")

# One merge: the history after the drops up to 1998-03-29 and the silver batch of 1998-04-05.
_MERGE_CTE = (
    "WITH "
    + _HISTORY_BEFORE
    + _sql(""",
target AS (SELECT user_id, gender, age, occupation, zip_code, valid_from, valid_to, valid_to IS NULL AS is_current FROM history),
braw AS (
  SELECT DISTINCT user_id, age, __TOK(gender)__ AS g, __TOK(occupation)__ AS o, __TOK(zip_code)__ AS z
  FROM user_feed WHERE user_id IS NOT NULL AND drop_date = DATE '1998-04-05'),
batch AS (
  SELECT user_id, age, upper(__STRIP(g)__) AS gender, __TITLE(o)__ AS occupation, __STRIP(z)__ AS zip_code FROM braw),
cur AS (SELECT * FROM target WHERE is_current),
cmp AS (
  SELECT b.*, c.user_id IS NOT NULL AS has_current,
         c.user_id IS NOT NULL AND (coalesce(b.occupation, '') <> coalesce(c.occupation, '')
                                    OR coalesce(b.zip_code, '') <> coalesce(c.zip_code, '')) AS changed
  FROM batch b LEFT JOIN cur c USING (user_id)),
changed_keys AS (SELECT DISTINCT user_id FROM cmp WHERE changed),
closing AS (
  SELECT user_id, gender, age, occupation, zip_code, valid_from, TIMESTAMP '1998-04-05' AS valid_to, false AS is_current
  FROM cur WHERE user_id IN (SELECT user_id FROM changed_keys)),
opening AS (
  SELECT user_id, gender, age, occupation, zip_code, TIMESTAMP '1998-04-05' AS valid_from,
         CAST(NULL AS TIMESTAMP) AS valid_to, true AS is_current
  FROM batch WHERE user_id IN (SELECT user_id FROM changed_keys)),
new_keys AS (SELECT DISTINCT user_id FROM cmp WHERE NOT has_current),
batch_refused AS (
  SELECT count(*) > 0 AS r FROM (SELECT user_id FROM batch GROUP BY user_id
  HAVING count(*) > 1 OR count(*) FILTER (WHERE length(gender) > 1) > 0))
""")
)

NEW_USER_KEYS_SQL = _MERGE_CTE + "SELECT user_id FROM new_keys"
CHANGED_USER_KEYS_SQL = _MERGE_CTE + "SELECT user_id FROM changed_keys"
ATTRIBUTES_CHANGED_SQL = _MERGE_CTE + "SELECT user_id, bool_or(changed) AS changed FROM cmp WHERE has_current GROUP BY user_id"
EXPIRE_VERSIONS_SQL = _MERGE_CTE + "SELECT * FROM closing"
OPEN_VERSIONS_SQL = _MERGE_CTE + "SELECT * FROM opening"
MERGE_USERS_SQL = (
    _MERGE_CTE
    + """SELECT * FROM target WHERE (SELECT r FROM batch_refused)
UNION ALL
SELECT * FROM (
  SELECT * FROM target WHERE NOT (is_current AND user_id IN (SELECT user_id FROM changed_keys))
  UNION ALL SELECT * FROM closing
  UNION ALL SELECT * FROM opening
  UNION ALL SELECT user_id, gender, age, occupation, zip_code, TIMESTAMP '1998-04-05', CAST(NULL AS TIMESTAMP), true
            FROM batch WHERE user_id IN (SELECT user_id FROM new_keys)) WHERE NOT (SELECT r FROM batch_refused)"""
)

SILVER_USERS_SQL = (
    "WITH "
    + _SILVER_USERS_CTE
    + "SELECT user_id, age, gender, occupation, zip_code FROM silver WHERE drop_date = DATE '1998-04-05'"
)

CONFORM_USERS_SQL = (
    "WITH "
    + _SILVER_USERS_CTE
    + """SELECT user_id, gender, age, occupation, zip_code, TIMESTAMP '1998-04-05' AS valid_from,
       CAST(NULL AS TIMESTAMP) AS valid_to, true AS is_current FROM silver WHERE drop_date = DATE '1998-04-05'"""
)

GOLD_USERS_SQL = (
    "WITH "
    + _GOLD_USERS_CTE
    + "SELECT user_id, gender, age, occupation, zip_code, valid_from, valid_to, valid_to IS NULL AS is_current FROM history"
)

USERS_AS_OF_SQL = (
    "WITH "
    + _GOLD_USERS_CTE
    + """SELECT user_id, gender, age, occupation, zip_code, valid_from FROM history
WHERE valid_from <= TIMESTAMP '1999-01-01' AND (valid_to IS NULL OR TIMESTAMP '1999-01-01' < valid_to)"""
)

USER_VERSION_COUNTS_SQL = (
    "WITH "
    + _GOLD_USERS_CTE
    + """SELECT user_id, count(*) AS versions, max(valid_from) FILTER (WHERE valid_to IS NULL) AS current_from,
       min(valid_from) AS first_from FROM history GROUP BY user_id"""
)

_SILVER_MOVIES_CTE = _sql(
    """
mraw AS (
  SELECT DISTINCT drop_date, item_id, __TOK(movie_title)__ AS t, __TOK(release_date)__ AS rd_text,
         __TOK(IMDb_URL)__ AS u, __TOK(primary_genre)__ AS g
  FROM movie_feed),
mparsed AS (
  SELECT DISTINCT drop_date, item_id, t, u, g, CASE
    WHEN regexp_full_match(rd_text, '\\d{1,2}-[A-Za-z]{3}-\\d{4}') THEN CAST(try_strptime(lower(rd_text), '%d-%b-%Y') AS TIMESTAMP)
    WHEN regexp_full_match(rd_text, '\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(rd_text, '%Y-%m-%d') AS TIMESTAMP)
    END AS rd
  FROM mraw),
msilver AS (
  SELECT drop_date, item_id, __STRIP(t)__ AS movie_title, rd AS release_date, __STRIP(u)__ AS imdb_url,
         __TITLE(g)__ AS primary_genre
  FROM mparsed
  WHERE rd <= least(CAST(drop_date AS TIMESTAMP), TIMESTAMP '1997-09-28') AND item_id IS NOT NULL AND t IS NOT NULL),
mrefused AS (SELECT DISTINCT drop_date FROM msilver GROUP BY drop_date, item_id HAVING count(*) > 1),
maccepted AS (SELECT * FROM msilver WHERE drop_date NOT IN (SELECT drop_date FROM mrefused))
"""
)

GOLD_MOVIES_SQL = (
    "WITH "
    + _SILVER_MOVIES_CTE
    + """SELECT item_id, movie_title, release_date, imdb_url, primary_genre FROM maccepted
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY drop_date DESC) = 1"""
)

SILVER_MOVIES_SQL = (
    "WITH "
    + _SILVER_MOVIES_CTE
    + "SELECT item_id, movie_title, release_date, imdb_url, primary_genre FROM msilver WHERE drop_date = DATE '1998-04-05'"
)

MERGE_MOVIES_SQL = (
    "WITH "
    + _SILVER_MOVIES_CTE
    + """,
target AS (
  SELECT item_id, movie_title, release_date, imdb_url, primary_genre FROM maccepted WHERE drop_date <= DATE '1998-03-29'
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY drop_date DESC) = 1),
source AS (SELECT item_id, movie_title, release_date, imdb_url, primary_genre FROM msilver WHERE drop_date = DATE '1998-04-05'),
refused AS (SELECT count(*) > 0 AS r FROM (SELECT item_id FROM source GROUP BY item_id HAVING count(*) > 1))
SELECT * FROM target WHERE (SELECT r FROM refused) OR item_id NOT IN (SELECT item_id FROM source)
UNION ALL
SELECT * FROM source WHERE NOT (SELECT r FROM refused)"""
)

BATCH_CONSTRAINTS_SQL = (
    "WITH "
    + _SILVER_MOVIES_CTE
    + ", "
    + _SILVER_USERS_CTE
    + """
SELECT 'movies' AS dataset, drop_date, 'duplicate_key' AS rule, count(*) AS violations
FROM (SELECT drop_date, item_id FROM msilver GROUP BY drop_date, item_id HAVING count(*) > 1) GROUP BY drop_date
UNION ALL
SELECT 'users', drop_date, 'duplicate_key', count(*)
FROM (SELECT drop_date, user_id FROM silver GROUP BY drop_date, user_id HAVING count(*) > 1) GROUP BY drop_date
UNION ALL
SELECT 'users', drop_date, 'long_gender', count(*) FROM silver WHERE length(gender) > 1 GROUP BY drop_date"""
)
