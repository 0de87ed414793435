"""Keyed merges: type 1 and type 2 dimensions and the fact upsert.

Each merge is one ``full_outer`` equi-join on the business key, so Catalyst
plans a single shuffle (or a broadcast when AQE measures a side as small)
and every output row is chosen by a "matched" flag, never by coalescing
values, so that a null in the source overwrites the target.

All merges assume unique, non-null keys in the source; ``check_batch`` in
``operators.quality`` enforces that before any write.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from tierload.specs import as_utc

_T = "__in_target"
_S = "__in_source"


def attributes_differ(tracked: Sequence[str], types: dict) -> Column:
    """True when any tracked column of target ``t`` and source ``s`` differs.

    For text, null and the empty string are equal; other types compare null-safely.
    """
    cond = F.lit(False)
    for c in tracked:
        a, b = F.col(f"t.{c}"), F.col(f"s.{c}")
        if isinstance(types.get(c), T.StringType):
            cond = cond | (F.coalesce(a, F.lit("")) != F.coalesce(b, F.lit("")))
        else:
            cond = cond | ~a.eqNullSafe(b)
    return cond


def _types(df: DataFrame) -> dict:
    return {f.name: f.dataType for f in df.schema.fields}


def current_versions(history: DataFrame) -> DataFrame:
    """The open version of every key."""
    return history.where(F.col("is_current"))


def compare_batch(history: DataFrame, batch: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Every batch row with ``has_current`` and ``changed`` against the key's current version."""
    cur = current_versions(history).select(*keys, *tracked).withColumn(_T, F.lit(True))
    j = batch.alias("s").join(cur.alias("t"), list(keys), "left")
    diff = attributes_differ(tracked, _types(batch))
    has = F.coalesce(F.col(_T), F.lit(False))
    return j.select(
        *keys,
        *[F.col(f"s.{c}") for c in batch.columns if c not in keys],
        has.alias("has_current"),
        (has & diff).alias("changed"),
    )


def attributes_changed(history: DataFrame, batch: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Per batch key with a current version: whether any of its batch rows changed a tracked value."""
    return (
        compare_batch(history, batch, keys, tracked)
        .where("has_current")
        .groupBy(*keys)
        .agg(F.bool_or("changed").alias("changed"))
    )


def new_keys(history: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch keys with no current version (never seen, or only closed versions)."""
    return batch.select(*keys).distinct().join(current_versions(history).select(*keys), list(keys), "left_anti")


def changed_keys(history: DataFrame, batch: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Keys whose current version differs from at least one batch row in a tracked column."""
    return attributes_changed(history, batch, keys, tracked).where("changed").select(*keys)


def expire_versions(
    history: DataFrame, batch: DataFrame, keys: Sequence[str], tracked: Sequence[str], as_of: datetime
) -> DataFrame:
    """The current versions of changed keys, closed at ``as_of``."""
    return (
        current_versions(history)
        .join(changed_keys(history, batch, keys, tracked), list(keys), "left_semi")
        .withColumn("valid_to", F.lit(as_utc(as_of)))
        .withColumn("is_current", F.lit(False))
    )


def open_versions(
    history: DataFrame, batch: DataFrame, keys: Sequence[str], tracked: Sequence[str], as_of: datetime
) -> DataFrame:
    """New current versions from the batch rows of changed keys, starting at ``as_of``."""
    return with_version_columns(
        batch.join(changed_keys(history, batch, keys, tracked), list(keys), "left_semi"), as_of
    ).select(*history.columns)


def with_version_columns(df: DataFrame, as_of: datetime) -> DataFrame:
    """Open versions: ``valid_from = as_of``, ``valid_to`` null, ``is_current`` true."""
    return df.withColumns(
        {
            "valid_from": F.lit(as_utc(as_of)),
            "valid_to": F.lit(None).cast("timestamp"),
            "is_current": F.lit(True),
        }
    )


def merge_scd1(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Type 1: insert new keys; a matched key takes every non-key column of the source, nulls included."""
    keys = list(keys)
    j = target.withColumn(_T, F.lit(True)).alias("t").join(
        source.select(*target.columns).withColumn(_S, F.lit(True)).alias("s"), keys, "full_outer"
    )
    in_s = F.col(_S).isNotNull()
    cols = [F.col(k) for k in keys] + [
        F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in target.columns if c not in keys
    ]
    return j.select(*cols).select(*target.columns)


def merge_fact(target: DataFrame, source: DataFrame, keys: Sequence[str], update_cols: Sequence[str]) -> DataFrame:
    """Upsert on ``keys``: a matched row takes ``update_cols`` from the source; unmatched source rows insert.

    Nothing is deleted; other columns of a matched row keep their target values.
    """
    keys = list(keys)
    j = target.withColumn(_T, F.lit(True)).alias("t").join(
        source.select(*target.columns).withColumn(_S, F.lit(True)).alias("s"), keys, "full_outer"
    )
    in_s, in_t = F.col(_S).isNotNull(), F.col(_T).isNotNull()
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in update_cols:
            cols.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return j.select(*cols)


def merge_scd2(
    history: DataFrame, batch: DataFrame, keys: Sequence[str], tracked: Sequence[str], as_of: datetime
) -> DataFrame:
    """Type 2: open new keys; close and reopen changed keys at ``as_of``; never delete.

    Only current versions take part in the join; closed versions pass through untouched. One
    ``full_outer`` join emits one or two rows per key through ``inline``, so the comparison is
    computed once. The whole batch row becomes the new version (all columns, not only tracked ones).
    """
    keys = list(keys)
    cols = history.columns
    value_cols = [c for c in cols if c not in keys and c not in ("valid_from", "valid_to", "is_current")]
    t = F.lit(as_utc(as_of))
    cur = current_versions(history).withColumn(_T, F.lit(True))
    src = batch.select(*keys, *value_cols).withColumn(_S, F.lit(True))
    j = cur.alias("t").join(src.alias("s"), keys, "full_outer")
    in_t, in_s = F.col(_T).isNotNull(), F.col(_S).isNotNull()
    changed = in_t & in_s & attributes_differ(tracked, _types(batch))

    def version(side: str, valid_from: Column, valid_to: Column, current: Column) -> Column:
        fields = [F.col(k).alias(k) for k in keys] + [F.col(f"{side}.{c}").alias(c) for c in value_cols]
        return F.struct(
            *fields,
            valid_from.alias("valid_from"),
            valid_to.cast("timestamp").alias("valid_to"),
            current.alias("is_current"),
        )

    keep = version("t", F.col("t.valid_from"), F.col("t.valid_to"), F.lit(True))
    closed = version("t", F.col("t.valid_from"), t, F.lit(False))
    opened = version("s", t, F.lit(None), F.lit(True))
    rows = (
        F.when(changed, F.array(closed, opened))
        .when(in_t, F.array(keep))
        .otherwise(F.array(opened))
    )
    merged = j.select(F.inline(rows)).select(*cols)
    return history.where(~F.col("is_current")).unionByName(merged)
