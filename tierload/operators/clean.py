"""Row and column cleaning operators: pure ``DataFrame -> DataFrame`` transforms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T


def normalized_names(names: Sequence[str], spaces_to_underscore: bool) -> list[str]:
    """Strip and lower-case column names; optionally turn inner spaces into ``_``.

    Raises ``ValueError`` when two names collide after normalising.
    """
    out = []
    for name in names:
        n = name.strip().lower()
        if spaces_to_underscore:
            n = n.replace(" ", "_")
        out.append(n)
    seen: dict[str, str] = {}
    for raw, n in zip(names, out):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {raw!r} both normalise to {n!r}")
        seen[n] = raw
    return out


def normalize_columns(df: DataFrame, spaces_to_underscore: bool) -> DataFrame:
    """Rename every column to its normalised name (a metadata-only projection)."""
    return df.toDF(*normalized_names(df.columns, spaces_to_underscore))


def drop_null_required(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column."""
    return df.dropna(how="any", subset=list(required))


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows equal in every listed column collapse to one; nulls compare equal.

    This is whole-row deduplication over ``columns`` (all columns by default), not a per-key one.
    """
    cols = list(columns) if columns else df.columns
    return df.select(*cols).distinct()


def union_all(first: DataFrame, second: DataFrame) -> DataFrame:
    """Concatenate by column name, keep repeats, fill absent columns with null."""
    return first.unionByName(second, allowMissingColumns=True)


def union_distinct(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored rows plus new rows, without duplicates."""
    return union_all(stored, new).distinct()


def conform_schema(
    df: DataFrame, schema: T.StructType, constants: Mapping[str, Column] | None = None
) -> DataFrame:
    """Select the target columns by name in target order and cast them; add constant columns.

    Casts are ANSI casts, so a value that cannot be cast fails the job instead of turning null.
    """
    constants = dict(constants or {})
    cols = []
    for field in schema.fields:
        expr = constants[field.name] if field.name in constants else F.col(field.name)
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)
