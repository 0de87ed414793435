"""Column expressions built from Spark's own functions (JVM side, inside whole-stage codegen)."""

from tierload.functions.text import (
    cast_zip_text,
    is_missing,
    null_tokens_to_null,
    str_strip,
    str_title,
    str_upper,
)
from tierload.functions.time import (
    epoch_to_timestamp,
    mark_text,
    month_bounds,
    month_key,
    months_for_window,
    parse_mark,
    parse_release_date,
    utc_to_naive,
    naive_to_utc,
    week_start,
)

__all__ = [
    "cast_zip_text",
    "is_missing",
    "null_tokens_to_null",
    "str_strip",
    "str_title",
    "str_upper",
    "epoch_to_timestamp",
    "mark_text",
    "month_bounds",
    "month_key",
    "months_for_window",
    "parse_mark",
    "parse_release_date",
    "utc_to_naive",
    "naive_to_utc",
    "week_start",
]
