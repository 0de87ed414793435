"""Text cleaning expressions.

Spark's ``trim`` only removes spaces and ``initcap`` capitalises after
whitespace only, so stripping and title-casing are built from regular
expressions and higher-order array functions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

from tierload.specs import NULL_TOKENS

# Leading or trailing runs of any Unicode white space (tab, newline, no-break space, em space, ...).
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"
# A string split into alternating runs of letters and of non-letters.
LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def str_strip(c: Column | str) -> Column:
    """Remove leading and trailing white space of every kind; inner text is unchanged."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def str_upper(c: Column | str) -> Column:
    """Strip, then upper-case by Unicode rules."""
    return F.upper(str_strip(c))


def str_title(c: Column | str) -> Column:
    """Strip, then capitalise the first letter of every run of letters and lower-case the rest.

    ``sci-fi`` gives ``Sci-Fi``, ``children's`` gives ``Children'S``, ``3d concert`` gives ``3D Concert``.
    """
    runs = F.regexp_extract_all(str_strip(c), F.lit(LETTER_RUNS), F.lit(1))
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(r.substr(F.lit(1), F.lit(1))), F.lower(r.substr(F.lit(2), F.length(r)))),
        ).otherwise(r),
    )
    return F.array_join(cased, "")


def null_tokens_to_null(c: Column | str) -> Column:
    """Text exactly equal to a null token (``NaN``, ``NA``, ``N/A``, ``null``, ``None``, empty) becomes null."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def cast_zip_text(c: Column | str) -> Column:
    """Zip codes as stripped text: leading zeros survive, missing stays null (never ``'nan'``)."""
    return str_strip(null_tokens_to_null(_col(c).cast("string")))


def is_missing(c: Column | str, data_type: T.DataType) -> Column:
    """True where a value is null, a floating NaN, or text exactly equal to a null token."""
    c = _col(c)
    cond = c.isNull()
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        cond = cond | F.isnan(c)
    if isinstance(data_type, T.StringType):
        cond = cond | c.isin(*NULL_TOKENS)
    return F.coalesce(cond, F.lit(False))
