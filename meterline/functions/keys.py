"""Row fingerprints and surrogate keys.

Both hash the text of several columns with MD5.  Values are rendered the same
way everywhere: raw text as is, timestamps as ``yyyy-MM-dd HH:mm:ss`` with a
fraction only when it is non-zero, and doubles as their shortest decimal
without exponent or trailing ``.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# Text that stands for NULL inside a surrogate key; matches the key scheme of the source models.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(c: Column | str) -> Column:
    """Shortest decimal text of a double, without exponent or trailing ``.0``.

    Spark's own text of a double has the shortest digits or one more; it needs
    ``.0`` stripped (``10.0`` gives ``10``, ``-0.0`` gives ``-0``), and of 17
    digits the last is dropped if the rounded rest reads back equal.  In text
    with an exponent (below 0.001 or from 1e7 up) the decimal point is moved by
    as many places, so ``1e7`` gives ``10000000`` and no digit is lost.  NaN and
    infinities keep Spark's text.
    """
    c = _as_col(c)
    text, shorter = c.cast("string"), F.format_string("%.15e", c.cast("double"))
    text = F.when((F.length(text) > 17) & (shorter.try_cast("double") == c), shorter).otherwise(text)
    shape = r"^(-?)([0-9])\.([0-9]+)[eE][+]?(-?[0-9]+)$"
    sign, first, rest, places = (F.regexp_extract(text, shape, i) for i in (1, 2, 3, 4))
    digits = F.concat(first, F.regexp_replace(rest, "0+$", ""))
    point = places.try_cast("int") + 1
    missing = F.greatest(point - F.length(digits), F.lit(0))
    whole = F.concat(F.substring(digits, F.lit(1), point), F.repeat(F.lit("0"), missing))
    part = F.substring(digits, point + 1, F.length(digits))
    moved = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
             .when(part == "", whole).otherwise(F.concat(whole, F.lit("."), part)))
    return (F.when(text.rlike(shape), F.concat(sign, moved))
            .otherwise(F.regexp_replace(text, r"\.0$", "")))


def value_text(c: Column | str, dtype: DataType | None = None) -> Column:
    """Text of a value as the keys hash it (see the module docstring)."""
    c = _as_col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return double_text(c)
    return c.cast("string")


def row_fingerprint(df, cols: list[str], sep: str = "") -> Column:
    """MD5 of the columns' text joined by ``sep`` (none by default), NULL as empty.

    With no separator different tuples can share a fingerprint, as in the
    load process this reproduces; pass ``sep`` to avoid that.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [F.coalesce(value_text(df[c], types[c]), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def surrogate_key(df, cols: list[str]) -> Column:
    """MD5 of the columns' text joined by ``-``, NULL written as a fixed marker."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [F.coalesce(value_text(df[c], types[c]), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
