"""Column functions that read and label the coded fields of trip records.

Code fields (vendor, rate code, locations) land as raw text such as ``'2'``,
``' 2'`` or ``'2.0'``.  They are read as whole numbers either safely (anything
else becomes NULL) or strictly (anything else fails the job).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that denotes a whole number once blanks are trimmed: '2', '+2', '2.0', '2.'.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
_INTEGER_PART = r"^([+-]?[0-9]+)"

# Vendor code -> vendor name; any other code has no name.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str, strict: bool = False, dtype: str = "int") -> Column:
    """Read trimmed whole-number text as ``dtype``.

    ``strict=False`` turns any other text into NULL (a safe cast); ``strict=True``
    raises an error naming the bad value.  NULL stays NULL.  Numeric input is
    read through its text form, so ints and whole doubles pass unchanged.

    Plain integer text takes a direct cast; only text that fails it (such as
    ``'2.0'``) goes through the pattern, which keeps the common case cheap.
    """
    c = _as_col(c)
    text = F.trim(c.cast("string"))
    digits = F.regexp_extract(text, _INTEGER_PART, 1)
    is_whole = text.rlike(WHOLE_NUMBER_PATTERN)
    direct = text.try_cast("bigint").try_cast(dtype) if dtype != "double" else text.try_cast("bigint").cast("double")
    if strict:
        slow = (
            F.when(c.isNull(), F.lit(None).cast(dtype))
            .when(is_whole, digits.cast(dtype))
            .otherwise(F.raise_error(F.concat(F.lit("not a whole number: '"), text, F.lit("'"))).cast(dtype))
        )
    else:
        slow = F.when(is_whole, digits.try_cast(dtype))
    return F.coalesce(direct, slow)


def safe_cast(c: Column | str, dtype: str) -> Column:
    """A cast that gives NULL instead of failing on bad input."""
    return _as_col(c).try_cast(dtype)


def vendor_name(code: Column | str) -> Column:
    """Vendor name for a vendor code; codes without a name give NULL."""
    code = _as_col(code)
    expr = None
    for k, name in VENDOR_NAMES.items():
        expr = F.when(code == k, F.lit(name)) if expr is None else expr.when(code == k, F.lit(name))
    return expr


def vendor_name_sql(arg: str) -> str:
    """The same mapping as a SQL ``CASE`` over ``arg``."""
    arms = " ".join(f"WHEN {k} THEN '{v}'" for k, v in VENDOR_NAMES.items())
    return f"CASE {arg} {arms} END"
