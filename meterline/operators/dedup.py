"""Keep one row per key, chosen by an explicit order.

Implemented as ``row_number() == 1`` over a window, which Spark plans with a
partial group limit before the shuffle: every map task forwards at most one
row per key, so a key holding a third of all rows does not land whole on one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_one(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys`` (NULLs equal): the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def keep_first(df: DataFrame, keys: list[str], by: str, tie_breakers: list[str]) -> DataFrame:
    """Earliest ``by`` wins (NULL last); ties go to the smallest tie-breakers, NULLs last."""
    order = [F.col(by).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_breakers]
    return keep_one(df, keys, order)


def keep_latest(df: DataFrame, keys: list[str], version: str, tie_breakers: list[str]) -> DataFrame:
    """Latest ``version`` wins (NULL last); ties go to the smallest tie-breakers, NULLs last."""
    order = [F.col(version).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_breakers]
    return keep_one(df, keys, order)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (a top-k report; Spark keeps k rows per task)."""
    return df.orderBy(*order).limit(k)


def top_per_group(df: DataFrame, keys: list[Column | str], order: list[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows by ``order`` within each group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= k).drop("__rank")
