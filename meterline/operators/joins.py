"""Lookup joins.

Lookups (zones, payment types) are broadcast only after their size is checked
against a bound; a lookup that has grown past it is joined by an ordinary
shuffle join, which adaptive execution may still turn into a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(dim)`` if it holds at most ``max_rows`` rows, else ``dim`` as is.

    The check runs a count limited to ``max_rows + 1`` rows, so it stays cheap
    even on a large table.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def left_lookup(fact: DataFrame, dim: DataFrame, fact_key: Column, dim_key: str, columns: dict[str, str],
                max_rows: int | None = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left join adding ``columns`` (dim column -> new name); unmatched rows get NULLs.

    The lookup's key must be unique, so the fact keeps its row count.
    ``max_rows=None`` means the caller has already sized the lookup (e.g. once
    for a whole stream) and its own broadcast decision stands.
    """
    small = dim.select(F.col(dim_key).alias("__lookup_key"), *[F.col(k).alias(v) for k, v in columns.items()])
    if max_rows is not None:
        small = bounded_broadcast(small, max_rows)
    return fact.join(small, fact_key == small["__lookup_key"], "left").drop("__lookup_key")


def role_playing_lookup(fact: DataFrame, dim: DataFrame, dim_key: str, roles: dict[str, str],
                        columns: list[str], max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join one dimension once per role (e.g. pickup and dropoff), keeping every fact row.

    ``roles`` maps a role prefix to the fact's key column; the dimension's columns
    come back as ``<prefix>_<column>``.
    """
    small = bounded_broadcast(dim.select(dim_key, *columns), max_rows)
    out = fact
    for prefix, fact_key in roles.items():
        side = small.select(
            F.col(dim_key).alias(f"__{prefix}_key"), *[F.col(c).alias(f"{prefix}_{c}") for c in columns]
        )
        out = out.join(side, out[fact_key] == side[f"__{prefix}_key"], "left").drop(f"__{prefix}_key")
    return out
