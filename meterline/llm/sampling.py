"""Choosing a bounded training sample of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1 << 20


def within_budget(rows: DataFrame, label: str, characters: int) -> DataFrame:
    """About ``characters`` characters of text for each value of ``label``, with the share taken as ``share``.

    Whole rows are taken by a hash of their id, so the choice doesn't depend on how the
    rows are spread over tasks. A label with less text than that is taken whole. ``label``
    must have few distinct values; rows without a label are left out.
    """
    sizes = rows.where(F.col(label).isNotNull()).groupBy(label).agg(F.sum(F.length("text")).alias("size")).collect()
    if not sizes:
        return rows.withColumn("share", F.lit(1.0)).where(F.lit(False))
    pairs = [x for row in sizes for x in (F.lit(row[label]), F.lit(min(1.0, characters / max(row["size"] or 0, 1))))]
    share = F.create_map(*pairs)[F.col(label)]
    part = F.pmod(F.xxhash64(F.lit("training sample"), "doc_id"), F.lit(PARTS))
    return rows.where(F.col(label).isNotNull()).withColumn("share", share).where(part < F.col("share") * PARTS)
