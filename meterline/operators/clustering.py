"""Parquet tables clustered by several columns at once.

Sorting by one column after another helps only filters on the first. Here the bits of the
columns' ranks are interleaved into one place on a curve, so rows that are close in any
of the columns tend to be stored together, and a filter on either skips most row groups.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranks go up to 2 ** RANK_BITS - 1: finer ones would separate rows that share a row group anyway.
RANK_BITS = 6


def ranks(df: DataFrame, columns: list[str]) -> list[Column]:
    """For each numeric column, the share of smaller values in steps of 2 ** -RANK_BITS; NULL counts as the smallest.

    Shares use the whole range of ranks even where a column has few values.
    """
    steps = [i / 2 ** RANK_BITS for i in range(1, 2 ** RANK_BITS)]
    limits = df.agg(*(F.percentile_approx(c, steps).alias(c) for c in columns)).first()
    return [reduce(Column.__add__, (F.when(F.col(c) > limit, times).otherwise(0) for limit, times in sorted(Counter(limits[c] or []).items())),
                   F.lit(0)) for c in columns]


def curve_place(ranked: list[Column]) -> Column:
    """The ranks' bits interleaved, highest first."""
    bits = [F.shiftright(rank, b).bitwiseAND(F.lit(1)) for b in reversed(range(RANK_BITS)) for rank in ranked]
    return reduce(lambda place, bit: F.shiftleft(place, 1).bitwiseOR(bit), bits)


def write_interleaved(df: DataFrame, path: str, columns: list[str], rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as a new table clustered by the numeric ``columns`` alike; returns the stored table.

    ``df`` is read three times (for the ranks, for the ranges of the shuffle and to write), so
    it should be a stored table. ``rows_per_file`` limits the size of files; 0 sets no limit.
    """
    listed = df.select("*", F.array(*ranks(df, columns)).alias("__ranks"))
    placed = listed.select(*df.columns, curve_place([F.col("__ranks")[i] for i in range(len(columns))]).alias("__place"))
    (placed.repartitionByRange("__place").sortWithinPartitions("__place").drop("__place")
     .write.option("maxRecordsPerFile", rows_per_file).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def files_to_read(table: DataFrame, column: str) -> DataFrame:
    """``column_name, value, n_rows, files_read, files``: how many files a filter on each code can't skip.

    ``column`` holds codes, that is whole numbers from a short range. Readers skip a file
    whose smallest and largest code exclude the one they look for.
    """
    counts = table.groupBy(F.col(column).alias("value"), F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("n"))
    ranges = counts.groupBy("file").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    reads = ranges.select(F.explode(F.sequence("low", "high")).alias("value")).groupBy("value").agg(F.count("*").alias("files_read"))
    held = counts.where("value IS NOT NULL").groupBy("value").agg(F.sum("n").alias("n_rows")).join(reads, "value")
    total = F.broadcast(ranges.agg(F.count("*").alias("files")))
    return held.join(total).select(F.lit(column).alias("column_name"), "value", "n_rows", "files_read", "files")
