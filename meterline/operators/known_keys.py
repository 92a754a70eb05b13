"""The keys a table holds, kept in buckets so that no load has to shuffle them again.

An insert-only load asks for each new row whether its key is stored already. The stored keys
outgrow every load, so they are written once into buckets of their hash; a load then brings
only its own rows to these buckets.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Buckets of a new key table. Their number stays for good: choose it for the table's final size.
BUCKETS = 16


@dataclass
class KnownKeys:
    """Keys by the load that brought them, as the session's table ``name``."""

    spark: SparkSession
    name: str
    key: str
    buckets: int

    def lacking(self, batch: DataFrame, load: str) -> DataFrame:
        """Rows of ``batch`` whose key no other load brought; repeats inside the batch all stay."""
        known = self.spark.table(self.name).where(F.col("load") != load).select(self.key)
        return batch.join(known.hint("merge"), self.key, "left_anti").select(*batch.columns)

    def add(self, batch: DataFrame, load: str) -> None:
        """Remember the keys of ``batch``; doing so again is harmless."""
        keys = batch.select(self.key, F.lit(load).alias("load")).where(F.col(self.key).isNotNull())
        keys.repartition(self.buckets, self.key).write.insertInto(self.name)

    def forget(self) -> None:
        """Forget all keys."""
        self.spark.createDataFrame([], f"{self.key} string, load string").write.insertInto(self.name, overwrite=True)


@contextmanager
def known_keys(spark: SparkSession, path: str, key: str, buckets: int = BUCKETS) -> Iterator[KnownKeys]:
    """The text keys stored at ``path``, under a name that is given up afterwards; the files stay."""
    name = f"known_keys_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} ({key} STRING, load STRING) USING parquet "
              f"CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'")
    try:
        yield KnownKeys(spark, name, key, buckets)
    finally:
        spark.sql(f"DROP TABLE {name}")
