"""Parquet tables partitioned by month, written by Spark alone.

A month is replaced through Spark's dynamic partition overwrite: the new files are
complete before the old month goes. A table that many loads add to is also partitioned by
the load, so that a load that was stopped, or runs again for another reason, replaces its
own rows and nobody else's. A writer stopped while its months are moved into place must run
again. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_if_absent(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The typed Parquet table at ``path``; an empty one is created first if there is none."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


class FileSystem:
    """The Hadoop file system of the session, for listing, renaming and markers."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._p(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._p(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._p(path))

    def rename(self, src: str, dst: str) -> None:
        parent = self._p(dst).getParent()
        if parent is not None:
            self._fs(dst).mkdirs(parent)
        if not self._fs(src).rename(self._p(src), self._p(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def delete(self, path: str) -> None:
        """Delete a folder this library created during the current run."""
        self._fs(path).delete(self._p(path), True)

    def children(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs(path).listStatus(self._p(path))]

    def set_modified(self, path: str, millis: int) -> None:
        """Set a file's modification time (file sources order new files by it)."""
        self._fs(path).setTimes(self._p(path), millis, -1)

    def write_text(self, path: str, text: str) -> None:
        out = self._fs(path).create(self._p(path), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs(path).open(self._p(path))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)


@dataclass
class PartitionedTable:
    """A Parquet table partitioned by ``partition_col``, derived from the rows by ``partition_expr``.

    With ``by_load``, it is further partitioned by ``load``, the name of the load that brought a row.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_col: str
    partition_expr: Column
    partition_type: str = "date"
    by_load: bool = False
    spread_by: str | None = None

    @property
    def fs(self) -> FileSystem:
        return FileSystem(self.spark)

    def full_schema(self) -> StructType:
        part = StructType.fromDDL(f"{self.partition_col} {self.partition_type}").fields
        return StructType(list(self.schema.fields) + part + [StructField("load", StringType())] * self.by_load)

    def _write(self, df: DataFrame, overwrite: str) -> None:
        """Write ``df`` over the partitions it has rows for (``dynamic``) or over the whole table (``static``).

        With adaptive execution the rebalance splits a partition that holds a
        large share of the rows into several tasks and merges small ones, so
        files stay near the advisory size (``spark.sql.adaptive.advisoryPartitionSizeInBytes``)
        at any scale instead of one file per partition per producing task. Rows of only a
        few partitions would leave most of the cluster idle that way; ``spread_by``, a column
        of many values, deals them out to all tasks.
        """
        parts = [self.partition_col] + ["load"] * self.by_load
        (df.hint("rebalance", self.partition_col, *[self.spread_by] * bool(self.spread_by)).sortWithinPartitions(self.partition_col)
         .write.mode("overwrite").option("partitionOverwriteMode", overwrite).partitionBy(*parts).parquet(self.path, compression="zstd"))

    def read(self) -> DataFrame:
        """All rows with the partition columns; the data columns keep the declared order."""
        return create_if_absent(self.spark, self.path, self.full_schema())

    def rows(self) -> DataFrame:
        """All rows without the partition columns."""
        return self.read().select(*self.schema.fieldNames())

    def with_partition(self, df: DataFrame, load: str | None = None) -> DataFrame:
        rows = df.select(*self.schema.fieldNames()).withColumn(self.partition_col, self.partition_expr.cast(self.partition_type))
        return rows.withColumn("load", F.lit(load or uuid.uuid4().hex[:12])) if self.by_load else rows

    def partitions_of(self, df: DataFrame) -> list:
        """Distinct partition values of ``df`` (one per calendar period, so a short list)."""
        return [r[0] for r in self.with_partition(df).select(self.partition_col).distinct().collect()]

    def loads(self) -> set[str]:
        """The loads that have rows in the table; only folder names and file footers are read."""
        return {r.load for r in self.read().select("load").distinct().collect()}

    def rows_of_load(self, load: str) -> DataFrame:
        """Rows that one load brought, with the partition columns; no other load's files are read."""
        return self.read().where(F.col("load") == load)

    def read_partitions(self, values: list) -> DataFrame:
        """Rows of the listed partitions; no other folder is read."""
        part = F.col(self.partition_col)
        known = part.isin([v for v in values if v is not None])
        return self.read().where(known | part.isNull() if None in values else known)

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Add rows; the same ``load`` again replaces what it added before. Needs a table kept ``by_load``."""
        if not self.by_load:
            raise ValueError("only tables kept by load can be added to; replace whole months instead")
        self._write(self.with_partition(df, load), "dynamic")

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table."""
        self._write(self.with_partition(df), "static")

    def clear(self) -> None:
        """Empty the table."""
        self.overwrite(self.spark.createDataFrame([], self.schema))

    def replace_partitions(self, new_rows: DataFrame, values: list) -> None:
        """Make the listed partitions hold exactly ``new_rows`` (other partitions untouched).

        Rows of ``new_rows`` outside the listed partitions are an error; listed
        partitions that get no rows are emptied.
        """
        if self.by_load:
            raise ValueError("a table kept by load can only be added to")
        part = F.col(self.partition_col)
        listed = F.lit(False)
        for value in values:
            listed = listed | part.eqNullSafe(F.lit(value).cast(self.partition_type))
        guard = F.when(listed, F.lit(True)).otherwise(F.raise_error(F.lit("row outside the partitions being replaced")))
        folders = [f"{self.path}/{self.partition_col}={NULL_PARTITION if v is None else v}" for v in values]
        before = {folder: self.fs.children(folder) for folder in folders}
        self._write(self.with_partition(new_rows).where(guard), "dynamic")
        for folder, files in before.items():
            # A partition that still has its old files got no rows, so Spark left it alone.
            if files and self.fs.children(folder) == files:
                self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(folder)


def months_overlapping(start: str, end: str) -> list[dt.date]:
    """First days of the months that overlap ``[start, end)``."""
    s = dt.datetime.fromisoformat(start)
    e = dt.datetime.fromisoformat(end)
    out = []
    m = dt.date(s.year, s.month, 1)
    while dt.datetime(m.year, m.month, 1) < e:
        out.append(m)
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return out
