"""A first look at CSV files without a schema: the type that each column's values suggest.

Which types a value fits can be counted, and counts add up: over the rows of a task, over
the tasks of a file, over the files of a dataset. So one scan tells the type of every column,
and also which files alone would have suggested another one, as happens when a number
column is empty or whole in some months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE = r"^[+-]?[0-9]+$"
DECIMAL = r"(?i)^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|[+-]?inf(inity)?)$"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def fits(value: Column) -> dict[str, Column]:
    """Whether a filled value fits each type, in the order in which types are preferred."""
    return {
        "bigint": value.rlike(WHOLE) & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(DECIMAL),
        "timestamp": value.rlike(TIME) & value.try_cast("timestamp_ntz").isNotNull(),
    }


def suggested(counts: str) -> Column:
    """The first type that all filled values fit; text if there is none, or no value."""
    chosen = F.lit("string")
    for name in reversed(list(fits(F.lit("")))):
        chosen = F.when((F.col(f"{counts}.filled") > 0) & (F.col(f"{counts}.{name}") == F.col(f"{counts}.filled")), name).otherwise(chosen)
    return chosen


def type_counts(rows: DataFrame, file: Column) -> DataFrame:
    """``file, column_name, counts``: how many values of each text column are filled and fit each type."""
    columns = []
    for name in rows.columns:
        value = F.trim(F.col(f"`{name}`"))
        filled = value != ""
        parts = [F.count_if(filled).alias("filled")] + [F.count_if(filled & fit).alias(kind) for kind, fit in fits(value).items()]
        columns.append(F.struct(F.lit(name).alias("column_name"), F.struct(*parts).alias("counts")))
    return rows.groupBy(file.alias("file")).agg(F.array(*columns).alias("columns")).select("file", F.inline("columns"))


def csv_types(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``column_name, inferred_type, filled_values, differing_files`` of the CSV files at ``path``.

    All files have the same header. Blanks around values are ignored. ``differing_files``
    counts the files with filled values that alone suggest another type.
    """
    rows = spark.read.option("header", True).csv(path)
    by_file = type_counts(rows, F.col("_metadata.file_path"))
    kinds = ["filled", *fits(F.lit(""))]
    whole = F.struct(*[F.sum(f"counts.{k}").alias(k) for k in kinds]).alias("all")
    own = F.when(F.col("counts.filled") > 0, suggested("counts"))
    total = by_file.withColumn("own", own).groupBy("column_name").agg(whole, F.collect_list("own").alias("own"))
    named = total.withColumn("inferred_type", suggested("all"))
    return named.select("column_name", "inferred_type", F.col("all.filled").alias("filled_values"),
                        F.size(F.filter("own", lambda t: t != F.col("inferred_type"))).cast("long").alias("differing_files"))


def datasets_types(spark: SparkSession, paths: dict[str, str | list[str]]) -> DataFrame:
    """:func:`csv_types` of several datasets, with the name of each as ``dataset``."""
    parts = [csv_types(spark, path).select(F.lit(name).alias("dataset"), "*") for name, path in paths.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
