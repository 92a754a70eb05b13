"""Data-quality checks.

Each single check returns the violating rows (or keys); a check passes when
that is empty.  A suite runs many checks and reports one row per check with
its failure count and ``pass``/``fail``: every row-level check of a suite is
evaluated in one aggregate pass over the table, and the set-level checks
(uniqueness, relationships) each add one grouped aggregate.  All checks run
even when one fails.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.operators.joins import bounded_broadcast

# --- single checks: violating rows -------------------------------------------


def not_null_violations(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def unique_violations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-NULL values (or combinations) that occur more than once, with their count."""
    present = df
    if len(cols) == 1:
        present = df.where(F.col(cols[0]).isNotNull())
    return present.groupBy(*cols).count().where(F.col("count") > 1)


def accepted_values_violations(df: DataFrame, col: str, values: list) -> DataFrame:
    """Rows whose non-NULL ``col`` is outside ``values``."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))


def relationship_violations(df: DataFrame, col: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Rows whose non-NULL ``col`` has no parent row."""
    keys = bounded_broadcast(parent.select(F.col(field_name).alias("__parent_key")).distinct())
    return df.where(F.col(col).isNotNull()).join(keys, F.col(col) == keys["__parent_key"], "left_anti")


def positive_violations(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is zero or negative."""
    return df.where(F.col(col) <= 0)


def non_negative_violations(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is negative."""
    return df.where(F.col(col) < 0)


def custom_scalar_check(df: DataFrame, name: str, value: Column, expected) -> DataFrame:
    """A scalar computed over ``df`` must equal ``expected`` (NULL-safe); one result row.

    ``value`` is an aggregate expression, e.g. ``count(*) > 0`` for "not empty".
    """
    got = df.agg(value.alias("value"))
    ok = got["value"].eqNullSafe(F.lit(expected))
    return got.select(F.lit(name).alias("check_name"), F.col("value").cast("string").alias("value"),
                      F.when(ok, "pass").otherwise("fail").alias("status"))


# --- suites ------------------------------------------------------------------


@dataclass
class Check:
    """One declared check: ``kind`` is one of not_null, unique, unique_combination,
    accepted_values, relationships, positive, non_negative, row_count_positive."""

    kind: str
    column: str | None = None
    values: list = field(default_factory=list)
    columns: list[str] = field(default_factory=list)
    parent: DataFrame | None = None
    parent_field: str | None = None
    name: str | None = None

    @property
    def check_name(self) -> str:
        return self.name or self.kind

    @property
    def column_name(self) -> str | None:
        if self.kind == "unique_combination":
            return ",".join(self.columns)
        return self.column


_ROW_KINDS = {"not_null", "accepted_values", "positive", "non_negative", "row_count_positive"}


def _row_failures(check: Check) -> Column:
    c = F.col(check.column) if check.column else None
    if check.kind == "not_null":
        return F.count_if(c.isNull())
    if check.kind == "accepted_values":
        return F.count_if(c.isNotNull() & ~c.isin(check.values))
    if check.kind == "positive":
        return F.count_if(c <= 0)
    if check.kind == "non_negative":
        return F.count_if(c < 0)
    if check.kind == "row_count_positive":
        return F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    raise ValueError(check.kind)


def _set_failures(df: DataFrame, check: Check) -> DataFrame:
    if check.kind == "unique":
        bad = unique_violations(df, [check.column])
    elif check.kind == "unique_combination":
        bad = unique_violations(df, check.columns)
    elif check.kind == "relationships":
        bad = relationship_violations(df.select(check.column), check.column, check.parent, check.parent_field)
    else:
        raise ValueError(check.kind)
    return bad.agg(F.count(F.lit(1)).alias("failures"))


def run_suite(df: DataFrame, checks: list[Check], labels: dict[str, str] | None = None) -> DataFrame:
    """One row per check: ``*labels, check_name, column_name, failures, status``.

    ``labels`` adds constant columns in front (e.g. the model or table name).
    Row-level checks and relationship checks share one aggregate pass: each
    relationship joins the parent's keys (size-checked broadcast) as a match
    flag.  Uniqueness checks add one grouped aggregate each.
    """
    flagged = df
    row_exprs = {}
    for i, c in enumerate(checks):
        if c.kind in _ROW_KINDS:
            row_exprs[i] = _row_failures(c)
        elif c.kind == "relationships":
            keys = bounded_broadcast(c.parent.select(F.col(c.parent_field).alias(f"__parent_{i}"))
                                     .where(F.col(f"__parent_{i}").isNotNull()).distinct())
            flagged = flagged.join(keys, flagged[c.column] == keys[f"__parent_{i}"], "left")
            row_exprs[i] = F.count_if(F.col(c.column).isNotNull() & F.col(f"__parent_{i}").isNull())
    parts: list[DataFrame] = []
    if row_exprs:
        counts = flagged.agg(*[e.alias(f"f{i}") for i, e in row_exprs.items()])
        stack_args = ", ".join(f"{i}, f{i}" for i in row_exprs)
        parts.append(counts.selectExpr(f"stack({len(row_exprs)}, {stack_args}) AS (__order, failures)"))
    for i, c in enumerate(checks):
        if i not in row_exprs:
            parts.append(_set_failures(df, c).select(F.lit(i).alias("__order"), "failures"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return _reported(result, checks, labels or {})


def write_checked(df: DataFrame, path: str, checks: list[Check], labels: dict[str, str] | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` as a new Parquet table; returns it and one row per check as :func:`run_suite` does.

    Spark counts the failures of row-level checks while it writes, so they need no scan of
    their own. Uniqueness and relationship checks read their columns of the stored table.
    """
    spark = df.sparkSession
    counted = [i for i, c in enumerate(checks) if c.kind in _ROW_KINDS]
    seen = Observation()
    # Counted in the writing tasks themselves: a shuffle after this point could count a repeated task twice.
    df.observe(seen, F.count(F.lit(1)).alias("rows"), *(_row_failures(checks[i]).alias(f"f{i}") for i in counted)).write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    found = spark.createDataFrame([(i, seen.get[f"f{i}"]) for i in counted], "__order int, failures bigint")
    for i, c in enumerate(checks):
        if i not in counted:
            found = found.unionByName(_set_failures(table, c).select(F.lit(i).alias("__order"), "failures"))
    return table, _reported(found, checks, labels or {})


def _reported(failures: DataFrame, checks: list[Check], labels: dict[str, str]) -> DataFrame:
    """The result rows of a suite from ``__order, failures``."""
    names = F.array(*[F.lit(c.check_name) for c in checks])
    columns = F.array(*[F.lit(c.column_name).cast("string") for c in checks])
    return failures.select(
        *[F.lit(v).alias(k) for k, v in labels.items()],
        F.element_at(names, F.col("__order") + 1).alias("check_name"),
        F.element_at(columns, F.col("__order") + 1).alias("column_name"),
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


# --- freshness and contracts ---------------------------------------------------


def freshness(sources: dict[str, DataFrame], loaded_at: dict[str, str], as_of: str,
              warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Age of each source's newest ``loaded_at`` value against warn and error limits.

    pass at most ``warn_hours``, warn up to ``error_hours``, error beyond it or
    when the source has no value.  Future times give negative ages.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    parts = []
    for name, df in sources.items():
        parts.append(df.agg(F.max(loaded_at[name]).alias("max_loaded_at"))
                     .select(F.lit(name).alias("source"), "max_loaded_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = (F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), now) / F.lit(3_600_000_000.0))
    return out.select(
        "source", "max_loaded_at", age.alias("age_hours"),
        F.when(F.col("max_loaded_at").isNull(), "error")
        .when(age <= warn_hours, "pass")
        .when(age <= error_hours, "warn")
        .otherwise("error").alias("status"),
    )


def schema_problems(df: DataFrame, declared: StructType) -> list[tuple]:
    """(column, problem, expected type, actual type) for each difference from the declaration.

    problem is 'missing', 'type' (nullability ignored) or 'extra'; names compare
    without regard to case.  Only the schemas are compared, so no data is read.
    """
    actual = {f.name.lower(): f for f in df.schema.fields}
    expected = {f.name.lower(): f for f in declared.fields}
    rows = []
    for key, f in expected.items():
        if key not in actual:
            rows.append((f.name, "missing", f.dataType.simpleString(), None))
        elif actual[key].dataType.simpleString() != f.dataType.simpleString():
            rows.append((f.name, "type", f.dataType.simpleString(), actual[key].dataType.simpleString()))
    for key, f in actual.items():
        if key not in expected:
            rows.append((f.name, "extra", None, f.dataType.simpleString()))
    return rows


def contract_mismatches(spark: SparkSession, df: DataFrame, declared: StructType) -> DataFrame:
    """The schema differences of :func:`schema_problems` as a table."""
    return spark.createDataFrame(
        schema_problems(df, declared), "column_name string, problem string, expected_type string, actual_type string")


class ContractError(ValueError):
    """A table's schema does not match its declaration."""


def enforce_contract(spark: SparkSession, df: DataFrame, declared: StructType) -> DataFrame:
    """``df`` unchanged if it matches the declaration, else :class:`ContractError`."""
    problems = schema_problems(df, declared)
    if problems:
        raise ContractError("; ".join(f"{name}: {problem}" for name, problem, _, _ in problems))
    return df
