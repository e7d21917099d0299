"""Schema validation of raw tables: typed valid rows out, the others quarantined with their reasons.

A row is rejected when a required value is missing (the reason is the column's name) or when a stored
value doesn't fit its declared type (the reason also shows the value). Files are read with the types
they have, so text or fractions in a column of whole numbers reject rows instead of failing the job.

Validation is one projection per table (no shuffle): every row gets the array of its reasons, rows with
an empty array are valid. Text is never trimmed, re-cased or normalised and repeated rows are kept, so
valid output is the input minus rejects.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .fit import NESTED, fitted
from .schemas import RAW_TABLES, TABLES, TableSpec
from .tables import read_table

REASONS = "reject_reasons"


@dataclass
class Conformed:
    valid: DataFrame
    rejects: DataFrame


def output_columns(spec: TableSpec) -> list[str]:
    """Valid-row column order: required columns, then optional ones, each in table order."""
    return spec.required + spec.optional


def _typed(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Every declared column of ``df`` in its declared type, NULL where the stored value doesn't fit."""
    return {c.name: fitted(F.col(c.name), df.schema[c.name].dataType, c.dtype) for c in spec.columns}


def misfit(df: DataFrame, spec: TableSpec) -> Column:
    """Whether any stored value of a row doesn't fit its declared type."""
    return reduce(Column.__or__, [F.col(c).isNotNull() & v.isNull() for c, v in _typed(df, spec).items()])


def flag(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` with its declared types and the array of reasons against each row (empty for a valid row)."""
    typed, reasons = _typed(df, spec), []
    for c in spec.columns:
        name, stored = F.lit(c.name), df.schema[c.name].dataType
        reason = F.when(F.col(c.name).isNull(), name if c.required else F.lit(None))
        if stored != c.dtype:
            shown = F.to_json(F.struct(F.col(c.name).alias("stored"))) if isinstance(stored, NESTED) else F.col(c.name).cast("string")
            reason = reason.when(typed[c.name].isNull(), F.concat(name, F.lit(": "), shown, F.lit(f" is no {c.dtype.simpleString()}")))
        if c.required or stored != c.dtype:
            reasons.append(reason)
    others = [c for c in df.columns if c not in typed]
    return df.select(*others, *[v.alias(c) for c, v in typed.items()], F.array_compact(F.array(*reasons)).alias(REASONS))


def conform(df: DataFrame, name: str) -> Conformed:
    """Split a read of table ``name`` into valid rows and rejects with reasons.

    Optional multiplier-style columns with a declared default are filled with it.
    """
    spec = TABLES[name]
    flagged = flag(df, spec)
    ok = F.size(F.col(REASONS)) == 0
    return Conformed(flagged.where(ok).select(*_filled(spec)), flagged.where(~ok))


def _filled(spec: TableSpec) -> list[Column]:
    """The output columns, with declared defaults for missing values."""
    defaults = dict(spec.defaults)
    return [F.coalesce(F.col(c), F.lit(defaults[c]).cast(spec.dtype(c))).alias(c) if c in defaults else F.col(c) for c in output_columns(spec)]


def read_conformed(spark: SparkSession, base_dir: str, name: str) -> Conformed:
    """Validate table ``name``; a declared column that its files lack is an error."""
    return conform(read_table(spark, base_dir, name, as_stored=True), name)


def null_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows without a usable value in each required column, as (table_name, column_name, null_rows), for
    columns with at least one such row. One global aggregate per table, combined map-side."""
    typed = _typed(df, spec)
    counts = df.agg(*[F.sum(F.when(typed[c].isNull(), 1).otherwise(0)).alias(c) for c in spec.required])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows"))
                                for c in spec.required]))
    return (counts.select(pairs.alias("p"))
                  .select(F.lit(spec.name).alias("table_name"), "p.column_name", "p.null_rows")
                  .where(F.col("null_rows") > 0))


def reject_report(spark: SparkSession, base_dir: str, specs=RAW_TABLES) -> DataFrame:
    parts = [null_counts(read_table(spark, base_dir, s.name, as_stored=True), s) for s in specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_table(spark: SparkSession, base_dir: str, name: str, out_dir: str) -> DataFrame:
    """Validate one table and write it once, partitioned by status: ``status=valid`` is the
    curated table and ``status=rejected`` the quarantine (with reasons). Returns the counts,
    read back from the written files, as (table_name, rows_read, rows_valid, rows_rejected)."""
    spec = TABLES[name]
    flagged = flag(read_table(spark, base_dir, name, as_stored=True), spec)
    both = flagged.select(*_filled(spec), REASONS, F.when(F.size(REASONS) == 0, "valid").otherwise("rejected").alias("status"))
    target = os.path.join(out_dir, name)
    both.write.mode("overwrite").partitionBy("status").parquet(target)
    written = spark.read.schema(both.schema).parquet(target)

    def rows_with(status: str):
        return F.count(F.when(F.col("status") == status, 1))
    return written.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_read"),
                       rows_with("valid").alias("rows_valid"), rows_with("rejected").alias("rows_rejected"))


def ingest(spark: SparkSession, base_dir: str, out_dir: str, specs=RAW_TABLES) -> DataFrame:
    """Validate and land every raw table under ``out_dir``; one count row per table."""
    parts = [ingest_table(spark, base_dir, s.name, out_dir) for s in specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
