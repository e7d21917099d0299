"""Typed reads of the raw tables.

Every table is one Parquet dataset ``<base_dir>/<name>.parquet`` (a file or a folder of files).
Reads always use the declared schema, so types never depend on what a feed happened to write,
and a declared column that is missing from the files is an error rather than a silent NULL.
Scans stay lazy: filters and projections applied later reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import TABLES, TableSpec


class MissingColumnError(ValueError):
    """A declared column is absent from a table's files."""


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names as stored in the files (a footer read, no data scan)."""
    return spark.read.parquet(path).columns


def read_table(spark: SparkSession, base_dir: str, name: str, *, allow_missing: tuple[str, ...] = (),
               present: list[str] | None = None, as_stored: bool = False) -> DataFrame:
    """Read table ``name`` under ``base_dir`` with its declared schema, or with the types that its files
    have (``as_stored``), for validation.

    Columns named in ``allow_missing`` and columns with a declared default may be absent from the
    files; they are then typed NULLs, which the consumer fills. Any other absent declared
    column raises ``MissingColumnError``. ``present`` (the stored column names, if already
    known) saves a footer read. The data read itself uses the declared schema, so Spark infers
    nothing.
    """
    spec: TableSpec = TABLES[name]
    path = table_path(base_dir, name)
    stored = set(present if present is not None else stored_columns(spark, path))
    missing = [c for c in spec.column_names if c not in stored]
    fatal = [c for c in missing if c not in (*allow_missing, *dict(spec.defaults))]
    if fatal:
        raise MissingColumnError(f"{name}: declared column(s) absent from {path}: {fatal}")
    read_schema = T.StructType([f for f in spec.struct.fields if f.name in stored])
    df = (spark.read if as_stored else spark.read.schema(read_schema)).parquet(path)
    cols = [F.col(c) if c in stored else F.lit(None).cast(spec.dtype(c)).alias(c) for c in spec.column_names]
    return df.select(*cols)


# Quotes are doubled inside quoted text, and spaces and line breaks stay as they are.
CSV = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# What the reader makes of an unquoted empty value before it becomes NULL; without it, quoted empty text would be NULL too.
NO_VALUE = "\0NULL\0"


def read_text(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """The declared columns of a feed of CSV files with headers, all as text; an unquoted empty value is NULL.

    A declared column that the files lack is an error, and so is a file whose header differs from the others'.
    """
    header = spark.read.options(**CSV).csv(path).columns
    missing = [c for c in spec.column_names if c not in header]
    if missing:
        raise MissingColumnError(f"{spec.name}: declared column(s) absent from {path}: {missing}")
    as_text = T.StructType([T.StructField(c, T.StringType()) for c in header])
    return spark.read.options(**CSV, enforceSchema=False, nullValue=NO_VALUE).schema(as_text).csv(path).select(*spec.column_names)


def has_column(spark: SparkSession, base_dir: str, name: str, column: str) -> bool:
    return column in stored_columns(spark, table_path(base_dir, name))


class Tables:
    """Lazy accessor for the raw tables of one dataset folder.

    Each table's stored columns are looked up once and each typed read is built once, so a job
    that uses a table in several places shares one scan definition.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._columns: dict[str, list[str]] = {}
        self._frames: dict[tuple, DataFrame] = {}
        self._products: DataFrame | None = None

    def of_products(self, products: DataFrame) -> Tables:
        """The same tables with the rows of ``products`` (a ``product_id`` column) only."""
        some = Tables(self.spark, self.base_dir)
        some._columns, some._products = self._columns, products.select("product_id").distinct()
        return some

    def columns(self, name: str) -> list[str]:
        if name not in self._columns:
            self._columns[name] = stored_columns(self.spark, table_path(self.base_dir, name))
        return self._columns[name]

    def read(self, name: str, allow_missing: tuple[str, ...] = ()) -> DataFrame:
        key = (name, allow_missing)
        if key not in self._frames:
            self._frames[key] = read_table(self.spark, self.base_dir, name, allow_missing=allow_missing,
                                           present=self.columns(name))
            if self._products is not None and "product_id" in self._frames[key].columns:
                self._frames[key] = self._frames[key].join(self._products, "product_id", "left_semi")
        return self._frames[key]

    @property
    def search(self) -> DataFrame:
        return self.read("search_trend_history")

    @property
    def reviews(self) -> DataFrame:
        return self.read("review_history")

    @property
    def social(self) -> DataFrame:
        # engagement_rate may be missing from a feed; its features are then NULL.
        return self.read("social_mention_history", allow_missing=("engagement_rate",))

    @property
    def pricing(self) -> DataFrame:
        return self.read("marketplace_pricing")

    @property
    def costs(self) -> DataFrame:
        return self.read("costs")

    @property
    def fees(self) -> DataFrame:
        return self.read("fulfilment_fees")

    @property
    def ppc(self) -> DataFrame:
        return self.read("ppc_estimates")

    @property
    def readiness(self) -> DataFrame:
        return self.read("retail_readiness_scores")

    @property
    def competition(self) -> DataFrame:
        return self.read("keyword_competition_stats")

    @property
    def products(self) -> DataFrame:
        return self.read("products")

    @property
    def scenarios(self) -> DataFrame:
        return self.read("stress_test_configs")

    @property
    def keywords(self) -> DataFrame:
        return self.read("keywords")

    @property
    def profit_labels(self) -> DataFrame:
        return self.read("profit_labels")

    def social_has_engagement(self) -> bool:
        return "engagement_rate" in self.columns("social_mention_history")
