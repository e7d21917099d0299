"""Small hand-built input tables for unit tests (values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from product_signals.sources.schemas import TABLES

LOADED = dt.datetime(2024, 4, 2, 6, 0, tzinfo=dt.timezone.utc)


def d(s: str) -> dt.date:
    """``MM-DD`` in 2024, or a full ISO date."""
    return dt.date.fromisoformat(s if len(s) > 5 else f"2024-{s}")


def frame(spark, name: str, rows: list[dict], drop: tuple[str, ...] = ()):
    """A DataFrame of table ``name`` with its declared schema; unspecified columns are NULL,
    ``loaded_at`` defaults to one fixed delivery time and ``drop`` removes columns."""
    spec = TABLES[name]
    cols = [c for c in spec.column_names if c not in drop]
    data = []
    for r in rows:
        r = dict(r)
        if "date" in r and isinstance(r["date"], str):
            r["date"] = d(r["date"])
        if "loaded_at" in cols:
            r.setdefault("loaded_at", LOADED)
        data.append(tuple(r.get(c) for c in cols))
    from pyspark.sql import types as T
    schema = T.StructType([f for f in spec.struct.fields if f.name in cols])
    return spark.createDataFrame(data, schema)


def write_dataset(spark, root: str, tables: dict[str, list[dict]], drop: dict[str, tuple] | None = None) -> str:
    """Write every table of the dataset (missing ones empty) under ``root``."""
    drop = drop or {}
    for name in TABLES:
        frame(spark, name, tables.get(name, []), drop.get(name, ())).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet"))
    return root
