"""Shared test helpers: DuckDB reference runs and tolerant frame comparison."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, base_dir: str):
    """Run ``sql`` in DuckDB with one view per Parquet table of ``base_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, duck, rel=1e-9, abs_=1e-9, columns=None):
    """Spark rows equal DuckDB rows as multisets, column by column, with float tolerance."""
    dcols, drows = duck
    cols = columns or spark_df.columns
    assert [c for c in cols] == [c for c in dcols][: len(cols)] or set(cols) <= set(dcols), (cols, dcols)
    idx = [dcols.index(c) for c in cols]
    srows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    drows = [tuple(_norm(r[i]) for i in idx) for r in drows]
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} duckdb {len(drows)}"

    def key(row):
        return tuple((v is None, round(v, 6) if isinstance(v, float) else v) for v in row)

    srows.sort(key=lambda r: _sort_key(key(r)))
    drows.sort(key=lambda r: _sort_key(key(r)))
    for s, d in zip(srows, drows):
        for c, a, b in zip(cols, s, d):
            assert _close(a, b, rel, abs_), f"column {c}: spark {a!r} duckdb {b!r}\n spark row {s}\n duck row {d}"
