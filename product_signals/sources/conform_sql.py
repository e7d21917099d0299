"""Reference SQL (DuckDB) for validation, generated from the declared schemas: valid rows per
table, NULL counts per required column, and per-table ingest counts."""

from __future__ import annotations

from .conform import output_columns
from .schemas import RAW_TABLES, TableSpec


def _valid_sql(spec: TableSpec) -> str:
    defaults = dict(spec.defaults)
    cols = ", ".join(f"coalesce({c}, {defaults[c]})::DOUBLE AS {c}" if c in defaults else c
                     for c in output_columns(spec))
    cond = " AND ".join(f"{c} IS NOT NULL" for c in spec.required)
    return f"SELECT {cols} FROM {spec.name} WHERE {cond}"


CONFORM_SQL: dict[str, str] = {f"conform_{s.name}": _valid_sql(s) for s in RAW_TABLES}

SCHEMA_REJECT_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{s.name}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) AS BIGINT) AS null_rows FROM {s.name} WHERE {c} IS NULL) WHERE null_rows > 0"
    for s in RAW_TABLES for c in s.required)

def ingest_counts_sql(specs=RAW_TABLES) -> str:
    parts = []
    for s in specs:
        ok = " AND ".join(f"{c} IS NOT NULL" for c in s.required)
        parts.append(f"SELECT '{s.name}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, "
                     f"CAST(count(*) FILTER (WHERE {ok}) AS BIGINT) AS rows_valid, "
                     f"CAST(count(*) FILTER (WHERE NOT ({ok})) AS BIGINT) AS rows_rejected FROM {s.name}")
    return "\nUNION ALL\n".join(parts)


RAW_HISTORY_INGEST_SQL = ingest_counts_sql(RAW_TABLES)
