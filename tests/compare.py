"""Row-set comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("order_lines", "export_rows", "invoices", "bank_mutations", "form_responses",
          "listing_payloads", "order_payloads", "ad_daily", "holding_cells", "file_catalog",
          "file_events", "pages")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, (decimal.Decimal, float)) and not isinstance(v, bool):
        f = float(v)
        return ("n", None if math.isnan(f) else round(f, 4))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", float(v))
    return ("s", v)


def _sort_key(row):
    return tuple((k, "" if x is None else str(x)) for k, x in row)


def _close(a, b) -> bool:
    if a == b:
        return True
    if a[0] == "n" and b[0] == "n" and a[1] is not None and b[1] is not None:
        return abs(a[1] - b[1]) <= 1e-3 + 1e-6 * max(abs(a[1]), abs(b[1]))
    if a[0] == "l" and b[0] == "l" and len(a[1]) == len(b[1]):
        return all(_close(x, y) for x, y in zip(a[1], b[1]))
    return False


def assert_same_rows(spark_rows, spark_cols, duck_cols, duck_result, ordered: bool = False):
    assert [c.lower() for c in spark_cols] == [c.lower() for c in duck_cols], (spark_cols, duck_cols)
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_result]
    assert len(left) == len(right), f"{len(left)} Spark rows vs {len(right)} DuckDB rows"
    if not ordered:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    bad = [(a, b) for a, b in zip(left, right) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
