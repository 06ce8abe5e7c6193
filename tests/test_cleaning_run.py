"""The configured order-line cleaning run against a plain pandas reading of the same rules."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest

from niaga.plans.quality.jobs import cleaned_order_lines

WS = re.compile(r"\s+")
ASCII_WS = re.compile(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$")


def collapse(s):
    if s is None or (isinstance(s, float) and pd.isna(s)):
        return None
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", ASCII_WS.sub("", s))


def title(s):
    s = collapse(s)
    return None if s is None else re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), s)


def expected(path: str) -> set[tuple]:
    df = pd.read_parquet(path)
    rest = [c for c in df.columns if c not in ("line_id", "ingested_at", "status")]

    def rank(v):
        return (0,) if v is None or (not isinstance(v, str) and pd.isna(v)) else (1, v)

    rows = {}
    for r in df.itertuples(index=False):
        # Latest ingest, then greatest status, then the other columns in order, nulls lowest.
        key = (pd.Timestamp(r.ingested_at), rank(r.status), *[rank(getattr(r, c)) for c in rest])
        best = rows.get(r.line_id)
        if best is None or key > best[0]:
            rows[r.line_id] = (key, r)
    out = set()
    for _, r in rows.values():
        if r.order_time is None or pd.isna(r.order_time):
            continue
        qty = 1 if r.quantity is None or pd.isna(r.quantity) else int(r.quantity)
        fee = 0 if r.admin_fee is None or pd.isna(r.admin_fee) else float(r.admin_fee)
        sku = collapse(r.sku)
        status = collapse(r.status)
        out.add((r.line_id, r.order_no, r.platform, pd.Timestamp(r.order_time), None if sku is None else sku.upper(),
                 title(r.product_name), qty, round(fee, 4), None if status is None else status.lower(), title(r.city),
                 pd.Timestamp(r.ingested_at)))
    return out


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_cleaned_order_lines_match_pandas(spark, data_dir, table_set):
    base = os.path.join(data_dir, table_set)
    got = {(r.line_id, r.order_no, r.platform, pd.Timestamp(r.order_time), r.sku, r.product_name, r.quantity,
            round(float(r.admin_fee), 4), r.status, r.city, pd.Timestamp(r.ingested_at))
           for r in cleaned_order_lines(spark, base).collect()}
    assert got == expected(os.path.join(base, "order_lines.parquet"))
