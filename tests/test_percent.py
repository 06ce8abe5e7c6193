"""Percentages are rounded once, half-up, from the exact quotient; the expected values are worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from niaga.functions.keys import percent
from niaga.operators.sales import dimension_breakdown


@pytest.mark.parametrize("part, whole, digits, wanted", [
    ("123449996", "1000000000", 2, 12.34),     # 12.3449996: cut to 12.345000 first, it would give 12.35
    ("123450000", "1000000000", 2, 12.35),     # exactly half
    ("-123450000", "1000000000", 2, -12.35),   # half goes away from zero
    ("1", "3", 2, 33.33), ("2", "3", 2, 66.67), ("0", "7", 2, 0.0), ("1", "2000", 1, 0.1), ("1", "2001", 1, 0.0),
    ("999999999999999999999.0001", "0.0001", 2, 9.99999999999999999999e26)])
def test_percent(spark, part, whole, digits, wanted):
    row = spark.createDataFrame([(Decimal(part), Decimal(whole))], "part decimal(38,4), whole decimal(38,4)")
    assert row.select(percent(F.col("part"), F.col("whole"), digits)).first()[0] == pytest.approx(wanted, rel=1e-15)


def test_share_of_total_is_rounded_once(spark):
    lines = spark.createDataFrame([("a", "1", 1, Decimal(123449996)), ("b", "2", 1, Decimal(876550004))],
                                  "channel string, order_no string, quantity bigint, revenue decimal(38,4)")
    shares = {r["name"]: r["share_pct"] for r in dimension_breakdown(lines.withColumn("order_key", F.col("order_no")), "channel", "name").collect()}
    assert shares == {"a": 12.34, "b": 87.66}
