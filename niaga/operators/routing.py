"""Rule-based row routing.

Rules are ``Column`` predicates with a destination, a priority and an
exclusive flag. Rules are tried in ascending priority; a row collects the
destinations of every matching rule up to and including the first exclusive
match. A row matching nothing goes to the default destination. A predicate
that evaluates to null counts as false. Everything is one projection, so routing
costs no shuffle; writing each destination to its own sink is a
``partitionBy`` write of the routed table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    destination: str
    condition: Column
    priority: int = 100
    exclusive: bool = False


def route_rows(df: DataFrame, rules: Sequence[Rule], default: str | None = "unrouted",
               multi: bool = False) -> DataFrame:
    """Add ``destinations`` (array, in rule order) and ``destination`` (the first).

    With ``multi`` the row is exploded to one row per destination.
    """
    ordered = sorted(rules, key=lambda r: r.priority)
    hits = F.array(*[
        F.struct(F.coalesce(r.condition, F.lit(False)).alias("hit"), F.lit(r.destination).alias("dest"),
                 F.lit(r.exclusive).alias("excl"))
        for r in ordered
    ])
    matched = F.filter(hits, lambda h: h["hit"])
    first_excl = F.array_position(F.transform(matched, lambda h: h["excl"]), True)
    upto = F.when(first_excl > 0, F.slice(matched, 1, first_excl)).otherwise(matched)
    dests = F.transform(upto, lambda h: h["dest"])
    dests = F.when(F.size(dests) == 0, F.array(F.lit(default))).otherwise(dests)
    out = df.withColumn("destinations", dests)
    if multi:
        return out.withColumn("destination", F.explode("destinations"))
    return out.withColumn("destination", F.col("destinations")[0])


def tier_rules(total: str, gold_min: int = 2_000_000, silver_min: int = 1_000_000) -> list[Rule]:
    """Spend tiers: gold at or above ``gold_min``, silver at or above ``silver_min``."""
    return [
        Rule("gold", "gold", F.col(total) >= gold_min, 1, True),
        Rule("silver", "silver", F.col(total) >= silver_min, 2, True),
    ]


def field_rules(column: str, values: Sequence[str], priority: int = 10) -> list[Rule]:
    """One exclusive rule per value of ``column`` (by city, by source, …)."""
    return [Rule(f"{column}={v}", v, F.col(column) == v, priority + i, True) for i, v in enumerate(values)]


def quarantine_rule(required: Sequence[str], destination: str = "quarantine") -> Rule:
    """Route rows with a blank required field away first."""
    blank = None
    for c in required:
        cond = F.col(c).isNull() | (F.trim(F.col(c)) == "")
        blank = cond if blank is None else (blank | cond)
    return Rule("quarantine", destination, blank, 0, True)


def route_counts(routed: DataFrame) -> DataFrame:
    """Rows per destination."""
    return routed.groupBy("destination").agg(F.count(F.lit(1)).alias("rows"))


def write_routes(routed: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write each destination into its own folder (``destination=<name>``) and return counts."""
    routed.write.mode("overwrite").partitionBy("destination").format(fmt).save(path)
    return route_counts(routed.sparkSession.read.format(fmt).load(path))
