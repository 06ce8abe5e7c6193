"""Finance jobs over invoices and bank statement lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.operators import reconcile as R
from niaga.sources.tables import read_table


class ReconciliationGateError(ValueError):
    """The inputs failed the checks that must pass before reconciling."""


def bank_payers(spark: SparkSession, base: str) -> DataFrame:
    """Payer name of every bank line (repeats kept), from its description."""
    return read_table(spark, base, "bank_mutations").select(
        "txn_id", "description", R.payer_from_description("description").alias("payer"))


def payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Invoices matched to bank credits by payer and date, each pair or lone side labelled."""
    invoices = read_table(spark, base, "invoices")
    bank = read_table(spark, base, "bank_mutations")
    problems = R.gate_problems(invoices, bank)
    if problems:
        raise ReconciliationGateError("; ".join(problems))
    return R.reconcile(invoices, bank)


def write_reconciliation(spark: SparkSession, base: str, out: str) -> dict[str, int]:
    """Run the reconciliation and write the report (by status, customer) and counts per status.

    Nothing is written when the gate fails. The report is written once and the
    counts are read back from it, so both always agree.
    """
    report = payment_reconciliation(spark, base)
    report.orderBy("status", "customer", "invoice_id", "txn_id").write.mode("overwrite").parquet(f"{out}/report")
    counts = spark.read.parquet(f"{out}/report").groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
    counts.write.mode("overwrite").parquet(f"{out}/status_counts")
    return {r.status: r.rows for r in spark.read.parquet(f"{out}/status_counts").collect()}


def reconciliation_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the payment reconciliation per status, most frequent first."""
    from niaga.operators.audit import status_counts

    return status_counts(payment_reconciliation(spark, base), "status")
