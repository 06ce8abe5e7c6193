"""Invoice-to-bank reconciliation.

Invoices and bank credits are matched on (payer, date); every invoice and
every credit appears in the result, paired or not, as in a full outer join.
The join is written as an inner join for the pairs plus two anti joins for
the unpaired sides, because adaptive execution can split a skewed key's
partitions for those join types but not for a full outer join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from niaga.functions.text import col_of, collapse_ws

MATCHED = "Matched"
AMOUNT_MISMATCH = "Amount Mismatch"
MISSING_PAYMENT = "Missing Payment"
UNMATCHED_BANK = "Unmatched Bank Transaction"


def name_case(c: Column | str) -> Column:
    """Trimmed, inner whitespace collapsed, every space-separated word capitalised."""
    return F.initcap(collapse_ws(c))


def payer_from_description(c: Column | str) -> Column:
    """Text after the last 'customer' (any case), name-cased; 'Unknown' when there is none."""
    desc = col_of(c)
    after = F.regexp_extract(desc, r"(?is)^.*customer(.*)$", 1)
    return F.when(F.coalesce(F.lower(desc).contains("customer"), F.lit(False)), name_case(after)) \
        .otherwise(F.lit("Unknown"))


def bank_credits(bank: DataFrame) -> DataFrame:
    """One row per transaction id with a positive amount, with its payer."""
    return (
        bank.dropDuplicates(["txn_id"]).filter(F.col("amount") > 0)
        .select("txn_id", F.col("txn_date").alias("date"), F.col("amount").alias("bank_amount"),
                payer_from_description("description").alias("customer"))
    )


def invoice_side(invoices: DataFrame) -> DataFrame:
    return invoices.select("invoice_id", F.col("invoice_date").alias("date"),
                           F.col("amount").alias("invoice_amount"), name_case("customer").alias("customer"))


def reconcile(invoices: DataFrame, bank: DataFrame) -> DataFrame:
    """Every (invoice, credit) pair sharing payer and date, and every unpaired side, with a status."""
    inv = invoice_side(invoices)
    crd = bank_credits(bank)
    keys = ["customer", "date"]
    pairs = inv.join(crd, keys, "inner").select(
        "invoice_id", "txn_id", "customer", "date", "invoice_amount", "bank_amount",
        F.when(F.col("invoice_amount") == F.col("bank_amount"), MATCHED).otherwise(AMOUNT_MISMATCH).alias("status"))
    unpaid = inv.join(crd.select(*keys), keys, "left_anti").select(
        "invoice_id", F.lit(None).cast("string").alias("txn_id"), "customer", "date", "invoice_amount",
        F.lit(None).cast(crd.schema["bank_amount"].dataType).alias("bank_amount"), F.lit(MISSING_PAYMENT).alias("status"))
    unknown = crd.join(inv.select(*keys), keys, "left_anti").select(
        F.lit(None).cast("string").alias("invoice_id"), "txn_id", "customer", "date",
        F.lit(None).cast(inv.schema["invoice_amount"].dataType).alias("invoice_amount"), "bank_amount",
        F.lit(UNMATCHED_BANK).alias("status"))
    return pairs.unionByName(unpaid).unionByName(unknown)


def gate_problems(invoices: DataFrame, bank: DataFrame) -> list[str]:
    """Reasons the inputs must not be reconciled: an empty table or a negative invoice amount."""
    problems = []
    if invoices.isEmpty():
        problems.append("invoices are empty")
    if bank.isEmpty():
        problems.append("bank statement is empty")
    if not invoices.filter(F.col("amount") < 0).isEmpty():
        problems.append("an invoice amount is negative")
    return problems
