"""Write-side helpers over the small table set: what they write reads back as the job's result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from niaga.operators import quality as Q
from niaga.operators import routing as RT
from niaga.plans.exports import jobs as EX
from niaga.plans.finance import jobs as FI
from niaga.plans.holdings import jobs as HO
from niaga.plans.marketplace import jobs as MK
from niaga.plans.storage import jobs as ST


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(str(r[c]) for c in cols) for r in df.select(*cols).collect())


def test_writers_match_their_jobs(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path)

    counts = FI.write_reconciliation(spark, base, f"{out}/recon")
    report = spark.read.parquet(f"{out}/recon/report")
    assert rows(report) == rows(FI.payment_reconciliation(spark, base))
    assert counts == {r.status: r.rows for r in FI.reconciliation_status_counts(spark, base).collect()}

    MK.write_order_items(spark, base, f"{out}/hooks")
    items = spark.read.parquet(f"{out}/hooks/order_items")
    job = MK.order_webhook_ingest(spark, base)
    assert rows(items, job.columns) == rows(job)

    MK.write_listing_run(spark, base, f"{out}/listings")
    processed = spark.read.parquet(f"{out}/listings/processed")
    listed = MK.listing_collector_run(spark, base)
    assert rows(processed, listed.columns) == rows(listed)
    rejected = spark.read.parquet(f"{out}/listings/rejected").count()
    assert rejected + processed.count() == spark.read.parquet(f"{base}/listing_payloads.parquet").count()
    summary = spark.read.parquet(f"{out}/listings/market_summary")
    expected = MK.market_summary(spark, base)
    assert rows(summary, ["run_id", "listings"]) == rows(expected, ["run_id", "listings"])

    ST.write_cleanup_plan(spark, base, f"{out}/storage")
    assert rows(spark.read.parquet(f"{out}/storage/plan")) == rows(ST.duplicate_file_cleanup(spark, base))
    ST.write_organize_plan(spark, base, f"{out}/storage")
    assert rows(spark.read.parquet(f"{out}/storage/organize_plan")) == rows(ST.storage_organize_plan(spark, base))

    HO.write_holdings_snapshots(spark, base, f"{out}/holdings")
    changes = spark.read.parquet(f"{out}/holdings/changes")
    monitor = HO.holdings_monitor(spark, base)
    assert changes.count() == monitor.count()

    EX.write_seller_report(spark, EX.export_rows(spark, base), "toko", f"{out}/seller")
    metrics = spark.read.parquet(f"{out}/seller/period_metrics")
    want = EX.seller_sales_report(spark, base, client="toko").drop("client")
    assert rows(metrics, want.columns) == rows(want)
    assert {r.client for r in metrics.select("client").distinct().collect()} == {"toko"}


def test_routes_and_quarantine_written_per_destination(spark, data_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "order_lines.parquet"))
    spend = lines.groupBy("buyer_id").agg(F.sum("total_price").alias("total"))
    routed = RT.route_rows(spend, RT.tier_rules("total"), default="bronze")
    counts = {r.destination: r.rows for r in RT.write_routes(routed, str(tmp_path / "tiers")).collect()}
    assert counts == {r.destination: r.rows for r in RT.route_counts(routed).collect()}
    assert sum(counts.values()) == spend.count()
    checked = Q.quarantine(lines, Q.order_line_rules())
    paths = Q.write_quarantine(checked, str(tmp_path / "lines"))
    valid = spark.read.parquet(paths["valid"]).count()
    rejected = spark.read.parquet(paths["rejected"])
    assert valid + rejected.count() == lines.count()
    assert rejected.filter(F.col("reasons") == "").count() == 0
