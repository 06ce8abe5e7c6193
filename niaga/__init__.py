"""niaga: commerce analytics and data-quality jobs for small online sellers, on Spark.

The package turns marketplace exports, form responses, bank statements, ledgers,
webhooks and storage scans into clean tables and reports. Every job is a lazy
DataFrame plan, so the same code runs on a laptop and on a cluster.
"""
