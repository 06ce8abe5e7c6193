"""Seller export-file jobs: canonical lines, source labels, merge contract, plausibility and reports."""
