"""Shareholder-report jobs: stitched tables, cleaned holdings and holder changes."""
