"""Cleaning and data-quality jobs over the raw order-line table."""
