"""Marketplace jobs: listing collection runs and order-webhook flattening."""
