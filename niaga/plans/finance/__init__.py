"""Finance jobs: bank payer extraction and invoice-to-bank reconciliation."""
