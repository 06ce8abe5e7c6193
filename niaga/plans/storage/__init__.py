"""Storage jobs over file-catalog scans: duplicates, organising plans, changes and totals."""
