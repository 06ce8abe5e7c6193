"""Reading landed tables, CSV and workbook folders and storage trees; writing exports and versioned tables."""
