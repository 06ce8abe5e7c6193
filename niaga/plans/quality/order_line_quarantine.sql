-- Every order line with its failed rules.
SELECT line_id, ingested_at, status, len(r) = 0 AS is_valid, array_to_string(r, ';') AS reasons FROM (
    SELECT line_id, ingested_at, status, list_filter([
        CASE WHEN order_no IS NULL THEN 'missing_order' END,
        CASE WHEN sku IS NULL OR regexp_replace(sku, '^\s+|\s+$', '', 'g') = '' THEN 'missing_sku' END,
        CASE WHEN quantity IS NULL THEN 'missing_quantity' END,
        CASE WHEN quantity <= 0 THEN 'invalid_quantity' END,
        CASE WHEN unit_price IS NULL THEN 'missing_price' END,
        CASE WHEN unit_price IS NULL OR unit_price <= 0 THEN 'invalid_price' END,
        CASE WHEN order_time IS NULL THEN 'missing_date' END], lambda x: x IS NOT NULL) AS r
    FROM order_lines)
