-- Missing order-line values filled with defaults.
SELECT line_id, ingested_at, coalesce(sku, 'UNKNOWN_SKU') AS sku, coalesce(quantity, 0) AS quantity,
       coalesce(category, 'Unknown') AS category, coalesce(city, 'Unknown') AS city,
       coalesce(admin_fee, 0) AS admin_fee, coalesce(cost, 0) AS cost
FROM order_lines
