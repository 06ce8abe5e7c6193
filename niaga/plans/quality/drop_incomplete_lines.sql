-- Lines missing key fields or most of their values dropped.
SELECT line_id, ingested_at, order_no, sku, order_time FROM order_lines
WHERE order_no IS NOT NULL AND sku IS NOT NULL AND order_time IS NOT NULL
  AND (CASE WHEN line_id IS NULL THEN 0 ELSE 1 END + CASE WHEN order_no IS NULL THEN 0 ELSE 1 END
     + CASE WHEN platform IS NULL THEN 0 ELSE 1 END + CASE WHEN order_time IS NULL THEN 0 ELSE 1 END
     + CASE WHEN sku IS NULL THEN 0 ELSE 1 END + CASE WHEN product_name IS NULL THEN 0 ELSE 1 END
     + CASE WHEN category IS NULL THEN 0 ELSE 1 END + CASE WHEN quantity IS NULL THEN 0 ELSE 1 END
     + CASE WHEN unit_price IS NULL THEN 0 ELSE 1 END + CASE WHEN total_price IS NULL THEN 0 ELSE 1 END
     + CASE WHEN admin_fee IS NULL THEN 0 ELSE 1 END + CASE WHEN cost IS NULL THEN 0 ELSE 1 END
     + CASE WHEN status IS NULL THEN 0 ELSE 1 END + CASE WHEN buyer_id IS NULL THEN 0 ELSE 1 END
     + CASE WHEN city IS NULL THEN 0 ELSE 1 END + CASE WHEN stock IS NULL THEN 0 ELSE 1 END
     + CASE WHEN source_file IS NULL THEN 0 ELSE 1 END + CASE WHEN ingested_at IS NULL THEN 0 ELSE 1 END) >= 9
