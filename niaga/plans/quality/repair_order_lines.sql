-- Current lines repaired: negatives zeroed, off totals recomputed, future and SKU-less lines dropped.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY line_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
                order_time DESC NULLS LAST,
                sku DESC NULLS LAST,
                quantity DESC NULLS LAST,
                unit_price DESC NULLS LAST,
                total_price DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
)
, z AS (
    SELECT line_id, sku, order_time,
           CASE WHEN quantity < 0 THEN 0 ELSE quantity END AS quantity,
           CASE WHEN unit_price < 0 THEN 0 ELSE unit_price END AS unit_price,
           CASE WHEN total_price < 0 THEN 0 ELSE total_price END AS total_price
    FROM cur),
r AS (
    SELECT *, quantity IS NOT NULL AND unit_price IS NOT NULL
              AND (total_price IS NULL OR abs(total_price - quantity * unit_price) > 0.01) AS repaired
    FROM z)
SELECT line_id, quantity, unit_price,
       CAST(CASE WHEN repaired THEN quantity * unit_price ELSE total_price END AS DECIMAL(38, 4)) AS total_price, repaired
FROM r
WHERE sku IS NOT NULL AND regexp_replace(sku, '^\s+|\s+$', '', 'g') <> ''
  AND (order_time IS NULL OR order_time <= TIMESTAMP '2025-01-01 00:00:00')
