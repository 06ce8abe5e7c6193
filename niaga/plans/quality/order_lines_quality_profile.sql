-- Per-column nulls, negatives, distinct values, duplicate rows and score of order_lines.
WITH t AS (SELECT count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS dups
           FROM order_lines),
c AS (
    SELECT 'line_id' AS column_name, count(*) FILTER (WHERE line_id IS NULL) AS nulls, count(*) FILTER (WHERE line_id < 0) AS negatives, count(DISTINCT line_id) AS distinct_values FROM order_lines
    UNION ALL SELECT 'order_no', count(*) FILTER (WHERE order_no IS NULL), 0, count(DISTINCT order_no) FROM order_lines
    UNION ALL SELECT 'platform', count(*) FILTER (WHERE platform IS NULL), 0, count(DISTINCT platform) FROM order_lines
    UNION ALL SELECT 'order_time', count(*) FILTER (WHERE order_time IS NULL), 0, count(DISTINCT order_time) FROM order_lines
    UNION ALL SELECT 'sku', count(*) FILTER (WHERE sku IS NULL), 0, count(DISTINCT sku) FROM order_lines
    UNION ALL SELECT 'product_name', count(*) FILTER (WHERE product_name IS NULL), 0, count(DISTINCT product_name) FROM order_lines
    UNION ALL SELECT 'category', count(*) FILTER (WHERE category IS NULL), 0, count(DISTINCT category) FROM order_lines
    UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL), count(*) FILTER (WHERE quantity < 0), count(DISTINCT quantity) FROM order_lines
    UNION ALL SELECT 'unit_price', count(*) FILTER (WHERE unit_price IS NULL), count(*) FILTER (WHERE unit_price < 0), count(DISTINCT unit_price) FROM order_lines
    UNION ALL SELECT 'total_price', count(*) FILTER (WHERE total_price IS NULL), count(*) FILTER (WHERE total_price < 0), count(DISTINCT total_price) FROM order_lines
    UNION ALL SELECT 'admin_fee', count(*) FILTER (WHERE admin_fee IS NULL), count(*) FILTER (WHERE admin_fee < 0), count(DISTINCT admin_fee) FROM order_lines
    UNION ALL SELECT 'cost', count(*) FILTER (WHERE cost IS NULL), count(*) FILTER (WHERE cost < 0), count(DISTINCT cost) FROM order_lines
    UNION ALL SELECT 'status', count(*) FILTER (WHERE status IS NULL), 0, count(DISTINCT status) FROM order_lines
    UNION ALL SELECT 'buyer_id', count(*) FILTER (WHERE buyer_id IS NULL), count(*) FILTER (WHERE buyer_id < 0), count(DISTINCT buyer_id) FROM order_lines
    UNION ALL SELECT 'city', count(*) FILTER (WHERE city IS NULL), 0, count(DISTINCT city) FROM order_lines
    UNION ALL SELECT 'stock', count(*) FILTER (WHERE stock IS NULL), count(*) FILTER (WHERE stock < 0), count(DISTINCT stock) FROM order_lines
    UNION ALL SELECT 'source_file', count(*) FILTER (WHERE source_file IS NULL), 0, count(DISTINCT source_file) FROM order_lines
    UNION ALL SELECT 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL), 0, count(DISTINCT ingested_at) FROM order_lines)
SELECT c.column_name, t.rows, c.nulls, c.negatives, c.distinct_values, t.dups AS duplicate_rows,
       CASE WHEN t.rows = 0 THEN 0.0
            ELSE round(100 - 100 * (SELECT sum(nulls) FROM c) / (t.rows * 18.0), 2) END AS score
FROM c, t
