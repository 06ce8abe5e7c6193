-- Fully identical order-line rows kept once.
SELECT line_id, ingested_at, status, total_price FROM (SELECT DISTINCT * FROM order_lines)
