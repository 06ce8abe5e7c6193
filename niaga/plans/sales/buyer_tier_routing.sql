-- Buyers routed to gold, silver or bronze by total spend.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY line_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
                quantity DESC NULLS LAST,
                unit_price DESC NULLS LAST,
                total_price DESC NULLS LAST,
                buyer_id DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
), lines AS (
    SELECT *,
        CAST(coalesce(total_price, quantity * unit_price, 0) AS DECIMAL(38, 4)) AS revenue,
        CASE WHEN lower(regexp_replace(platform, '^\s+|\s+$', '', 'g')) LIKE 'shopee%' THEN 'shopee'
             WHEN lower(regexp_replace(platform, '^\s+|\s+$', '', 'g')) LIKE 'tokopedia%'
               OR lower(regexp_replace(platform, '^\s+|\s+$', '', 'g')) LIKE 'tokped%' THEN 'tokopedia'
             WHEN lower(regexp_replace(platform, '^\s+|\s+$', '', 'g')) LIKE 'tiktok%' THEN 'tiktok'
             ELSE 'other' END AS platform_key,
        upper(regexp_replace(sku, '^\s+|\s+$', '', 'g')) AS sku_key,
        CASE lower(regexp_replace(status, '^\s+|\s+$', '', 'g'))
             WHEN 'selesai' THEN 'completed' WHEN 'completed' THEN 'completed'
             WHEN 'dibatalkan' THEN 'cancelled' WHEN 'cancelled' THEN 'cancelled' WHEN 'canceled' THEN 'cancelled'
             WHEN 'dikembalikan' THEN 'returned' WHEN 'returned' THEN 'returned'
             WHEN 'dikirim' THEN 'shipped' WHEN 'shipped' THEN 'shipped'
             ELSE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) END AS status_key,
        CAST(order_time AS DATE) AS day,
        CAST(date_trunc('month', order_time) AS DATE) AS month
    FROM cur)
, t AS (SELECT buyer_id, CAST(sum(revenue) AS DECIMAL(38, 4)) AS total FROM lines GROUP BY 1)
SELECT buyer_id, total, CASE WHEN total >= 2000000 THEN 'gold' WHEN total >= 1000000 THEN 'silver' ELSE 'bronze' END AS tier
FROM t
