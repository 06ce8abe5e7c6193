-- Per line: profit after fee, label, margin, margin ratio and 11% tax.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY line_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
                total_price DESC NULLS LAST,
                admin_fee DESC NULLS LAST,
                cost DESC NULLS LAST) AS rn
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
, f AS (SELECT line_id, coalesce(total_price, 0) AS total, coalesce(admin_fee, 0) AS fee, coalesce(cost, 0) AS c FROM cur)
SELECT line_id, CAST(total - fee AS DECIMAL(38, 4)) AS profit,
       CASE WHEN total - fee > 0 THEN 'PROFIT' ELSE 'LOSS' END AS label,
       CAST(total - c AS DECIMAL(38, 4)) AS margin,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST(total - c AS DOUBLE) / CAST(total AS DOUBLE) END AS margin_ratio,
       CAST(total * 0.11 AS DECIMAL(38, 4)) AS tax, CAST(total + total * 0.11 AS DECIMAL(38, 4)) AS total_with_tax
FROM f
