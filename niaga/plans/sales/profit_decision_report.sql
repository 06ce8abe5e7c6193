-- Per SKU over completed lines: revenue, fees, profit and a decision by profit rank.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY line_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
                sku DESC NULLS LAST,
                quantity DESC NULLS LAST,
                unit_price DESC NULLS LAST,
                total_price DESC NULLS LAST,
                admin_fee DESC NULLS LAST) AS rn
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
, p AS (SELECT sku_key AS sku, CAST(sum(revenue) AS DECIMAL(38, 4)) AS revenue,
               CAST(coalesce(sum(admin_fee), 0) AS DECIMAL(38, 4)) AS admin_fee
        FROM lines WHERE status_key = 'completed' AND sku_key IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(revenue - admin_fee AS DECIMAL(38, 4)) AS profit,
             CAST(row_number() OVER (ORDER BY revenue - admin_fee DESC, sku) AS INTEGER) AS profit_rank,
             count(*) OVER () AS n, CAST(floor(0.3 * count(*) OVER ()) AS BIGINT) AS k FROM p),
d AS (SELECT *, CASE WHEN profit_rank <= k + 1 THEN 'SCALE' WHEN profit_rank > n - k THEN 'STOP' ELSE 'EVALUATE' END AS decision FROM r)
SELECT sku, revenue, admin_fee, profit, profit_rank, decision,
       CASE decision WHEN 'SCALE' THEN 'Increase stock and promotion budget for this product'
                     WHEN 'EVALUATE' THEN 'Review pricing, fees and listing quality'
                     ELSE 'Stop or replace this product; it earns the least' END AS action
FROM d
