-- Per day, Monday week and month, and platform: GMV, orders, AOV, top SKU, SKUs and units.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY line_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
                order_no DESC NULLS LAST,
                platform DESC NULLS LAST,
                order_time DESC NULLS LAST,
                sku DESC NULLS LAST,
                quantity DESC NULLS LAST,
                unit_price DESC NULLS LAST,
                total_price DESC NULLS LAST) AS rn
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
, stacked AS (
    SELECT 'day' AS grain, day AS period, * EXCLUDE (day, month) FROM lines WHERE day IS NOT NULL
    UNION ALL
    SELECT 'week', CAST(date_trunc('week', order_time) AS DATE), * EXCLUDE (day, month) FROM lines WHERE day IS NOT NULL
    UNION ALL
    SELECT 'month', month, * EXCLUDE (day, month) FROM lines WHERE day IS NOT NULL
), base AS (
    SELECT grain, period, platform_key AS platform, CAST(sum(revenue) AS DECIMAL(38, 4)) AS gmv,
           count(DISTINCT order_no) AS orders, count(DISTINCT sku_key) AS skus, coalesce(sum(quantity), 0) AS units
    FROM stacked GROUP BY 1, 2, 3
), tops AS (
    SELECT grain, period, platform, sku_key AS top_sku FROM (
        SELECT grain, period, platform_key AS platform, sku_key,
               row_number() OVER (PARTITION BY grain, period, platform_key ORDER BY count(*) DESC, sku_key) AS rn
        FROM stacked WHERE sku_key IS NOT NULL GROUP BY grain, period, platform_key, sku_key)
    WHERE rn = 1)
SELECT b.grain, b.period, b.platform, b.gmv, b.orders,
       CASE WHEN b.orders = 0 THEN 0.0 ELSE CAST(b.gmv AS DOUBLE) / b.orders END AS aov,
       coalesce(t.top_sku, 'N/A') AS top_sku, b.skus, b.units
FROM base b LEFT JOIN tops t USING (grain, period, platform)
