-- Headline totals from monthly metrics, top three SKUs and the busiest city.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY line_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
                order_no DESC NULLS LAST,
                order_time DESC NULLS LAST,
                sku DESC NULLS LAST,
                quantity DESC NULLS LAST,
                unit_price DESC NULLS LAST,
                total_price DESC NULLS LAST,
                city DESC NULLS LAST) AS rn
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
, dated AS (SELECT * FROM lines WHERE day IS NOT NULL),
monthly AS (
    SELECT month, sum(revenue) AS gmv, count(DISTINCT order_no) AS orders FROM dated GROUP BY month),
head AS (
    SELECT CAST(sum(gmv) AS DECIMAL(38, 4)) AS total_gmv, CAST(sum(orders) AS BIGINT) AS total_orders,
           avg(CAST(gmv AS DOUBLE)) AS mean_gmv,
           avg(CASE WHEN orders = 0 THEN 0.0 ELSE CAST(gmv AS DOUBLE) / orders END) AS mean_aov
    FROM monthly),
skus AS (
    SELECT string_agg(sku_key, ',' ORDER BY r DESC, sku_key) AS top_skus FROM (
        SELECT sku_key, sum(revenue) AS r FROM dated WHERE sku_key IS NOT NULL GROUP BY 1
        ORDER BY r DESC, sku_key LIMIT 3)),
city AS (
    SELECT c AS top_city FROM (
        SELECT lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS c, count(DISTINCT order_no) AS n
        FROM dated WHERE city IS NOT NULL GROUP BY 1)
    ORDER BY n DESC, c LIMIT 1)
SELECT head.*, skus.top_skus, city.top_city FROM head, skus, city
