-- Latest month's GMV against the month before it.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY line_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
                order_time DESC NULLS LAST,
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
, m AS (SELECT month, CAST(sum(revenue) AS DECIMAL(38, 4)) AS gmv FROM lines WHERE month IS NOT NULL GROUP BY month),
r AS (SELECT month, gmv, lead(gmv) OVER (ORDER BY month DESC) AS previous_gmv,
             row_number() OVER (ORDER BY month DESC) AS rn FROM m),
c AS (SELECT month, gmv, previous_gmv,
             CASE WHEN previous_gmv = 0 THEN 0.0
                  ELSE (CAST(gmv AS DOUBLE) - CAST(previous_gmv AS DOUBLE)) / CAST(previous_gmv AS DOUBLE) * 100 END AS change_pct
      FROM r WHERE rn = 1 AND previous_gmv IS NOT NULL)
SELECT month, gmv, previous_gmv, change_pct,
       CASE WHEN change_pct > 0 THEN 'growth' ELSE 'decline' END AS direction,
       CASE WHEN abs(change_pct) > 20 THEN 'high' ELSE 'medium' END AS severity
FROM c
