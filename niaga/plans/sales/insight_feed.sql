-- Growth, channel, product, stock and cancellation insights at MEDIUM priority or above.
WITH chg AS (
    WITH cur AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (
                PARTITION BY line_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
                platform DESC NULLS LAST,
                order_time DESC NULLS LAST,
                sku DESC NULLS LAST,
                quantity DESC NULLS LAST,
                unit_price DESC NULLS LAST,
                total_price DESC NULLS LAST,
                stock DESC NULLS LAST) AS rn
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
),
dom AS (
    WITH cur AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (
                PARTITION BY line_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
                platform DESC NULLS LAST,
                order_time DESC NULLS LAST,
                sku DESC NULLS LAST,
                quantity DESC NULLS LAST,
                unit_price DESC NULLS LAST,
                total_price DESC NULLS LAST,
                stock DESC NULLS LAST) AS rn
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
    , p AS (SELECT platform_key AS platform, sum(revenue) AS revenue FROM lines GROUP BY 1),
    s AS (SELECT arg_min(platform, (-revenue, platform)) AS platform, max(revenue) AS top, sum(revenue) AS total FROM p)
    SELECT platform, CAST(top AS DOUBLE) / CAST(total AS DOUBLE) AS share,
           CASE WHEN CAST(top AS DOUBLE) / CAST(total AS DOUBLE) > 0.7 THEN 'RISK_DEPENDENCY' END AS risk
    FROM s WHERE total > 0
),
conc AS (
    WITH cur AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (
                PARTITION BY line_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
                platform DESC NULLS LAST,
                order_time DESC NULLS LAST,
                sku DESC NULLS LAST,
                quantity DESC NULLS LAST,
                unit_price DESC NULLS LAST,
                total_price DESC NULLS LAST,
                stock DESC NULLS LAST) AS rn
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
    , p AS (SELECT sku_key AS sku, sum(revenue) AS revenue FROM lines WHERE sku_key IS NOT NULL GROUP BY 1),
    s AS (SELECT arg_min(sku, (-revenue, sku)) AS sku, max(revenue) AS top, sum(revenue) AS total FROM p)
    SELECT sku, CAST(top AS DOUBLE) / CAST(total AS DOUBLE) AS share, CAST(top AS DOUBLE) / CAST(total AS DOUBLE) > 0.4 AS risk
    FROM s WHERE total > 0
),
low AS (
    WITH cur AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (
                PARTITION BY line_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
                platform DESC NULLS LAST,
                order_time DESC NULLS LAST,
                sku DESC NULLS LAST,
                quantity DESC NULLS LAST,
                unit_price DESC NULLS LAST,
                total_price DESC NULLS LAST,
                stock DESC NULLS LAST) AS rn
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
    , ranked AS (
        SELECT sku_key, stock, order_time, row_number() OVER (
            PARTITION BY sku_key ORDER BY order_time DESC NULLS LAST, ingested_at DESC, line_id DESC) AS rn
        FROM lines WHERE sku_key IS NOT NULL AND stock IS NOT NULL)
    SELECT sku_key AS sku, stock AS last_stock, order_time FROM ranked WHERE rn = 1 AND stock < 10
),
canc AS (
    WITH cur AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (
                PARTITION BY line_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
                platform DESC NULLS LAST,
                order_time DESC NULLS LAST,
                sku DESC NULLS LAST,
                quantity DESC NULLS LAST,
                unit_price DESC NULLS LAST,
                total_price DESC NULLS LAST,
                stock DESC NULLS LAST) AS rn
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
    , s AS (SELECT count(*) AS lines,
                   count(*) FILTER (WHERE upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('CANCELLED', 'CANCELED')) AS cancelled
            FROM lines WHERE status IS NOT NULL)
    SELECT lines, cancelled, CASE WHEN lines = 0 THEN 0.0 ELSE cancelled / lines END AS rate,
           CASE WHEN lines > 0 AND cancelled / lines > 0.05 THEN 'HIGH' END AS alert
    FROM s
),
feed AS (
    SELECT CASE WHEN change_pct > 10 THEN 'GROWTH' ELSE 'DECLINE' END AS type, strftime(month, '%Y-%m') AS subject,
           change_pct AS value, CASE WHEN change_pct > 10 THEN 'LOW' ELSE 'HIGH' END AS priority
    FROM chg WHERE change_pct > 10 OR change_pct < 0
    UNION ALL SELECT 'CHANNEL_RISK', platform, share, 'MEDIUM' FROM dom WHERE share > 0.7
    UNION ALL SELECT 'PRODUCT_RISK', sku, share, 'MEDIUM' FROM conc WHERE share > 0.4
    UNION ALL SELECT 'LOW_STOCK', sku, CAST(last_stock AS DOUBLE), 'HIGH' FROM low
    UNION ALL SELECT 'HIGH_CANCELLATION', 'all', rate, 'HIGH' FROM canc WHERE alert IS NOT NULL
)
SELECT type, subject, value, priority FROM feed WHERE priority IN ('MEDIUM', 'HIGH', 'CRITICAL')
