-- Product and channel advice plus one growth verdict, each with a priority and an action.
WITH prod AS (
    WITH cur AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (
                PARTITION BY line_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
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
    , p AS (SELECT sku_key AS sku, CAST(sum(revenue) AS DECIMAL(38, 4)) AS revenue FROM lines WHERE sku_key IS NOT NULL GROUP BY 1),
    r AS (SELECT sku, revenue, CAST(row_number() OVER (ORDER BY revenue DESC, sku) AS INTEGER) AS revenue_rank,
                 count(*) OVER () AS n, greatest(1, CAST(floor(0.3 * count(*) OVER ()) AS BIGINT)) AS k FROM p)
    SELECT sku, revenue, revenue_rank,
           CASE WHEN revenue_rank <= k THEN 'SCALE_PRODUCT' ELSE 'EVALUATE_PRODUCT' END AS recommendation
    FROM r WHERE revenue_rank <= k OR revenue_rank > n - k
),
chan AS (
    WITH cur AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (
                PARTITION BY line_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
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
    , p AS (SELECT platform_key AS platform, CAST(sum(revenue) AS DECIMAL(38, 4)) AS revenue FROM lines GROUP BY 1),
    s AS (SELECT count(*) AS n, arg_min(platform, (-revenue, platform)) AS best, arg_min(platform, (revenue, platform)) AS worst FROM p)
    SELECT platform, revenue, rec AS recommendation FROM (
        SELECT platform, revenue, CASE WHEN n = 1 THEN 'INFO' WHEN platform = best THEN 'FOCUS_SOURCE'
                                       WHEN platform = worst THEN 'IMPROVE_SOURCE' END AS rec
        FROM p, s)
    WHERE rec IS NOT NULL
),
trend AS (
    WITH cur AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (
                PARTITION BY line_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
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
    , d AS (SELECT day, sum(revenue) AS revenue FROM lines WHERE day IS NOT NULL GROUP BY day),
    c AS (
        SELECT day, revenue, CASE WHEN lag(revenue) OVER (ORDER BY day) = 0 THEN NULL
            ELSE (CAST(revenue AS DOUBLE) - CAST(lag(revenue) OVER (ORDER BY day) AS DOUBLE))
                 / CAST(lag(revenue) OVER (ORDER BY day) AS DOUBLE) END AS r
        FROM d),
    s AS (
        SELECT coalesce(100 * avg(r), 0.0) AS mean_pct,
               CASE WHEN count(r) < 2 THEN 0.0 ELSE coalesce(stddev_samp(r), 0.0) END AS stdev,
               arg_min(day, (-revenue, day)) AS best_day, arg_min(day, (revenue, day)) AS worst_day
        FROM c)
    SELECT mean_pct, stdev,
           CASE WHEN mean_pct > 10 THEN 'UPTREND' WHEN mean_pct < -10 THEN 'DOWNTREND' ELSE 'SIDEWAYS' END AS trend,
           stdev > 0.5 AS volatile, best_day, worst_day
    FROM s
),
feed AS (
    SELECT recommendation AS type, sku AS subject, CAST(revenue AS DOUBLE) AS value FROM prod
    UNION ALL SELECT recommendation, platform, CAST(revenue AS DOUBLE) FROM chan
    UNION ALL SELECT CASE WHEN trend = 'DOWNTREND' THEN 'WARNING' WHEN volatile THEN 'UNSTABLE'
                          WHEN trend = 'UPTREND' THEN 'OPPORTUNITY' ELSE 'STABLE' END, trend, mean_pct FROM trend
)
SELECT type, subject, value,
       CASE type WHEN 'WARNING' THEN 'high' WHEN 'OPPORTUNITY' THEN 'medium' WHEN 'SCALE_PRODUCT' THEN 'medium'
                 WHEN 'UNSTABLE' THEN 'medium' ELSE 'low' END AS priority,
       CASE type WHEN 'SCALE_PRODUCT' THEN 'Raise stock and ad budget for the best sellers'
                 WHEN 'EVALUATE_PRODUCT' THEN 'Review price, photos and description of the weakest products'
                 WHEN 'FOCUS_SOURCE' THEN 'Put more promotion into the strongest marketplace'
                 WHEN 'IMPROVE_SOURCE' THEN 'Improve listings and offers on the weakest marketplace'
                 WHEN 'INFO' THEN 'Only one marketplace sells; consider opening another'
                 WHEN 'WARNING' THEN 'Revenue is falling; check prices, stock and competitors'
                 WHEN 'UNSTABLE' THEN 'Revenue swings strongly; smooth promotions and stock'
                 WHEN 'OPPORTUNITY' THEN 'Revenue is rising; scale what works'
                 WHEN 'STABLE' THEN 'Revenue is steady; keep the current plan' END AS action
FROM feed
