-- Trend verdict from daily revenue changes.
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
