WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC, status DESC NULLS LAST, order_time DESC NULLS LAST,
        platform DESC, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, total_price DESC NULLS LAST) AS nth
    FROM order_lines
), current_lines AS (
    SELECT date_trunc('hour', order_time) AS hour, lower(trim(platform)) AS name,
           coalesce(total_price, quantity * unit_price, 0) AS revenue
    FROM versions WHERE nth = 1 AND order_time IS NOT NULL
)
SELECT CAST(hour AS TIMESTAMP) AS hour,
       CASE WHEN name LIKE 'shopee%' THEN 'shopee'
            WHEN name LIKE 'tokopedia%' OR name LIKE 'tokped%' THEN 'tokopedia'
            WHEN name LIKE 'tiktok%' THEN 'tiktok' ELSE 'other' END AS platform,
       CAST(sum(revenue) AS DECIMAL(38, 4)) AS gmv
FROM current_lines GROUP BY 1, 2
