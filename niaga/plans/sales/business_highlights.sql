-- Best seller, most profitable SKU, best campaign, losing campaigns and lowest-stock alerted SKU.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY line_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
                sku DESC NULLS LAST,
                quantity DESC NULLS LAST,
                unit_price DESC NULLS LAST,
                total_price DESC NULLS LAST,
                cost DESC NULLS LAST,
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
, p AS (SELECT sku_key, coalesce(sum(quantity), 0) AS q, sum(CASE WHEN cost IS NOT NULL THEN revenue - cost END) AS pr,
               min(CASE WHEN stock < 50 THEN stock END) AS s
        FROM lines WHERE sku_key IS NOT NULL GROUP BY 1),
pick AS (SELECT arg_min(sku_key, (-q, sku_key)) AS best_seller,
                arg_min(sku_key, (-pr, sku_key)) FILTER (WHERE pr IS NOT NULL) AS most_profitable,
                arg_min(sku_key, (s, sku_key)) FILTER (WHERE s IS NOT NULL) AS low_stock_sku FROM p),
ads AS (SELECT lower(regexp_replace(regexp_replace(campaign, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS c,
               sum(revenue) AS r, sum(spend) AS sp FROM ad_daily GROUP BY 1),
roas AS (SELECT c, CASE WHEN sp = 0 OR sp IS NULL THEN NULL ELSE CAST(r AS DOUBLE) / CAST(sp AS DOUBLE) END AS roas FROM ads),
camp AS (SELECT arg_min(c, (-roas, c)) FILTER (WHERE roas IS NOT NULL) AS best_campaign,
                count(*) FILTER (WHERE roas < 1) AS losing_campaigns FROM roas)
SELECT best_seller, most_profitable, best_campaign, losing_campaigns, low_stock_sku FROM pick, camp
