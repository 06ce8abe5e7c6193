-- Accepted listings in one schema with a sales grade.
WITH p AS (
    SELECT payload_id, run_id, lower(platform) AS platform, body FROM listing_payloads
), f AS (
    SELECT payload_id, run_id, platform,
        CASE platform WHEN 'shopee' THEN json_extract(body, '$.item') IS NULL
                      WHEN 'tokopedia' THEN json_extract(body, '$.data.data_product_by_id') IS NULL END AS missing,
        CASE platform WHEN 'shopee' THEN json_extract_string(body, '$.item.itemid')
                      WHEN 'tokopedia' THEN json_extract_string(body, '$.data.data_product_by_id.product_id') END AS product_id,
        regexp_replace(CASE platform WHEN 'shopee' THEN json_extract_string(body, '$.item.name')
                      WHEN 'tokopedia' THEN json_extract_string(body, '$.data.data_product_by_id.name') END, '^\s+|\s+$', '', 'g') AS product_name,
        CASE platform WHEN 'shopee' THEN TRY_CAST(json_extract_string(body, '$.item.price') AS DOUBLE)
                      WHEN 'tokopedia' THEN TRY_CAST(json_extract_string(body, '$.data.data_product_by_id.price_number') AS DOUBLE) END AS raw_price,
        coalesce(CASE platform WHEN 'shopee' THEN TRY_CAST(json_extract_string(body, '$.item.stock') AS BIGINT)
                      WHEN 'tokopedia' THEN TRY_CAST(json_extract_string(body, '$.data.data_product_by_id.stock') AS BIGINT) END, 0) AS stock,
        coalesce(CASE platform WHEN 'shopee' THEN TRY_CAST(json_extract_string(body, '$.item.historical_sold') AS BIGINT)
                      WHEN 'tokopedia' THEN TRY_CAST(json_extract_string(body, '$.data.data_product_by_id.tx_stats.sold') AS BIGINT) END, 0) AS total_sold
    FROM p WHERE platform IN ('shopee', 'tokopedia')
), a AS (
    SELECT *, CASE WHEN platform = 'shopee' AND raw_price > 100000 THEN raw_price / 100000 ELSE raw_price END AS price FROM f
)
SELECT payload_id, run_id, platform, product_id, product_name, price, stock, total_sold,
    CASE WHEN price * total_sold >= 100000000 THEN 'Grade A (High-Velocity / Main Hero)'
         WHEN price * total_sold >= 50000000 THEN 'Grade B (Stable Performer)'
         WHEN price * total_sold > 0 THEN 'Grade C (Low Demand / Tail Product)'
         ELSE 'Special Category (Unverified / New Product)' END AS grade
FROM a
WHERE NOT missing AND product_id IS NOT NULL AND price > 0 AND stock >= 0 AND total_sold >= 0
