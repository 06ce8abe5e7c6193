-- Current export lines and latest-delivery webhook items in one canonical table.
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
    FROM cur),
p AS (
    SELECT payload_id, received_at, lower(platform) AS platform, body,
           coalesce(json_extract_string(body, '$.order_sn'), json_extract_string(body, '$.order_id')) AS order_key
    FROM order_payloads
), l AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY platform, order_key ORDER BY received_at DESC, payload_id DESC) AS rn
        FROM p WHERE order_key IS NOT NULL)
    WHERE rn = 1
), o AS (
    SELECT platform, order_key, payload_id,
        make_timestamp(CAST(json_extract_string(body, '$.create_time') AS BIGINT) * 1000000) AS order_time,
        coalesce(json_extract_string(body, '$.order_status'), json_extract_string(body, '$.status')) AS order_status,
        TRY_CAST(coalesce(json_extract_string(body, '$.total_amount'), json_extract_string(body, '$.payment.total_amount')) AS DECIMAL(18, 4)) AS order_total,
        coalesce(json_extract_string(body, '$.payment_method'), json_extract_string(body, '$.payment.method')) AS payment_method,
        CASE WHEN json_extract(body, '$.item_list') IS NOT NULL
             THEN list_transform(CAST(json_extract(body, '$.item_list') AS JSON[]), lambda x: {
                 'sku': json_extract_string(x, '$.item_sku'), 'name': json_extract_string(x, '$.item_name'),
                 'q': json_extract_string(x, '$.model_quantity_purchased'), 'p': json_extract_string(x, '$.model_discounted_price')})
             ELSE list_transform(CAST(json_extract(body, '$.products') AS JSON[]), lambda x: {
                 'sku': json_extract_string(x, '$.sku_id'), 'name': json_extract_string(x, '$.product_name'),
                 'q': json_extract_string(x, '$.quantity'), 'p': json_extract_string(x, '$.sale_price')}) END AS items
    FROM l
), i AS (
    SELECT *, unnest(generate_series(1, len(items))) AS item_no FROM o WHERE len(items) > 0
)
SELECT 'export' AS source, CAST(line_id AS VARCHAR) AS line_key, platform_key AS platform, order_no AS order_key,
       order_time, sku_key AS sku, quantity, unit_price, CAST(revenue AS DECIMAL(38, 4)) AS revenue
FROM lines
UNION ALL
SELECT 'webhook', order_key || '#' || CAST(item_no AS VARCHAR),
       CASE WHEN platform LIKE 'shopee%' THEN 'shopee' WHEN platform LIKE 'tokopedia%' OR platform LIKE 'tokped%' THEN 'tokopedia'
            WHEN platform LIKE 'tiktok%' THEN 'tiktok' ELSE 'other' END,
       order_key, order_time, upper(items[item_no].sku), TRY_CAST(items[item_no].q AS BIGINT),
       TRY_CAST(items[item_no].p AS DECIMAL(18, 4)),
       CAST(TRY_CAST(items[item_no].q AS BIGINT) * TRY_CAST(items[item_no].p AS DECIMAL(18, 4)) AS DECIMAL(38, 4))
FROM i
