-- Webhook order items with the latest accepted listing of the same product, and whether one exists.
WITH items AS (
    WITH p AS (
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
                     'pid': json_extract_string(x, '$.item_id'), 'sku': json_extract_string(x, '$.item_sku'), 'name': json_extract_string(x, '$.item_name'),
                     'q': json_extract_string(x, '$.model_quantity_purchased'), 'p': json_extract_string(x, '$.model_discounted_price')})
                 ELSE list_transform(CAST(json_extract(body, '$.products') AS JSON[]), lambda x: {
                     'pid': CAST(NULL AS VARCHAR), 'sku': json_extract_string(x, '$.sku_id'), 'name': json_extract_string(x, '$.product_name'),
                     'q': json_extract_string(x, '$.quantity'), 'p': json_extract_string(x, '$.sale_price')}) END AS items
        FROM l
    ), i AS (
        SELECT *, unnest(generate_series(1, len(items))) AS item_no FROM o WHERE len(items) > 0
    )
    SELECT platform, order_key, CAST(item_no AS INTEGER) AS item_no, items[item_no].pid AS product_id, payload_id, order_time, order_status,
           items[item_no].sku AS sku, items[item_no].name AS product_name,
           TRY_CAST(items[item_no].q AS BIGINT) AS quantity, TRY_CAST(items[item_no].p AS DECIMAL(18, 4)) AS unit_price,
           CAST(TRY_CAST(items[item_no].q AS BIGINT) * TRY_CAST(items[item_no].p AS DECIMAL(18, 4)) AS DECIMAL(38, 4)) AS revenue,
           order_total, payment_method
    FROM i
), acc AS (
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
), lat AS (
    SELECT a.platform, a.product_id, a.product_name, a.price, a.stock, a.grade,
           row_number() OVER (PARTITION BY a.platform, a.product_id ORDER BY lp.fetched_at DESC, a.payload_id DESC) AS rn
    FROM acc a JOIN listing_payloads lp ON lp.payload_id = a.payload_id
)
SELECT i.platform, i.order_key, i.item_no, i.product_id, i.product_name, i.quantity, i.unit_price,
       l.product_name AS listing_name, l.price AS listing_price, l.stock AS listing_stock, l.grade AS listing_grade,
       l.product_id IS NOT NULL AS has_listing
FROM items i LEFT JOIN (SELECT * FROM lat WHERE rn = 1) l ON i.platform = l.platform AND i.product_id = l.product_id
