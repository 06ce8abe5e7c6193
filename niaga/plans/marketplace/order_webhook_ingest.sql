-- Item lines of the latest delivery of every webhook order.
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
                 'sku': json_extract_string(x, '$.item_sku'), 'name': json_extract_string(x, '$.item_name'),
                 'q': json_extract_string(x, '$.model_quantity_purchased'), 'p': json_extract_string(x, '$.model_discounted_price')})
             ELSE list_transform(CAST(json_extract(body, '$.products') AS JSON[]), lambda x: {
                 'sku': json_extract_string(x, '$.sku_id'), 'name': json_extract_string(x, '$.product_name'),
                 'q': json_extract_string(x, '$.quantity'), 'p': json_extract_string(x, '$.sale_price')}) END AS items
    FROM l
), i AS (
    SELECT *, unnest(generate_series(1, len(items))) AS item_no FROM o WHERE len(items) > 0
)
SELECT platform, order_key, CAST(item_no AS INTEGER) AS item_no, payload_id, order_time, order_status,
       items[item_no].sku AS sku, items[item_no].name AS product_name,
       TRY_CAST(items[item_no].q AS BIGINT) AS quantity, TRY_CAST(items[item_no].p AS DECIMAL(18, 4)) AS unit_price,
       CAST(TRY_CAST(items[item_no].q AS BIGINT) * TRY_CAST(items[item_no].p AS DECIMAL(18, 4)) AS DECIMAL(38, 4)) AS revenue,
       order_total, payment_method
FROM i
