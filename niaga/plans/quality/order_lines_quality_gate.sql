-- Pass or fail per gate check of the order lines.
WITH c AS (
    SELECT CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS empty_table,
           count(*) FILTER (WHERE quantity < 0) AS neg_quantity,
           count(*) FILTER (WHERE unit_price < 0) AS neg_unit_price,
           count(*) FILTER (WHERE total_price < 0) AS neg_total_price,
           count(*) FILTER (WHERE admin_fee < 0) AS neg_admin_fee,
           count(*) FILTER (WHERE cost < 0) AS neg_cost,
           count(*) FILTER (WHERE line_id IS NULL) AS null_line_id,
           count(*) FILTER (WHERE order_no IS NULL) AS null_order_no,
           count(*) FILTER (WHERE order_time IS NULL) AS null_order_time,
           count(*) FILTER (WHERE product_name IS NULL) AS null_product_name,
           count(*) FILTER (WHERE platform IS NULL) AS null_platform
    FROM order_lines
), r AS (
    SELECT 'empty_table' AS "check", empty_table AS failed FROM c
    UNION ALL SELECT 'negative:quantity', neg_quantity FROM c
    UNION ALL SELECT 'negative:unit_price', neg_unit_price FROM c
    UNION ALL SELECT 'negative:total_price', neg_total_price FROM c
    UNION ALL SELECT 'negative:admin_fee', neg_admin_fee FROM c
    UNION ALL SELECT 'negative:cost', neg_cost FROM c
    UNION ALL SELECT 'null:line_id', null_line_id FROM c
    UNION ALL SELECT 'null:order_no', null_order_no FROM c
    UNION ALL SELECT 'null:order_time', null_order_time FROM c
    UNION ALL SELECT 'null:product_name', null_product_name FROM c
    UNION ALL SELECT 'null:platform', null_platform FROM c
)
SELECT "check", failed, failed = 0 AS passed FROM r
