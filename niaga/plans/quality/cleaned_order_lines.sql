-- Order lines after the configured cleaning run: current version per line, undated lines dropped,
-- quantity and fee filled, names and codes formatted.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY line_id ORDER BY ingested_at DESC, status DESC NULLS LAST,
                order_no DESC NULLS LAST,
                platform DESC NULLS LAST,
                order_time DESC NULLS LAST,
                sku DESC NULLS LAST,
                product_name DESC NULLS LAST,
                category DESC NULLS LAST,
                quantity DESC NULLS LAST,
                unit_price DESC NULLS LAST,
                total_price DESC NULLS LAST,
                admin_fee DESC NULLS LAST,
                cost DESC NULLS LAST,
                buyer_id DESC NULLS LAST,
                city DESC NULLS LAST,
                stock DESC NULLS LAST,
                source_file DESC NULLS LAST) AS rn
        FROM order_lines)
    WHERE rn = 1
)
SELECT line_id, order_no, platform, order_time,
       upper(regexp_replace(regexp_replace(sku, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS sku,
       array_to_string(list_transform(
           regexp_extract_all(regexp_replace(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '(\p{L}+|\P{L}+)'),
           lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS product_name,
       coalesce(quantity, 1) AS quantity, coalesce(admin_fee, CAST(0 AS DECIMAL(18, 4))) AS admin_fee,
       lower(regexp_replace(regexp_replace(status, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS status,
       array_to_string(list_transform(
           regexp_extract_all(regexp_replace(regexp_replace(city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '(\p{L}+|\P{L}+)'),
           lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS city,
       ingested_at
FROM cur WHERE order_time IS NOT NULL
