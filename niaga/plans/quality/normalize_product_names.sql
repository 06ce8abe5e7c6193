-- Product names title-cased by letter runs and SKUs cleaned, per row.
SELECT line_id, ingested_at,
       array_to_string(list_transform(
           regexp_extract_all(regexp_replace(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'),
                              '(\p{L}+|\P{L}+)'),
           lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS name,
       upper(regexp_replace(sku, '\s+', '', 'g')) AS sku_clean
FROM order_lines
