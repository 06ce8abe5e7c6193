-- Merge-contract verdict of every export file.
WITH a AS (
    SELECT file_name, count(*) AS lines,
        count(coalesce(CASE WHEN lower(regexp_replace(order_id, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(order_id, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(invoice, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(invoice, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(id, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(id, '^\s+|\s+$', '', 'g') END)) AS k, count(coalesce(CASE WHEN lower(regexp_replace(product_name, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(product_name, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(product, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(product, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(name, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(nama_produk, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(nama_produk, '^\s+|\s+$', '', 'g') END)) AS p, count(coalesce(CASE WHEN lower(regexp_replace(price, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(price, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(total_price, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(total_price, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(price_per_item, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(price_per_item, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(harga, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(harga, '^\s+|\s+$', '', 'g') END)) AS am, count(coalesce(CASE WHEN lower(regexp_replace(quantity, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(quantity, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(qty, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(qty, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(items_sold, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(items_sold, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(jumlah, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(jumlah, '^\s+|\s+$', '', 'g') END)) AS q, count(coalesce(CASE WHEN lower(regexp_replace(order_date, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(order_date, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(date, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(date, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(created_at, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(created_at, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(tanggal, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(tanggal, '^\s+|\s+$', '', 'g') END)) AS d,
        count(*) FILTER (WHERE (CASE WHEN lower(regexp_replace(price, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(price, '^\s+|\s+$', '', 'g') END IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(lower(CASE WHEN lower(regexp_replace(price, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(price, '^\s+|\s+$', '', 'g') END), 'rp|idr|pcs|\s|\.|,', '', 'g'), '[0-9]+k?'), false)) OR (CASE WHEN lower(regexp_replace(total_price, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(total_price, '^\s+|\s+$', '', 'g') END IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(lower(CASE WHEN lower(regexp_replace(total_price, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(total_price, '^\s+|\s+$', '', 'g') END), 'rp|idr|pcs|\s|\.|,', '', 'g'), '[0-9]+k?'), false)) OR (CASE WHEN lower(regexp_replace(price_per_item, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(price_per_item, '^\s+|\s+$', '', 'g') END IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(lower(CASE WHEN lower(regexp_replace(price_per_item, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(price_per_item, '^\s+|\s+$', '', 'g') END), 'rp|idr|pcs|\s|\.|,', '', 'g'), '[0-9]+k?'), false)) OR (CASE WHEN lower(regexp_replace(harga, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(harga, '^\s+|\s+$', '', 'g') END IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(lower(CASE WHEN lower(regexp_replace(harga, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(harga, '^\s+|\s+$', '', 'g') END), 'rp|idr|pcs|\s|\.|,', '', 'g'), '[0-9]+k?'), false))) AS bad_a, count(*) FILTER (WHERE (CASE WHEN lower(regexp_replace(quantity, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(quantity, '^\s+|\s+$', '', 'g') END IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(lower(CASE WHEN lower(regexp_replace(quantity, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(quantity, '^\s+|\s+$', '', 'g') END), 'rp|idr|pcs|\s|\.|,', '', 'g'), '[0-9]+k?'), false)) OR (CASE WHEN lower(regexp_replace(qty, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(qty, '^\s+|\s+$', '', 'g') END IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(lower(CASE WHEN lower(regexp_replace(qty, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(qty, '^\s+|\s+$', '', 'g') END), 'rp|idr|pcs|\s|\.|,', '', 'g'), '[0-9]+k?'), false)) OR (CASE WHEN lower(regexp_replace(items_sold, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(items_sold, '^\s+|\s+$', '', 'g') END IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(lower(CASE WHEN lower(regexp_replace(items_sold, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(items_sold, '^\s+|\s+$', '', 'g') END), 'rp|idr|pcs|\s|\.|,', '', 'g'), '[0-9]+k?'), false)) OR (CASE WHEN lower(regexp_replace(jumlah, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(jumlah, '^\s+|\s+$', '', 'g') END IS NOT NULL AND NOT coalesce(regexp_full_match(regexp_replace(lower(CASE WHEN lower(regexp_replace(jumlah, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(jumlah, '^\s+|\s+$', '', 'g') END), 'rp|idr|pcs|\s|\.|,', '', 'g'), '[0-9]+k?'), false))) AS bad_q
    FROM export_rows GROUP BY file_name
), r AS (
    SELECT file_name, lines, CASE WHEN k = 0 THEN 'missing_order_key' WHEN p = 0 THEN 'missing_product'
        WHEN am = 0 THEN 'missing_amount' WHEN q = 0 THEN 'missing_quantity' WHEN d = 0 THEN 'missing_date'
        WHEN bad_a > 0 THEN 'bad_amount' WHEN bad_q > 0 THEN 'bad_quantity' END AS reason
    FROM a
)
SELECT file_name, lines, reason IS NULL AS passed, reason FROM r
