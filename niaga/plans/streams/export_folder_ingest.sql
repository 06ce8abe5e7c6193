-- Earliest line of each distinct raw content per file, cells trimmed and blank markers nulled.
WITH r AS (
    SELECT *, row_number() OVER (
        PARTITION BY file_name, order_id, invoice, id, product_name, product, name, nama_produk, kategori, price, total_price, price_per_item, harga, quantity, qty, items_sold, jumlah, order_date, date, created_at, tanggal, biaya_admin
        ORDER BY line_no, row_id) AS rn
    FROM export_rows
)
SELECT row_id, file_name, line_no,
    CASE WHEN lower(regexp_replace(order_id, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(order_id, '^\s+|\s+$', '', 'g') END AS order_id,
    CASE WHEN lower(regexp_replace(invoice, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(invoice, '^\s+|\s+$', '', 'g') END AS invoice,
    CASE WHEN lower(regexp_replace(id, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(id, '^\s+|\s+$', '', 'g') END AS id,
    CASE WHEN lower(regexp_replace(product_name, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(product_name, '^\s+|\s+$', '', 'g') END AS product_name,
    CASE WHEN lower(regexp_replace(product, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(product, '^\s+|\s+$', '', 'g') END AS product,
    CASE WHEN lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(name, '^\s+|\s+$', '', 'g') END AS name,
    CASE WHEN lower(regexp_replace(nama_produk, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(nama_produk, '^\s+|\s+$', '', 'g') END AS nama_produk,
    CASE WHEN lower(regexp_replace(kategori, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(kategori, '^\s+|\s+$', '', 'g') END AS kategori,
    CASE WHEN lower(regexp_replace(price, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(price, '^\s+|\s+$', '', 'g') END AS price,
    CASE WHEN lower(regexp_replace(total_price, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(total_price, '^\s+|\s+$', '', 'g') END AS total_price,
    CASE WHEN lower(regexp_replace(price_per_item, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(price_per_item, '^\s+|\s+$', '', 'g') END AS price_per_item,
    CASE WHEN lower(regexp_replace(harga, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(harga, '^\s+|\s+$', '', 'g') END AS harga,
    CASE WHEN lower(regexp_replace(quantity, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(quantity, '^\s+|\s+$', '', 'g') END AS quantity,
    CASE WHEN lower(regexp_replace(qty, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(qty, '^\s+|\s+$', '', 'g') END AS qty,
    CASE WHEN lower(regexp_replace(items_sold, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(items_sold, '^\s+|\s+$', '', 'g') END AS items_sold,
    CASE WHEN lower(regexp_replace(jumlah, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(jumlah, '^\s+|\s+$', '', 'g') END AS jumlah,
    CASE WHEN lower(regexp_replace(order_date, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(order_date, '^\s+|\s+$', '', 'g') END AS order_date,
    CASE WHEN lower(regexp_replace(date, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(date, '^\s+|\s+$', '', 'g') END AS date,
    CASE WHEN lower(regexp_replace(created_at, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(created_at, '^\s+|\s+$', '', 'g') END AS created_at,
    CASE WHEN lower(regexp_replace(tanggal, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(tanggal, '^\s+|\s+$', '', 'g') END AS tanggal,
    CASE WHEN lower(regexp_replace(biaya_admin, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(biaya_admin, '^\s+|\s+$', '', 'g') END AS biaya_admin
FROM r WHERE rn = 1
