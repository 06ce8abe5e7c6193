-- Canonical sales lines of every export file with parsed amounts, quantities and dates.
WITH c AS (
    SELECT row_id, file_name, coalesce(CASE WHEN lower(regexp_replace(order_id, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(order_id, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(invoice, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(invoice, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(id, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(id, '^\s+|\s+$', '', 'g') END) AS order_id, coalesce(CASE WHEN lower(regexp_replace(product_name, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(product_name, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(product, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(product, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(name, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(nama_produk, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(nama_produk, '^\s+|\s+$', '', 'g') END) AS product, CASE WHEN lower(regexp_replace(kategori, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(kategori, '^\s+|\s+$', '', 'g') END AS category,
        coalesce(CAST(CASE WHEN regexp_full_match(regexp_replace(lower(coalesce(CASE WHEN lower(regexp_replace(price, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(price, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(total_price, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(total_price, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(price_per_item, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(price_per_item, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(harga, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(harga, '^\s+|\s+$', '', 'g') END)), 'rp|idr|pcs|\s|\.|,', '', 'g'), '[0-9]+k') THEN CAST(regexp_replace(regexp_replace(lower(coalesce(CASE WHEN lower(regexp_replace(price, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(price, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(total_price, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(total_price, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(price_per_item, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(price_per_item, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(harga, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(harga, '^\s+|\s+$', '', 'g') END)), 'rp|idr|pcs|\s|\.|,', '', 'g'), 'k$', '') AS DECIMAL(38,4)) * 1000 WHEN regexp_replace(regexp_replace(lower(coalesce(CASE WHEN lower(regexp_replace(price, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(price, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(total_price, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(total_price, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(price_per_item, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(price_per_item, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(harga, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(harga, '^\s+|\s+$', '', 'g') END)), 'rp|idr|pcs|\s|\.|,', '', 'g'), '[^0-9]', '', 'g') <> '' THEN CAST(regexp_replace(regexp_replace(lower(coalesce(CASE WHEN lower(regexp_replace(price, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(price, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(total_price, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(total_price, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(price_per_item, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(price_per_item, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(harga, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(harga, '^\s+|\s+$', '', 'g') END)), 'rp|idr|pcs|\s|\.|,', '', 'g'), '[^0-9]', '', 'g') AS DECIMAL(38,4)) END AS DECIMAL(38,4)), 0) AS amount,
        coalesce(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(lower(coalesce(CASE WHEN lower(regexp_replace(quantity, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(quantity, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(qty, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(qty, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(items_sold, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(items_sold, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(jumlah, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(jumlah, '^\s+|\s+$', '', 'g') END)), 'rp|idr|pcs|\s|\.|,', '', 'g'), '[0-9]+k') THEN CAST(regexp_replace(regexp_replace(lower(coalesce(CASE WHEN lower(regexp_replace(quantity, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(quantity, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(qty, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(qty, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(items_sold, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(items_sold, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(jumlah, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(jumlah, '^\s+|\s+$', '', 'g') END)), 'rp|idr|pcs|\s|\.|,', '', 'g'), 'k$', '') AS DECIMAL(38,4)) * 1000 WHEN regexp_replace(regexp_replace(lower(coalesce(CASE WHEN lower(regexp_replace(quantity, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(quantity, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(qty, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(qty, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(items_sold, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(items_sold, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(jumlah, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(jumlah, '^\s+|\s+$', '', 'g') END)), 'rp|idr|pcs|\s|\.|,', '', 'g'), '[^0-9]', '', 'g') <> '' THEN CAST(regexp_replace(regexp_replace(lower(coalesce(CASE WHEN lower(regexp_replace(quantity, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(quantity, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(qty, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(qty, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(items_sold, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(items_sold, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(jumlah, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(jumlah, '^\s+|\s+$', '', 'g') END)), 'rp|idr|pcs|\s|\.|,', '', 'g'), '[^0-9]', '', 'g') AS DECIMAL(38,4)) END AS DECIMAL(38,4)) AS BIGINT), 1) AS quantity,
        CASE WHEN CASE WHEN lower(regexp_replace(price, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(price, '^\s+|\s+$', '', 'g') END IS NOT NULL THEN 'price' WHEN CASE WHEN lower(regexp_replace(total_price, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(total_price, '^\s+|\s+$', '', 'g') END IS NOT NULL THEN 'total_price' WHEN CASE WHEN lower(regexp_replace(price_per_item, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(price_per_item, '^\s+|\s+$', '', 'g') END IS NOT NULL THEN 'price_per_item' WHEN CASE WHEN lower(regexp_replace(harga, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(harga, '^\s+|\s+$', '', 'g') END IS NOT NULL THEN 'harga' END AS amount_from,
        CAST(CASE WHEN regexp_full_match(regexp_replace(lower(CASE WHEN lower(regexp_replace(biaya_admin, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(biaya_admin, '^\s+|\s+$', '', 'g') END), 'rp|idr|pcs|\s|\.|,', '', 'g'), '[0-9]+k') THEN CAST(regexp_replace(regexp_replace(lower(CASE WHEN lower(regexp_replace(biaya_admin, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(biaya_admin, '^\s+|\s+$', '', 'g') END), 'rp|idr|pcs|\s|\.|,', '', 'g'), 'k$', '') AS DECIMAL(38,4)) * 1000 WHEN regexp_replace(regexp_replace(lower(CASE WHEN lower(regexp_replace(biaya_admin, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(biaya_admin, '^\s+|\s+$', '', 'g') END), 'rp|idr|pcs|\s|\.|,', '', 'g'), '[^0-9]', '', 'g') <> '' THEN CAST(regexp_replace(regexp_replace(lower(CASE WHEN lower(regexp_replace(biaya_admin, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(biaya_admin, '^\s+|\s+$', '', 'g') END), 'rp|idr|pcs|\s|\.|,', '', 'g'), '[^0-9]', '', 'g') AS DECIMAL(38,4)) END AS DECIMAL(38,4)) AS fee,
        coalesce(CASE WHEN lower(regexp_replace(order_date, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(order_date, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(date, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(date, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(created_at, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(created_at, '^\s+|\s+$', '', 'g') END, CASE WHEN lower(regexp_replace(tanggal, '^\s+|\s+$', '', 'g')) IN ('', '-', 'nan', 'n/a') THEN NULL ELSE regexp_replace(tanggal, '^\s+|\s+$', '', 'g') END) AS date_text
    FROM export_rows
), d AS (
    SELECT *, CASE WHEN regexp_matches(date_text, '^(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$') THEN TRY_CAST(TRY_CAST(CAST(regexp_extract(date_text, '^(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$', 1) AS INTEGER) AS VARCHAR) || '-' || lpad(TRY_CAST(CAST(regexp_extract(date_text, '^(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$', 2) AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(TRY_CAST(CAST(regexp_extract(date_text, '^(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?$', 3) AS INTEGER) AS VARCHAR), 2, '0') AS DATE)
            WHEN regexp_matches(date_text, '^(\d{1,2})/(\d{1,2})/(\d{4})$') THEN TRY_CAST(TRY_CAST(CAST(regexp_extract(date_text, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3) AS INTEGER) AS VARCHAR) || '-' || lpad(TRY_CAST(CAST(regexp_extract(date_text, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2) AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(TRY_CAST(CAST(regexp_extract(date_text, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1) AS INTEGER) AS VARCHAR), 2, '0') AS DATE)
            WHEN regexp_matches(date_text, '^(\d{1,2})/(\d{1,2})/(\d{2})$') THEN TRY_CAST(TRY_CAST(CASE WHEN CAST(regexp_extract(date_text, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) >= 69 THEN CAST(regexp_extract(date_text, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) + 1900 ELSE CAST(regexp_extract(date_text, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) + 2000 END AS VARCHAR) || '-' || lpad(TRY_CAST(CAST(regexp_extract(date_text, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 2) AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(TRY_CAST(CAST(regexp_extract(date_text, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 1) AS INTEGER) AS VARCHAR), 2, '0') AS DATE)
            WHEN regexp_matches(date_text, '^(\d{1,2})-(\d{1,2})-(\d{4}) \d{1,2}:\d{2}$') THEN TRY_CAST(TRY_CAST(CAST(regexp_extract(date_text, '^(\d{1,2})-(\d{1,2})-(\d{4}) \d{1,2}:\d{2}$', 3) AS INTEGER) AS VARCHAR) || '-' || lpad(TRY_CAST(CAST(regexp_extract(date_text, '^(\d{1,2})-(\d{1,2})-(\d{4}) \d{1,2}:\d{2}$', 2) AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(TRY_CAST(CAST(regexp_extract(date_text, '^(\d{1,2})-(\d{1,2})-(\d{4}) \d{1,2}:\d{2}$', 1) AS INTEGER) AS VARCHAR), 2, '0') AS DATE)
            WHEN regexp_matches(date_text, '^(\d{1,2}) ([A-Za-z]{3}) (\d{4})$') THEN TRY_CAST(TRY_CAST(CAST(regexp_extract(date_text, '^(\d{1,2}) ([A-Za-z]{3}) (\d{4})$', 3) AS INTEGER) AS VARCHAR) || '-' || lpad(TRY_CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(date_text, '^(\d{1,2}) ([A-Za-z]{3}) (\d{4})$', 2))) AS VARCHAR), 2, '0') || '-' || lpad(TRY_CAST(CAST(regexp_extract(date_text, '^(\d{1,2}) ([A-Za-z]{3}) (\d{4})$', 1) AS INTEGER) AS VARCHAR), 2, '0') AS DATE)
            WHEN regexp_matches(date_text, '^\d{9,10}$') THEN CAST(make_timestamp(CAST(date_text AS BIGINT) * 1000000) AS DATE) END AS order_date FROM c
)
SELECT row_id, file_name, order_id, product, category, amount, quantity,
       CAST(CASE WHEN amount_from = 'total_price' THEN amount ELSE amount * quantity END AS DECIMAL(38, 4)) AS revenue,
       fee, order_date
FROM d WHERE order_date IS NOT NULL AND quantity > 0 AND amount > 0
