-- Per export source: parseable-date share, revenue and product variety with a verdict.
WITH r AS (
    SELECT CASE WHEN (CASE WHEN strpos(lower(file_name), 'shopee') > 0 THEN strpos(lower(file_name), 'shopee') ELSE 1000000 END) <= least(
        CASE WHEN strpos(lower(file_name), 'tokopedia') > 0 THEN strpos(lower(file_name), 'tokopedia') ELSE 1000000 END,
        CASE WHEN strpos(lower(file_name), 'tiktok') > 0 THEN strpos(lower(file_name), 'tiktok') ELSE 1000000 END)
          AND strpos(lower(file_name), 'shopee') > 0 THEN 'shopee'
     WHEN strpos(lower(file_name), 'tokopedia') > 0 AND (strpos(lower(file_name), 'tiktok') = 0
          OR strpos(lower(file_name), 'tokopedia') <= strpos(lower(file_name), 'tiktok')) THEN 'tokopedia'
     WHEN strpos(lower(file_name), 'tiktok') > 0 THEN 'tiktok' ELSE 'unknown' END AS source, coalesce(nullif(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), ''), nullif(regexp_replace(date, '^\s+|\s+$', '', 'g'), ''), nullif(regexp_replace(created_at, '^\s+|\s+$', '', 'g'), ''), nullif(regexp_replace(tanggal, '^\s+|\s+$', '', 'g'), '')) AS dt,
           CAST(nullif(regexp_replace(coalesce(nullif(regexp_replace(price, '^\s+|\s+$', '', 'g'), ''), nullif(regexp_replace(total_price, '^\s+|\s+$', '', 'g'), ''), nullif(regexp_replace(price_per_item, '^\s+|\s+$', '', 'g'), ''), nullif(regexp_replace(harga, '^\s+|\s+$', '', 'g'), '')), '[^0-9]', '', 'g'), '') AS DECIMAL(38, 4)) AS amount,
           lower(coalesce(nullif(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), ''), nullif(regexp_replace(product, '^\s+|\s+$', '', 'g'), ''), nullif(regexp_replace(name, '^\s+|\s+$', '', 'g'), ''), nullif(regexp_replace(nama_produk, '^\s+|\s+$', '', 'g'), ''))) AS product
    FROM export_rows
), a AS (
    SELECT source, count(*) AS rows, count(*) FILTER (WHERE (CASE WHEN regexp_matches(dt, '^(\d{4})-(\d{1,2})-(\d{1,2})$') THEN TRY_CAST(TRY_CAST(CAST(regexp_extract(dt, '^(\d{4})-(\d{1,2})-(\d{1,2})$', 1) AS INTEGER) AS VARCHAR) || '-' || lpad(TRY_CAST(CAST(regexp_extract(dt, '^(\d{4})-(\d{1,2})-(\d{1,2})$', 2) AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(TRY_CAST(CAST(regexp_extract(dt, '^(\d{4})-(\d{1,2})-(\d{1,2})$', 3) AS INTEGER) AS VARCHAR), 2, '0') AS DATE)
            WHEN regexp_matches(dt, '^(\d{1,2})/(\d{1,2})/(\d{4})$') THEN TRY_CAST(TRY_CAST(CAST(regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3) AS INTEGER) AS VARCHAR) || '-' || lpad(TRY_CAST(CAST(regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2) AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(TRY_CAST(CAST(regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1) AS INTEGER) AS VARCHAR), 2, '0') AS DATE)
            WHEN regexp_matches(dt, '^(\d{1,2})/(\d{1,2})/(\d{2})$') THEN TRY_CAST(TRY_CAST(CASE WHEN CAST(regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) >= 69 THEN CAST(regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) + 1900 ELSE CAST(regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 3) AS INTEGER) + 2000 END AS VARCHAR) || '-' || lpad(TRY_CAST(CAST(regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 2) AS INTEGER) AS VARCHAR), 2, '0') || '-' || lpad(TRY_CAST(CAST(regexp_extract(dt, '^(\d{1,2})/(\d{1,2})/(\d{2})$', 1) AS INTEGER) AS VARCHAR), 2, '0') AS DATE) END) IS NOT NULL) AS dated,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 4)) AS revenue, count(DISTINCT product) AS products
    FROM r GROUP BY source
)
SELECT source, rows, dated / rows AS date_share, revenue, products / rows AS variety,
       CASE WHEN dated / rows < 0.3 OR revenue <= 0 THEN 'fail' WHEN dated / rows < 0.6 OR products / rows < 0.01 THEN 'warn' ELSE 'pass' END AS verdict
FROM a
