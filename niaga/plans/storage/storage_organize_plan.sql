-- Target folder per file of the latest scan and target-path collisions.
WITH f AS (
    SELECT path, split_part(path, '/', -1) AS name FROM file_catalog
    WHERE scan_date = (SELECT max(scan_date) FROM file_catalog)
), e AS (
    SELECT path, name, CASE WHEN contains(name, '.') THEN lower('.' || split_part(name, '.', -1)) ELSE '' END AS extension FROM f
), t AS (
    SELECT path, extension,
        CASE WHEN extension IN ('.csv', '.xlsx', '.json') THEN 'transactions'
             WHEN extension IN ('.pdf', '.txt', '.docx') THEN 'documents'
             WHEN extension IN ('.png', '.jpg', '.jpeg', '.mp4') THEN 'media' ELSE 'unclassified' END AS category,
        '/organized/' || CASE WHEN extension IN ('.csv', '.xlsx', '.json') THEN 'raw_transactions'
             WHEN extension IN ('.pdf', '.txt', '.docx') THEN 'business_docs'
             WHEN extension IN ('.png', '.jpg', '.jpeg', '.mp4') THEN 'marketing_assets' ELSE 'unclassified' END
             || '/' || name AS target_path
    FROM e
)
SELECT path, extension, category, target_path, count(*) OVER (PARTITION BY target_path) >= 2 AS collides FROM t
