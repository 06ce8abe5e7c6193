-- Created, deleted and modified paths between the earliest and the latest scan.
WITH o AS (SELECT path, size_bytes, modified_at FROM file_catalog WHERE scan_date = (SELECT min(scan_date) FROM file_catalog)),
     n AS (SELECT path, size_bytes, modified_at FROM file_catalog WHERE scan_date = (SELECT max(scan_date) FROM file_catalog)),
     j AS (
    SELECT coalesce(n.path, o.path) AS path,
           CASE WHEN o.path IS NULL THEN 'CREATED' WHEN n.path IS NULL THEN 'DELETED'
                WHEN o.size_bytes IS DISTINCT FROM n.size_bytes OR o.modified_at IS DISTINCT FROM n.modified_at THEN 'MODIFIED' END AS change,
           o.size_bytes AS old_size, n.size_bytes AS new_size
    FROM o FULL OUTER JOIN n ON o.path = n.path
)
SELECT * FROM j WHERE change IS NOT NULL
