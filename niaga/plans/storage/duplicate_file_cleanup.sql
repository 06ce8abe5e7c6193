-- Keep/remove plan for groups of identical non-empty files in the latest scan.
WITH f AS (
    SELECT *, lower(sha256) AS group_key FROM file_catalog
    WHERE scan_date = (SELECT max(scan_date) FROM file_catalog) AND size_bytes <> 0
), r AS (
    SELECT *, count(*) OVER (PARTITION BY group_key) AS n,
           row_number() OVER (PARTITION BY group_key ORDER BY modified_at, length(path), path) AS rn
    FROM f
)
SELECT group_key, path, size_bytes, modified_at, CASE WHEN rn = 1 THEN 'KEEP' ELSE 'REMOVE' END AS action,
       CASE WHEN rn = 1 THEN 0 ELSE size_bytes END AS wasted_bytes
FROM r WHERE n >= 2
