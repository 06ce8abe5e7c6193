-- Files, redundant copies and wasted bytes per duplicate group, plus an overall row.
WITH f AS (
    SELECT *, lower(sha256) AS group_key FROM file_catalog
    WHERE scan_date = (SELECT max(scan_date) FROM file_catalog) AND size_bytes <> 0
), r AS (
    SELECT *, count(*) OVER (PARTITION BY group_key) AS n,
           row_number() OVER (PARTITION BY group_key ORDER BY modified_at, length(path), path) AS rn
    FROM f
), g AS (
    SELECT group_key, count(*) AS files, count(*) - 1 AS redundant, sum(CASE WHEN rn > 1 THEN size_bytes ELSE 0 END) AS wasted_bytes
    FROM r WHERE n >= 2 GROUP BY group_key
)
SELECT group_key, files, redundant, wasted_bytes FROM g
UNION ALL
SELECT NULL, count(*), coalesce(sum(redundant), 0), coalesce(sum(wasted_bytes), 0) FROM g
