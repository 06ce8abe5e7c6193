-- Name-and-size duplicate groups among files left after dropping hash copies.
WITH f AS (
    SELECT *, lower(sha256) AS hk FROM file_catalog
    WHERE scan_date = (SELECT max(scan_date) FROM file_catalog) AND size_bytes <> 0
), h AS (
    SELECT *, count(*) OVER (PARTITION BY hk) AS n,
           row_number() OVER (PARTITION BY hk ORDER BY modified_at, length(path), path) AS rn
    FROM f
), rest AS (
    SELECT *, lower(split_part(path, '/', -1)) AS name_key FROM h WHERE n = 1 OR rn = 1
), g AS (
    SELECT *, count(*) OVER (PARTITION BY name_key, size_bytes) AS m,
           row_number() OVER (PARTITION BY name_key, size_bytes ORDER BY modified_at, length(path), path) AS k
    FROM rest
)
SELECT path, name_key, size_bytes, CASE WHEN k = 1 THEN 'KEEP' ELSE 'REMOVE' END AS action FROM g WHERE m >= 2
