-- Files and bytes per extension in the latest scan, without small, .git, lock and temp files.
WITH f AS (
    SELECT path, size_bytes, split_part(path, '/', -1) AS name FROM file_catalog
    WHERE scan_date = (SELECT max(scan_date) FROM file_catalog)
)
SELECT CASE WHEN contains(name, '.') THEN lower('.' || split_part(name, '.', -1)) ELSE '' END AS extension,
       count(*) AS files, sum(size_bytes) AS bytes
FROM f
WHERE size_bytes >= 1024 AND NOT contains(path, '/.git/') AND NOT starts_with(name, '~$') AND NOT ends_with(name, '.tmp')
GROUP BY 1
