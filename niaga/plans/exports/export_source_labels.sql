-- Each export file with its stem, source marketplace and line count.
SELECT file_name, CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '^(.*)\.[^.]*$', 1) ELSE file_name END AS stem,
       CASE WHEN (CASE WHEN strpos(lower(file_name), 'shopee') > 0 THEN strpos(lower(file_name), 'shopee') ELSE 1000000 END) <= least(
        CASE WHEN strpos(lower(file_name), 'tokopedia') > 0 THEN strpos(lower(file_name), 'tokopedia') ELSE 1000000 END,
        CASE WHEN strpos(lower(file_name), 'tiktok') > 0 THEN strpos(lower(file_name), 'tiktok') ELSE 1000000 END)
          AND strpos(lower(file_name), 'shopee') > 0 THEN 'shopee'
     WHEN strpos(lower(file_name), 'tokopedia') > 0 AND (strpos(lower(file_name), 'tiktok') = 0
          OR strpos(lower(file_name), 'tokopedia') <= strpos(lower(file_name), 'tiktok')) THEN 'tokopedia'
     WHEN strpos(lower(file_name), 'tiktok') > 0 THEN 'tiktok' ELSE 'unknown' END AS source, count(*) AS lines
FROM export_rows GROUP BY file_name
