-- Events per type, skipping .git folders, lock files and temporary files (any case).
SELECT event_type, count(*) AS events FROM file_events
WHERE NOT contains(path, '/.git/')
  AND NOT starts_with(lower(split_part(path, '/', -1)), '~$')
  AND NOT ends_with(lower(split_part(path, '/', -1)), '.tmp')
GROUP BY event_type
