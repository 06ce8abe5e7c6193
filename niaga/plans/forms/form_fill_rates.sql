-- Per field: total, filled, missing and fill rate.
WITH u AS (
    UNPIVOT (SELECT * EXCLUDE (response_id) FROM form_responses) ON COLUMNS(*) INTO NAME field VALUE v
), all_fields AS (
    SELECT column_name AS field FROM (DESCRIBE form_responses) WHERE column_name <> 'response_id'
), filled AS (
    SELECT field, count(*) FILTER (WHERE NOT (lower(regexp_replace(v, '^\s+|\s+$', '', 'g'))
        IN ('', 'nan', 'none', 'null', 'n/a', 'na', '-', '.'))) AS filled
    FROM u GROUP BY field
), total AS (SELECT count(*) AS total FROM form_responses)
SELECT a.field, total, coalesce(filled, 0) AS filled, total - coalesce(filled, 0) AS missing,
       CASE WHEN total = 0 THEN 0.0 ELSE round(100.0 * coalesce(filled, 0) / total, 2) END AS fill_rate
FROM all_fields a LEFT JOIN filled f USING (field), total
