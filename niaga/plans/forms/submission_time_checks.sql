-- Form submission times read with the accepted date-time formats, then as bare dates.
WITH t AS (
    SELECT response_id, submitted_at, regexp_replace(submitted_at, '^\s+|\s+$', '', 'g') AS s FROM form_responses
), p AS (
    SELECT *, coalesce(
        try_strptime(s, '%d/%m/%Y %H:%M:%S'), try_strptime(s, '%Y-%m-%d %H:%M:%S'), try_strptime(s, '%d-%m-%Y %H:%M'),
        try_strptime(s, '%d/%m/%Y'), try_strptime(s, '%d/%m/%y'), try_strptime(s, '%Y-%m-%d'), try_strptime(s, '%d %b %Y')) AS ts
    FROM t
)
SELECT response_id, submitted_at,
       s IS NOT NULL AND lower(s) NOT IN ('', 'nan', 'none') AND ts IS NOT NULL AS is_valid,
       strftime(ts, '%Y-%m-%dT%H:%M:%S') AS normalized,
       CASE WHEN s IS NULL OR lower(s) IN ('', 'nan', 'none') THEN 'empty'
            WHEN ts IS NULL THEN 'not_a_time' END AS reason
FROM p
