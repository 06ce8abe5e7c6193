-- A response is stored unless an earlier month has its email.
WITH t AS (
    SELECT response_id, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email,
        CAST(date_trunc('month', try_strptime(regexp_replace(submitted_at, '^\s+|\s+$', '', 'g'), '%d/%m/%Y %H:%M:%S')) AS DATE) AS month
    FROM form_responses
)
SELECT response_id, month, email FROM t
WHERE month IS NOT NULL AND (email IS NULL OR month = (SELECT min(e.month) FROM t e WHERE e.email = t.email))
