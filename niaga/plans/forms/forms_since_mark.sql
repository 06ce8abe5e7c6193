-- Rows submitted after 2024-12-01 00:00:00 and the new mark.
WITH t AS (
    SELECT response_id, try_strptime(regexp_replace(submitted_at, '^\s+|\s+$', '', 'g'), '%d/%m/%Y %H:%M:%S') AS submitted_at
    FROM form_responses
), s AS (
    SELECT * FROM t WHERE submitted_at > TIMESTAMP '2024-12-01 00:00:00'
)
SELECT response_id, submitted_at, max(submitted_at) OVER () AS new_mark FROM s
