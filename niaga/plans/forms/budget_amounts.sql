-- Budget text as rupiah with an Indonesian decimal comma.
WITH s AS (
    SELECT response_id, regexp_replace(budget, '(?i)rp|idr|\$|\s', '', 'g') AS t FROM form_responses
), n AS (
    SELECT response_id, CASE WHEN contains(t, ',') THEN replace(replace(t, '.', ''), ',', '.') ELSE replace(t, '.', '') END AS u
    FROM s
), a AS (
    SELECT response_id, CASE WHEN regexp_full_match(u, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(u AS DECIMAL(38, 4)) END AS amount
    FROM n
)
SELECT response_id, amount, coalesce(amount >= 0, false) AS is_valid FROM a
