-- First name and the rest of each full name.
WITH n AS (
    SELECT response_id, nullif(regexp_replace(regexp_replace(full_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS s
    FROM form_responses
)
SELECT response_id, split_part(s, ' ', 1) AS first_name,
       CASE WHEN contains(s, ' ') THEN substr(s, strpos(s, ' ') + 1) END AS last_name
FROM n
