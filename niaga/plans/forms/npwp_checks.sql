-- Tax-number validity, format and whether the customer type requires one.
WITH d AS (
    SELECT response_id, regexp_replace(coalesce(npwp, ''), '[^0-9]', '', 'g') AS g,
           coalesce(lower(regexp_replace(customer_type, '^\s+|\s+$', '', 'g')) IN ('perusahaan', 'company'), false) AS required
    FROM form_responses
)
SELECT response_id, length(g) = 15 AS is_valid,
       CASE WHEN length(g) = 15 THEN substr(g, 1, 2) || '.' || substr(g, 3, 3) || '.' || substr(g, 6, 3) || '.'
            || substr(g, 9, 1) || '-' || substr(g, 10, 3) || '.' || substr(g, 13, 3) END AS formatted,
       required, length(g) = 15 OR NOT required AS ok
FROM d
