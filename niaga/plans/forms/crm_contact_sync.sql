-- Contact table after upserting every form row by email, the latest submission winning.
WITH c AS (
    SELECT
        CASE WHEN regexp_full_match(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '[^@\s]+@[^@\s]*\.[^@\s]*')
             THEN lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) END AS email,
        regexp_replace(regexp_replace(full_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS full_name,
        regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS d,
        regexp_replace(city, '^\s+|\s+$', '', 'g') AS city,
        nullif(regexp_replace(company, '^\s+|\s+$', '', 'g'), '') AS company,
        response_id,
        try_strptime(regexp_replace(submitted_at, '^\s+|\s+$', '', 'g'), '%d/%m/%Y %H:%M:%S') AS sub_at
    FROM form_responses
), k AS (
    SELECT email, full_name,
        CASE WHEN d LIKE '08%' THEN '+62' || substr(d, 2)
             WHEN d LIKE '8%' AND length(d) >= 9 THEN '+62' || d
             WHEN d = '' THEN NULL ELSE d END AS phone,
        city, company, 'Prospect' AS category, response_id AS last_response_id,
        row_number() OVER (PARTITION BY email ORDER BY sub_at DESC NULLS FIRST, response_id DESC) AS rn
    FROM c WHERE email IS NOT NULL AND full_name IS NOT NULL AND full_name <> ''
)
SELECT email, full_name, phone, city, company, category, last_response_id FROM k WHERE rn = 1
