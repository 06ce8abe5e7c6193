-- Accepted leads: shaped rows with valid email and phone whose email no earlier shaped row used.
WITH t AS (
    SELECT response_id,
        try_strptime(nullif(regexp_replace(submitted_at, '^\s+|\s+$', '', 'g'), ''), '%d/%m/%Y %H:%M:%S') AS submitted_at,
        nullif(regexp_replace(submitted_at, '^\s+|\s+$', '', 'g'), '') AS raw_time,
        nullif(regexp_replace(full_name, '^\s+|\s+$', '', 'g'), '') AS full_name,
        nullif(regexp_replace(email, '^\s+|\s+$', '', 'g'), '') AS email,
        nullif(regexp_replace(phone, '^\s+|\s+$', '', 'g'), '') AS phone,
        nullif(regexp_replace(city, '^\s+|\s+$', '', 'g'), '') AS city,
        nullif(regexp_replace(customer_type, '^\s+|\s+$', '', 'g'), '') AS customer_type,
        nullif(regexp_replace(company, '^\s+|\s+$', '', 'g'), '') AS company,
        nullif(regexp_replace(nik, '^\s+|\s+$', '', 'g'), '') AS nik,
        nullif(regexp_replace(npwp, '^\s+|\s+$', '', 'g'), '') AS npwp,
        nullif(regexp_replace(postal_code, '^\s+|\s+$', '', 'g'), '') AS postal_code,
        nullif(regexp_replace(gender, '^\s+|\s+$', '', 'g'), '') AS gender,
        nullif(regexp_replace(website, '^\s+|\s+$', '', 'g'), '') AS website,
        nullif(regexp_replace(budget, '^\s+|\s+$', '', 'g'), '') AS budget,
        nullif(regexp_replace(subscribe, '^\s+|\s+$', '', 'g'), '') AS subscribe
    FROM form_responses
), shaped AS (
    SELECT min(response_id) AS response_id, submitted_at, full_name, email, phone, city, customer_type, company, nik,
           npwp, postal_code, gender, website, budget, subscribe
    FROM (SELECT * EXCLUDE (raw_time) FROM t
          WHERE coalesce(raw_time, full_name, email, phone, city, customer_type, company, nik, npwp, postal_code,
                         gender, website, budget, subscribe) IS NOT NULL)
    GROUP BY ALL
), v AS (
    SELECT *, lower(email) AS ekey,
        regexp_full_match(lower(email), '[A-Za-z0-9._%+-]+@([A-Za-z0-9-]+\.)+[A-Za-z]{2,}')
            AND split_part(lower(email), '@', -1) NOT IN ('sekalipakai.mail', 'buangsaja.email') AS email_ok,
        regexp_full_match(CASE WHEN regexp_replace(phone, '[^0-9]', '', 'g') LIKE '0%' THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 2)
                               WHEN regexp_replace(phone, '[^0-9]', '', 'g') LIKE '62%' THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3)
                               ELSE regexp_replace(phone, '[^0-9]', '', 'g') END, '8[0-9]{8,12}') AS phone_ok,
        row_number() OVER (PARTITION BY lower(email) ORDER BY submitted_at NULLS LAST, response_id) AS use_no
    FROM shaped
)
SELECT response_id, submitted_at, full_name, ekey AS email,
    '+62' || regexp_replace(regexp_replace(phone, '[^0-9]', '', 'g'), '^(0|62)', '') AS phone, city, customer_type
FROM v
WHERE (email IS NULL OR email_ok) AND (phone IS NULL OR phone_ok) AND (email IS NULL OR use_no = 1)
