-- Shaped form rows: trimmed, blanks null, empty rows dropped, times parsed, exact repeats dropped.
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
), k AS (
    SELECT * EXCLUDE (raw_time) FROM t
    WHERE coalesce(raw_time, full_name, email, phone, city, customer_type, company, nik, npwp, postal_code,
                   gender, website, budget, subscribe) IS NOT NULL
)
SELECT min(response_id) AS response_id, submitted_at, full_name, email, phone, city, customer_type, company, nik,
       npwp, postal_code, gender, website, budget, subscribe
FROM k
GROUP BY ALL
