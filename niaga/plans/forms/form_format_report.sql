-- Per checked column: total, valid, invalid and valid percent.
WITH c AS (
    SELECT
        coalesce(regexp_full_match(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '[A-Za-z0-9._%+-]+@([A-Za-z0-9-]+\.)+[A-Za-z]{2,}')
                 AND split_part(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '@', -1) NOT IN ('sekalipakai.mail', 'buangsaja.email'), false) AS email,
        coalesce(regexp_full_match(
            CASE WHEN regexp_replace(phone, '[^0-9]', '', 'g') LIKE '0%' THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 2)
                 WHEN regexp_replace(phone, '[^0-9]', '', 'g') LIKE '62%' THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3)
                 ELSE regexp_replace(phone, '[^0-9]', '', 'g') END, '8[0-9]{8,12}'), false) AS phone,
        coalesce(regexp_full_match(regexp_replace(postal_code, '^\s+|\s+$', '', 'g'), '[1-9][0-9]{4}'), false) AS postal_code,
        coalesce(lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('l', 'laki-laki', 'pria', 'male', 'p', 'perempuan', 'wanita', 'female'), false) AS gender
    FROM form_responses
), u AS (
    SELECT 'email' AS field, email AS ok FROM c UNION ALL SELECT 'phone', phone FROM c
    UNION ALL SELECT 'postal_code', postal_code FROM c UNION ALL SELECT 'gender', gender FROM c
)
SELECT field, count(*) AS total, count(*) FILTER (WHERE ok) AS valid, count(*) FILTER (WHERE NOT ok) AS invalid,
       CAST(round(CAST(100 * count(*) FILTER (WHERE ok) AS DECIMAL(20, 4)) / count(*), 2) AS DOUBLE) AS valid_pct
FROM u GROUP BY field
