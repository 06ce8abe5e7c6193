-- Normalised email, domain, validity and failure reason per response.
WITH e AS (
    SELECT response_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS n FROM form_responses
), c AS (
    SELECT response_id, n,
           coalesce(regexp_full_match(n, '[A-Za-z0-9._%+-]+@([A-Za-z0-9-]+\.)+[A-Za-z]{2,}'), false) AS fmt
    FROM e
)
SELECT response_id, n AS normalized,
       CASE WHEN fmt THEN split_part(n, '@', -1) END AS domain,
       (n IS NOT NULL AND n <> '' AND fmt AND split_part(n, '@', -1) NOT IN ('sekalipakai.mail', 'buangsaja.email')) AS is_valid,
       CASE WHEN n IS NULL OR n = '' THEN 'empty_or_null'
            WHEN NOT fmt THEN 'invalid_format'
            WHEN split_part(n, '@', -1) IN ('sekalipakai.mail', 'buangsaja.email') THEN 'disposable_domain' END AS reason
FROM c
