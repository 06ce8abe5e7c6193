-- Websites with https:// added when schemeless, and their validity; blank ones skipped.
WITH w AS (
    SELECT response_id, regexp_replace(website, '^\s+|\s+$', '', 'g') AS s FROM form_responses
), n AS (
    SELECT response_id, CASE WHEN contains(s, '://') THEN s ELSE 'https://' || s END AS normalized
    FROM w WHERE s <> ''
)
SELECT response_id, normalized,
       regexp_full_match(normalized, '(?i)(https?|ftp)://([a-z0-9-]+\.)+[a-z]{2,}(:[0-9]+)?(/\S*)?') AS is_valid
FROM n
