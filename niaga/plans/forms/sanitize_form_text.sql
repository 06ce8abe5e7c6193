-- Name and company: NFC, trimmed, scripts and tags removed, whitespace runs collapsed, 255 characters at most.
SELECT response_id,
    coalesce(substr(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
        regexp_replace(nfc_normalize(full_name), '^\s+|\s+$', '', 'g'),
        '(?is)<script[^>]*>.*?</script\s*>', '', 'g'), '(?s)<[^>]*>', '', 'g'), '\s{2,}', ' ', 'g'),
        '^\s+|\s+$', '', 'g'), 1, 255), '') AS full_name,
    coalesce(substr(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
        regexp_replace(nfc_normalize(company), '^\s+|\s+$', '', 'g'),
        '(?is)<script[^>]*>.*?</script\s*>', '', 'g'), '(?s)<[^>]*>', '', 'g'), '\s{2,}', ' ', 'g'),
        '^\s+|\s+$', '', 'g'), 1, 255), '') AS company
FROM form_responses
