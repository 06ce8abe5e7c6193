-- Five-digit Indonesian postal codes.
SELECT response_id, postal_code,
       coalesce(regexp_full_match(regexp_replace(postal_code, '^\s+|\s+$', '', 'g'), '[1-9][0-9]{4}'), false) AS is_valid
FROM form_responses
