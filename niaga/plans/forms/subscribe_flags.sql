-- Yes/no words as booleans.
SELECT response_id, CASE
    WHEN lower(regexp_replace(subscribe, '^\s+|\s+$', '', 'g')) IN ('ya', 'y', 'yes', 'true', '1', 'iya', 'benar') THEN true
    WHEN lower(regexp_replace(subscribe, '^\s+|\s+$', '', 'g')) IN ('tidak', 't', 'no', 'n', 'false', '0', 'bukan') THEN false
    END AS subscribed
FROM form_responses
