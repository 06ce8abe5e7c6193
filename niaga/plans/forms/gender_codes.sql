-- Gender words mapped to L (male) or P (female).
WITH g AS (
    SELECT response_id, CASE
        WHEN lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('l', 'laki-laki', 'laki', 'pria', 'male', 'm') THEN 'L'
        WHEN lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('p', 'perempuan', 'wanita', 'female', 'f') THEN 'P'
        END AS code
    FROM form_responses
)
SELECT response_id, code, code IS NOT NULL AS is_valid FROM g
