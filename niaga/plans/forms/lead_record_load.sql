WITH t AS (
    SELECT response_id,
        try_strptime(regexp_replace(submitted_at, '^\s+|\s+$', '', 'g'), '%d/%m/%Y %H:%M:%S') AS submitted_at,
        nullif(regexp_replace(full_name, '^\s+|\s+$', '', 'g'), '') AS name,
        nullif(regexp_replace(customer_type, '^\s+|\s+$', '', 'g'), '') AS kind,
        nullif(concat_ws(', ', nullif(regexp_replace(company, '^\s+|\s+$', '', 'g'), ''), nullif(regexp_replace(city, '^\s+|\s+$', '', 'g'), ''),
            nullif(regexp_replace(postal_code, '^\s+|\s+$', '', 'g'), '')), '') AS address,
        lower(regexp_replace(subscribe, '^\s+|\s+$', '', 'g')) AS word,
        replace(regexp_replace(budget, 'rp|idr|\$|\s', '', 'gi'), '.', '') AS amount
    FROM form_responses
)
SELECT response_id, submitted_at, name,
    CASE WHEN lower(kind) IN ('individu', 'perorangan') THEN 'Individu' WHEN lower(kind) IN ('perusahaan', 'company') THEN 'Perusahaan' ELSE kind END AS customer_type,
    address,
    CASE WHEN word IN ('ya', 'y', 'yes', 'true', '1', 'iya', 'benar') THEN true
         WHEN word IN ('tidak', 't', 'no', 'n', 'false', '0', 'bukan') THEN false END AS subscribed,
    CASE WHEN regexp_full_match(amount, '[0-9]+(,[0-9]+)?') THEN try_cast(replace(amount, ',', '.') AS DECIMAL(38, 4)) END AS budget,
    concat_ws(';', CASE WHEN name IS NULL THEN 'missing_name' END, CASE WHEN length(name) > 500 THEN 'long_name' END,
        CASE WHEN submitted_at IS NULL THEN 'bad_time' END) AS reasons
FROM t
