-- Indonesian mobile numbers: +62 form, carrier by prefix, validity and reason.
WITH d AS (
    SELECT response_id, phone, regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS digits FROM form_responses
), r AS (
    SELECT response_id, phone,
           CASE WHEN digits LIKE '0%' THEN substr(digits, 2) WHEN digits LIKE '62%' THEN substr(digits, 3) ELSE digits END AS rest
    FROM d
), v AS (
    SELECT response_id, phone, rest, regexp_full_match(rest, '8[0-9]{8,12}') AS ok FROM r
)
SELECT response_id,
       CASE WHEN ok THEN '+62' || rest END AS normalized,
       CASE WHEN ok THEN CASE
            WHEN substr(rest, 1, 3) IN ('811','812','813','821','822','823','851','852','853') THEN 'Telkomsel'
            WHEN substr(rest, 1, 3) IN ('814','815','816','855','856','857','858') THEN 'Indosat'
            WHEN substr(rest, 1, 3) IN ('817','818','819','859','877','878') THEN 'XL'
            WHEN substr(rest, 1, 3) IN ('831','832','833','838') THEN 'Axis'
            WHEN substr(rest, 1, 3) IN ('895','896','897','898','899') THEN 'Tri (3)'
            WHEN substr(rest, 1, 3) IN ('881','882','883','884','885','886','887','888','889') THEN 'Smartfren'
            WHEN substr(rest, 1, 3) IN ('800','801','802','803','804','805','806','807','808','809') THEN 'Telkom'
            END END AS carrier,
       ok AS is_valid,
       CASE WHEN phone IS NULL OR regexp_replace(phone, '^\s+|\s+$', '', 'g') = '' THEN 'empty'
            WHEN NOT ok THEN 'invalid_format' END AS reason
FROM v
