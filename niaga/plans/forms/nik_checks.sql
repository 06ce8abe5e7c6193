-- National ID validity and decoded fields.
WITH n AS (
    SELECT response_id, regexp_replace(nik, '^\s+|\s+$', '', 'g') AS s FROM form_responses
), p AS (
    SELECT response_id, s, coalesce(regexp_full_match(s, '[1-9][0-9]{15}'), false) AS shape FROM n
), d AS (
    SELECT response_id, s, shape,
           CASE WHEN shape THEN CAST(substr(s, 7, 2) AS INTEGER) END AS raw_day,
           CASE WHEN shape THEN CAST(substr(s, 9, 2) AS INTEGER) END AS mon
    FROM p
), v AS (
    SELECT *, CASE WHEN raw_day > 40 THEN raw_day - 40 ELSE raw_day END AS dd,
           coalesce(shape AND (CASE WHEN raw_day > 40 THEN raw_day - 40 ELSE raw_day END) BETWEEN 1 AND 31
                    AND mon BETWEEN 1 AND 12, false) AS ok
    FROM d
)
SELECT response_id, ok AS is_valid,
       CASE WHEN ok THEN substr(s, 1, 2) END AS province,
       CASE WHEN ok THEN substr(s, 3, 2) END AS city,
       CASE WHEN ok THEN substr(s, 5, 2) END AS district,
       CASE WHEN ok THEN dd END AS birth_day,
       CASE WHEN ok THEN mon END AS birth_month,
       CASE WHEN ok THEN CAST(substr(s, 11, 2) AS INTEGER) END AS birth_year2,
       CASE WHEN ok THEN CASE WHEN raw_day > 40 THEN 'P' ELSE 'L' END END AS sex
FROM v
