-- Missing required and recommended fields, completeness and status per response.
WITH e AS (
    SELECT response_id,
        coalesce(lower(regexp_replace(full_name, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none', 'null', 'n/a', 'na', '-', '.'), true) AS m_name,
        coalesce(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none', 'null', 'n/a', 'na', '-', '.'), true) AS m_email,
        coalesce(lower(regexp_replace(phone, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none', 'null', 'n/a', 'na', '-', '.'), true) AS m_phone,
        coalesce(lower(regexp_replace(npwp, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none', 'null', 'n/a', 'na', '-', '.'), true) AS m_npwp,
        coalesce(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none', 'null', 'n/a', 'na', '-', '.'), true) AS m_city,
        coalesce(lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none', 'null', 'n/a', 'na', '-', '.'), true) AS m_gender,
        coalesce(lower(regexp_replace(postal_code, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none', 'null', 'n/a', 'na', '-', '.'), true) AS m_postal,
        coalesce(lower(regexp_replace(customer_type, '^\s+|\s+$', '', 'g')) IN ('perusahaan', 'company'), false) AS company
    FROM form_responses
), l AS (
    SELECT response_id, company,
        list_filter(['full_name', 'email', 'phone', 'npwp'],
                    lambda f, i: [m_name, m_email, m_phone, company AND m_npwp][i]) AS req,
        list_filter(['city', 'gender', 'postal_code'], lambda f, i: [m_city, m_gender, m_postal][i]) AS rec
    FROM e
)
SELECT response_id, array_to_string(req, ',') AS missing_required, array_to_string(rec, ',') AS missing_recommended,
       CAST(round(CAST(100 * ((CASE WHEN company THEN 7 ELSE 6 END) - len(req) - len(rec)) AS DECIMAL(20, 4))
             / (CASE WHEN company THEN 7 ELSE 6 END), 1) AS DOUBLE) AS completeness,
       CASE WHEN len(req) > 0 THEN 'error' WHEN len(rec) > 0 THEN 'warning' ELSE 'valid' END AS status
FROM l
