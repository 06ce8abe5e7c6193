-- Ad rows whose ROAS is below 1, worst first.
SELECT * FROM (
    SELECT ad_row_id, campaign, ad_date, spend, revenue,
           CASE WHEN spend IS NULL OR spend = 0 OR revenue IS NULL THEN NULL
                ELSE CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) END AS roas
    FROM ad_daily)
WHERE roas < 1 ORDER BY roas, ad_row_id
