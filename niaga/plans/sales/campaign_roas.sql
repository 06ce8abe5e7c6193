-- Per ad campaign: spend, revenue and the mean of row-level ROAS.
SELECT lower(regexp_replace(regexp_replace(campaign, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS campaign,
       CAST(coalesce(sum(spend), 0) AS DECIMAL(38, 4)) AS spend,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38, 4)) AS revenue,
       avg(CASE WHEN spend IS NULL OR spend = 0 OR revenue IS NULL THEN NULL
                ELSE CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) END) AS mean_roas
FROM ad_daily GROUP BY 1
