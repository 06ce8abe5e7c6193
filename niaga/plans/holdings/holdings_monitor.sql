-- Holder changes between each report date and the previous date present.
WITH h AS (
    SELECT report_date, cells[1] AS ticker, cells[2] AS issuer, regexp_replace(cells[3], '^\s+|\s+$', '', 'g') AS holder,
        coalesce(TRY_CAST(nullif(regexp_replace(cells[4], '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS shares,
        CASE WHEN coalesce(regexp_replace(regexp_replace(cells[5], '\s|\.', '', 'g'), ',', '.'), '') = '' THEN 0.0
             ELSE coalesce(TRY_CAST(regexp_replace(regexp_replace(cells[5], '\s|\.', '', 'g'), ',', '.') AS DOUBLE), 0.0) END AS percent
    FROM holding_cells
    WHERE len(cells) >= 4 AND regexp_full_match(cells[1], '[A-Z]{4}')
), g AS (
    SELECT report_date, ticker, holder, min(issuer) AS issuer, sum(shares) AS shares, sum(percent) AS percent
    FROM h GROUP BY ALL
), d AS (
    SELECT report_date, lag(report_date) OVER (ORDER BY report_date) AS prev FROM (SELECT DISTINCT report_date FROM g)
), a AS (SELECT g.* FROM g JOIN d USING (report_date) WHERE d.prev IS NOT NULL),
b AS (SELECT d.report_date, g.ticker, g.holder, g.issuer, g.shares, g.percent FROM g JOIN d ON g.report_date = d.prev),
j AS (
    SELECT coalesce(a.report_date, b.report_date) AS report_date, coalesce(a.ticker, b.ticker) AS ticker,
           coalesce(a.holder, b.holder) AS holder, coalesce(a.issuer, b.issuer) AS issuer,
           coalesce(b.shares, 0) AS sb, coalesce(a.shares, 0) AS sa,
           coalesce(b.percent, 0.0) AS pb, coalesce(a.percent, 0.0) AS pa
    FROM a FULL OUTER JOIN b ON a.report_date = b.report_date AND a.ticker = b.ticker AND a.holder = b.holder
)
SELECT report_date, ticker, holder, issuer, sb AS shares_before, sa AS shares_after, sa - sb AS change_shares,
       pb AS percent_before, pa AS percent_after, pa - pb AS change_percent,
       CASE WHEN sb = 0 THEN 'NEW_ENTRY' WHEN sa = 0 THEN 'EXIT' WHEN sa > sb THEN 'AKUMULASI' ELSE 'DISTRIBUSI' END AS action
FROM j WHERE sb = 0 OR sa = 0 OR sa <> sb
