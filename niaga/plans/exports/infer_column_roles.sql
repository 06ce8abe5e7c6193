-- Per export file and role, the header most likely holding it, from header words and cell values.
WITH cells AS (
    SELECT file_name, header, lower(regexp_replace(v, '^\s+|\s+$', '', 'g')) AS v
    FROM (UNPIVOT (SELECT * EXCLUDE (row_id, line_no) FROM export_rows)
          ON COLUMNS(* EXCLUDE (file_name)) INTO NAME header VALUE v)
), headers AS (
    SELECT file_name, header, count(*) AS filled,
           count(*) FILTER (WHERE regexp_full_match(v, '\d{4}-\d{1,2}-\d{1,2}.*|\d{1,2}[/-]\d{1,2}[/-]\d{2,4}.*|\d{1,2} [a-z]{3} \d{4}|\d{9,10}')) AS dates,
           count(*) FILTER (WHERE regexp_full_match(v, '(rp|idr)?\s*\d[\d.,]*\s*(k|pcs)?')) AS amounts
    FROM cells WHERE v NOT IN ('', '-', 'nan', 'n/a')
    GROUP BY file_name, header
), words(role, word) AS (
    VALUES ('date', 'date'), ('date', 'created'), ('date', 'tanggal'),
           ('product', 'product'), ('product', 'produk'), ('product', 'name'), ('product', 'nama'),
           ('price', 'price'), ('price', 'harga'),
           ('quantity', 'quantity'), ('quantity', 'qty'), ('quantity', 'sold'), ('quantity', 'jumlah'),
           ('revenue', 'total'), ('revenue', 'revenue')
), scored AS (
    SELECT file_name, role, header, 2 * max(length(word)) AS score
    FROM headers JOIN words ON list_contains(string_split(header, '_'), word)
    WHERE CASE role WHEN 'date' THEN 2 * dates >= filled
                    WHEN 'product' THEN 2 * dates < filled AND 2 * amounts < filled
                    ELSE 2 * amounts >= filled END
    GROUP BY file_name, role, header
), columns AS (
    SELECT column_name AS header, column_index AS pos FROM duckdb_columns() WHERE table_name = 'export_rows'
)
SELECT file_name, role, header, score, 'keywords' AS decided_by
FROM scored JOIN columns USING (header)
QUALIFY row_number() OVER (PARTITION BY file_name, role ORDER BY score DESC, pos) = 1
