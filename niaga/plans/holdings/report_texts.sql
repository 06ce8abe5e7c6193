WITH lines AS (
    SELECT doc_id, page_no, row_no, cell_row_id,
        array_to_string(list_filter(list_transform(cells, lambda c: regexp_replace(c, '^\s+|\s+$', '', 'g')), lambda c: c <> ''), ' ') AS line
    FROM holding_cells
), pages AS (
    SELECT doc_id, page_no, '===== Halaman ' || page_no || ' =====' || chr(10)
        || coalesce(string_agg(line, chr(10) ORDER BY row_no, cell_row_id) FILTER (line <> ''), '') AS page
    FROM lines GROUP BY doc_id, page_no
), texts AS (
    SELECT doc_id, count(*) AS pages, regexp_replace(string_agg(page, chr(10) || chr(10) ORDER BY page_no), '^\s+|\s+$', '', 'g') AS text
    FROM pages GROUP BY doc_id
)
SELECT doc_id, pages, length(text) AS characters, text FROM texts
