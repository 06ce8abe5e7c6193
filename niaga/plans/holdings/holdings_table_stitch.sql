-- Record rows of each document aligned to its first row's header names.
WITH f AS (
    SELECT doc_id, arg_min(cells, (page_no, row_no)) AS hcells, min((page_no, row_no)) AS hpos FROM holding_cells GROUP BY doc_id
), h AS (
    SELECT doc_id, hpos, list_transform(hcells, lambda c, i: CASE WHEN regexp_replace(replace(c, chr(10), ' '), '^\s+|\s+$', '', 'g') = ''
        THEN 'UNNAMED_' || CAST(i - 1 AS VARCHAR) ELSE regexp_replace(replace(c, chr(10), ' '), '^\s+|\s+$', '', 'g') END) AS headers
    FROM f
), r AS (
    SELECT c.doc_id, c.page_no, c.row_no, h.headers,
        list_transform(generate_series(1, len(h.headers)), lambda i: CASE WHEN regexp_replace(c.cells[i], '^\s+|\s+$', '', 'g') <> '' THEN c.cells[i] END) AS vals
    FROM holding_cells c JOIN h USING (doc_id) WHERE (c.page_no, c.row_no) <> h.hpos
)
SELECT doc_id, page_no, row_no,
       vals[list_position(headers, 'Kode Efek')] AS kode_efek, vals[list_position(headers, 'Nama Emiten')] AS nama_emiten,
       vals[list_position(headers, 'Nama Pemegang Saham')] AS nama_pemegang_saham,
       vals[list_position(headers, 'Jumlah Saham')] AS jumlah_saham, vals[list_position(headers, 'Persentase')] AS persentase
FROM r WHERE len(list_filter(vals, lambda v: v IS NOT NULL)) > 0
