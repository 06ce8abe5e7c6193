-- Invoices and distinct positive bank credits fully joined on name-cased payer and date.
WITH b AS (
    SELECT DISTINCT ON (txn_id) txn_id, txn_date, amount, description FROM bank_mutations
), credits AS (
    SELECT txn_id, txn_date AS date, amount AS bank_amount,
           CASE WHEN contains(lower(description), 'customer')
                THEN array_to_string(list_transform(string_split(regexp_replace(regexp_replace(
                        regexp_extract(description, '(?is)^.*customer(.*)$', 1), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '),
                     lambda w: upper(w[1]) || lower(w[2:])), ' ')
                ELSE 'Unknown' END AS customer
    FROM b WHERE amount > 0
), inv AS (
    SELECT invoice_id, invoice_date AS date, amount AS invoice_amount,
           array_to_string(list_transform(string_split(regexp_replace(regexp_replace(
               customer, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS customer
    FROM invoices
)
SELECT i.invoice_id, c.txn_id,
       CASE WHEN i.invoice_id IS NOT NULL THEN i.customer ELSE c.customer END AS customer,
       CASE WHEN i.invoice_id IS NOT NULL THEN i.date ELSE c.date END AS date,
       i.invoice_amount, c.bank_amount,
       CASE WHEN i.invoice_id IS NOT NULL AND c.txn_id IS NOT NULL AND i.invoice_amount = c.bank_amount THEN 'Matched'
            WHEN i.invoice_id IS NOT NULL AND c.txn_id IS NOT NULL THEN 'Amount Mismatch'
            WHEN i.invoice_id IS NOT NULL THEN 'Missing Payment'
            ELSE 'Unmatched Bank Transaction' END AS status
FROM inv i FULL OUTER JOIN credits c ON i.customer = c.customer AND i.date = c.date
