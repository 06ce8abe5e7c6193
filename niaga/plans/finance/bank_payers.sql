-- Payer of every bank line: text after the last 'customer', words capitalised; else 'Unknown'.
WITH p AS (
    SELECT txn_id, description,
           CASE WHEN contains(lower(description), 'customer')
                THEN regexp_replace(regexp_replace(regexp_extract(description, '(?is)^.*customer(.*)$', 1), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')
           END AS after
    FROM bank_mutations
)
SELECT txn_id, description,
       CASE WHEN after IS NULL THEN 'Unknown'
            ELSE array_to_string(list_transform(string_split(after, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS payer
FROM p
