-- Contacts whose name, email or company contains 'sejahtera' (any case).
SELECT response_id, full_name, email, company FROM form_responses
WHERE contains(lower(full_name), 'sejahtera') OR contains(lower(email), 'sejahtera') OR contains(lower(company), 'sejahtera')
ORDER BY response_id DESC
