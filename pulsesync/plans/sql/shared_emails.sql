-- Emails that agree once surrounding spaces/tabs are trimmed and ASCII letters lower-cased.
WITH n AS (
    SELECT id, email,
           translate(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email_key
    FROM accounts)
SELECT email_key, count(*) AS accounts, count(DISTINCT email) AS spellings, list_sort(list(id)) AS account_ids
FROM n WHERE email_key IS NOT NULL AND email_key <> ''
GROUP BY email_key HAVING count(*) >= 2
