-- Account email issues: null_email, empty_email, untrimmed, malformed, shared.
WITH a AS (
    SELECT id, email, regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g') AS trimmed,
           count(*) FILTER (WHERE email IS NOT NULL AND email <> '') OVER (PARTITION BY email) AS holders
    FROM accounts)
SELECT id, 'null_email' AS issue, email FROM a WHERE email IS NULL
UNION ALL SELECT id, 'empty_email', email FROM a WHERE email = ''
UNION ALL SELECT id, 'untrimmed', email FROM a WHERE email <> '' AND regexp_matches(email, '^[ \t]|[ \t]$')
UNION ALL SELECT id, 'malformed', email FROM a
    WHERE email <> '' AND (NOT regexp_matches(trimmed, '^[^@]+@[^@]+$') OR contains(trimmed, ' '))
UNION ALL SELECT id, 'shared', email FROM a WHERE email <> '' AND holders > 1
