-- Target record issues: no_keys, unknown_account, repeated_id_key, repeated_email_key.
WITH r AS (
    SELECT record_id, slack_id, email,
           slack_id IS NOT NULL AND slack_id <> '' AS has_id,
           email IS NOT NULL AND email <> '' AS has_email
    FROM sync_records),
ids AS (SELECT slack_id, count(*) AS n FROM r WHERE has_id GROUP BY slack_id),
emails AS (SELECT email, count(*) AS n FROM r WHERE has_email GROUP BY email)
SELECT record_id, 'no_keys' AS issue FROM r WHERE NOT has_id AND NOT has_email
UNION ALL SELECT record_id, 'unknown_account' FROM r WHERE has_id AND slack_id NOT IN (SELECT id FROM accounts)
UNION ALL SELECT r.record_id, 'repeated_id_key' FROM r JOIN ids ON ids.slack_id = r.slack_id WHERE ids.n > 1
UNION ALL SELECT r.record_id, 'repeated_email_key' FROM r JOIN emails ON emails.email = r.email WHERE emails.n > 1
