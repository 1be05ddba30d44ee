-- Target records reachable from an account by id or by non-empty email.
WITH f AS (
    SELECT record_id,
           coalesce(slack_id IN (SELECT id FROM accounts), false) AS by_id,
           coalesce(email IN (SELECT email FROM accounts WHERE email IS NOT NULL AND email <> ''), false) AS by_email
    FROM sync_records)
SELECT record_id, by_id, by_email FROM f WHERE by_id OR by_email
