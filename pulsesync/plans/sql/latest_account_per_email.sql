-- Per exact email, the account with the latest in-range heartbeat (none last), then earlier sign-up, then smaller id.
WITH lh AS (SELECT user_id, max(time) AS last_heartbeat FROM heartbeats WHERE time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00' GROUP BY user_id),
c AS (SELECT a.id, a.email, a.created_at, lh.last_heartbeat FROM accounts a LEFT JOIN lh ON lh.user_id = a.id),
o AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY last_heartbeat DESC NULLS LAST, created_at, id) AS rn,
             first_value(id) OVER (PARTITION BY email ORDER BY last_heartbeat DESC NULLS LAST, created_at, id) AS winner_id,
             count(*) OVER (PARTITION BY email) AS accounts
      FROM c WHERE email IS NOT NULL AND email <> '')
SELECT email, id AS account_id, last_heartbeat, accounts FROM o WHERE rn = 1
