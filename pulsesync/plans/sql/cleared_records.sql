-- Won records whose account has no in-range heartbeat.
WITH lh AS (SELECT user_id, max(time) AS last_heartbeat FROM heartbeats WHERE time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00' GROUP BY user_id),
c AS (SELECT a.id, a.email, a.created_at, lh.last_heartbeat FROM accounts a LEFT JOIN lh ON lh.user_id = a.id),
o AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY last_heartbeat DESC NULLS LAST, created_at, id) AS rn,
             first_value(id) OVER (PARTITION BY email ORDER BY last_heartbeat DESC NULLS LAST, created_at, id) AS winner_id,
             count(*) OVER (PARTITION BY email) AS accounts
      FROM c WHERE email IS NOT NULL AND email <> ''),
k AS (SELECT 'id' AS key_kind, slack_id AS key, record_id FROM sync_records WHERE slack_id IS NOT NULL AND slack_id <> ''
      UNION ALL SELECT 'email', email, record_id FROM sync_records WHERE email IS NOT NULL AND email <> ''),
idx AS (SELECT key_kind, key, max(record_id) AS record_id, count(*) AS records FROM k GROUP BY key_kind, key),
kept AS (SELECT * FROM c WHERE email IS NULL OR email = '' OR id IN (SELECT id FROM o WHERE rn = 1)),
m AS (SELECT kept.id, kept.email, kept.created_at, kept.last_heartbeat,
             coalesce(i.record_id, e.record_id) AS record_id,
             CASE WHEN i.record_id IS NOT NULL THEN 'id' WHEN e.record_id IS NOT NULL THEN 'email' END AS matched_on
      FROM kept LEFT JOIN idx i ON i.key_kind = 'id' AND i.key = kept.id
                LEFT JOIN idx e ON e.key_kind = 'email' AND e.key = kept.email),
w AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY last_heartbeat DESC NULLS LAST, created_at, id) AS rn,
             first_value(id) OVER (PARTITION BY record_id ORDER BY last_heartbeat DESC NULLS LAST, created_at, id) AS winner_id,
             count(*) OVER (PARTITION BY record_id) AS candidates
      FROM m WHERE record_id IS NOT NULL)
SELECT w.record_id, w.id AS account_id, (r.total_hours_logged IS NOT NULL OR r.last_heartbeat IS NOT NULL) AS had_values
FROM w JOIN sync_records r ON r.record_id = w.record_id
WHERE w.rn = 1 AND w.last_heartbeat IS NULL
