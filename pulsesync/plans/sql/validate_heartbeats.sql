-- Heartbeat ids breaking a rule: null_user, unknown_user, clock_ahead, redelivered.
WITH per_id AS (
    SELECT id, count(*) AS copies, min(user_id) AS user_id, min(time) AS time, min(created_at) AS created_at
    FROM heartbeats GROUP BY id)
SELECT id, 'null_user' AS rule, user_id, time FROM per_id WHERE user_id IS NULL
UNION ALL SELECT id, 'unknown_user', user_id, time FROM per_id WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM accounts)
UNION ALL SELECT id, 'clock_ahead', user_id, time FROM per_id WHERE created_at < time
UNION ALL SELECT id, 'redelivered', user_id, time FROM per_id WHERE copies > 1
