-- Heartbeats of user ids with no account.
SELECT user_id, count(*) AS heartbeats, min(time) AS first_time, max(time) AS last_time,
       count(*) FILTER (WHERE time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00') AS in_range
FROM heartbeats WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM accounts)
GROUP BY user_id
