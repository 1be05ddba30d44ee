-- Heartbeat ids stored on two or more rows.
SELECT id, min(user_id) AS user_id, min(time) AS time, count(*) AS copies
FROM heartbeats GROUP BY id HAVING count(*) >= 2
