-- First and last in-range heartbeat and row count per active account.
WITH r AS (SELECT h.* FROM heartbeats h WHERE h.time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00' AND h.user_id IN (SELECT id FROM accounts))
SELECT user_id AS id, min(time) AS first_heartbeat, max(time) AS last_heartbeat, count(*) AS heartbeats
FROM r GROUP BY user_id
