-- Accounts with no in-range heartbeat and their rows outside the range.
SELECT a.id, a.created_at,
       (SELECT count(*) FROM heartbeats h WHERE h.user_id = a.id AND NOT (h.time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00')) AS outside
FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM heartbeats h WHERE h.user_id = a.id AND h.time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00')
