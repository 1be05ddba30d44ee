-- Accounts per editor value in the range and in the trailing window.
WITH r AS (SELECT h.* FROM heartbeats h WHERE h.time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00' AND h.user_id IN (SELECT id FROM accounts))
SELECT editor, count(DISTINCT user_id) AS accounts, count(DISTINCT user_id) FILTER (WHERE time >= TIMESTAMP '2025-01-01 10:00:00') AS recent_accounts
FROM r GROUP BY editor
