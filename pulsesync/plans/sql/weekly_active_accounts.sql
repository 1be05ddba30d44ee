-- Active accounts and rows per week starting Monday.
WITH r AS (SELECT h.* FROM heartbeats h WHERE h.time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00' AND h.user_id IN (SELECT id FROM accounts))
SELECT CAST(date_trunc('week', time) AS DATE) AS week_start, count(DISTINCT user_id) AS active_accounts, count(*) AS heartbeats
FROM r GROUP BY 1
