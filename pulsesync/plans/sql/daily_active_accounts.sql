-- Active accounts and rows per UTC day, any time.
SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS active_accounts, count(*) AS heartbeats
FROM heartbeats WHERE user_id IN (SELECT id FROM accounts) GROUP BY 1
