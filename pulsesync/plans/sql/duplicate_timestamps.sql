-- Accounts whose in-range heartbeats repeat a timestamp.
WITH r AS (SELECT h.* FROM heartbeats h WHERE h.time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00' AND h.user_id IN (SELECT id FROM accounts))
SELECT user_id AS id, count(*) - count(DISTINCT time) AS repeated_rows, count(*) - count(DISTINCT id) AS redelivered_rows,
       (SELECT count(*) FROM (SELECT time FROM r r2 WHERE r2.user_id = r.user_id GROUP BY time HAVING count(*) >= 2)) AS times_affected
FROM r GROUP BY user_id HAVING count(*) > count(DISTINCT time)
