-- Hours and heartbeats per account and UTC day; each credit on its own heartbeat's day.
WITH r AS (SELECT h.* FROM heartbeats h WHERE h.time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00' AND h.user_id IN (SELECT id FROM accounts)),
g AS (SELECT user_id, time, date_diff('microsecond', lag(time) OVER (PARTITION BY user_id ORDER BY time), time) AS gap_us FROM r),
c AS (SELECT user_id, CAST(time AS DATE) AS day,
             CASE WHEN gap_us IS NULL THEN 120000000 ELSE greatest(1000000, least(gap_us, 120000000)) END AS credit_us FROM g)
SELECT user_id AS id, day, CAST(floor((sum(credit_us) + 18000000) / 36000000) / 100.0 AS DOUBLE) AS hours, count(*) AS heartbeats
FROM c GROUP BY user_id, day
