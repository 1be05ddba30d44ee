-- Per account and distinct in-range time: credited microseconds (gap clamped to [1 s, 120 s], first time 120 s, repeats 1 s each).
WITH r AS (SELECT h.* FROM heartbeats h WHERE h.time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00' AND h.user_id IN (SELECT id FROM accounts)),
t AS (SELECT user_id, time, count(*) AS rows FROM r GROUP BY user_id, time),
g AS (SELECT user_id, time, rows,
             date_diff('microsecond', lag(time) OVER (PARTITION BY user_id ORDER BY time), time) AS gap_us FROM t)
SELECT user_id, time, rows,
       CAST(CASE WHEN gap_us IS NULL THEN 120000000 ELSE greatest(1000000, least(gap_us, 120000000)) END
            + (rows - 1) * 1000000 AS BIGINT) AS credit_us
FROM g
