-- Per account and distinct in-range time: rows at that time and microseconds since the previous distinct time.
WITH r AS (SELECT h.* FROM heartbeats h WHERE h.time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00' AND h.user_id IN (SELECT id FROM accounts)),
t AS (SELECT user_id, time, count(*) AS rows FROM r GROUP BY user_id, time)
SELECT user_id, time, rows,
       date_diff('microsecond', lag(time) OVER (PARTITION BY user_id ORDER BY time), time) AS gap_us
FROM t
