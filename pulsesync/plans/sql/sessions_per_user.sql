-- Sessions per account: runs of in-range heartbeats with no gap over 120 s.
WITH r AS (SELECT h.* FROM heartbeats h WHERE h.time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00' AND h.user_id IN (SELECT id FROM accounts)),
g AS (SELECT user_id, time, date_diff('microsecond', lag(time) OVER (PARTITION BY user_id ORDER BY time), time) AS gap_us FROM r),
s AS (SELECT user_id, time, sum(CASE WHEN gap_us IS NULL OR gap_us > 120000000 THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_id ORDER BY time, gap_us IS NOT NULL, gap_us DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g),
e AS (SELECT user_id, sid, date_diff('microsecond', min(time), max(time)) AS len, count(*) AS n FROM s GROUP BY user_id, sid)
SELECT user_id AS id, count(*) AS sessions, max(len) AS longest_session_us, CAST(sum(n) AS BIGINT) AS heartbeats
FROM e GROUP BY user_id
