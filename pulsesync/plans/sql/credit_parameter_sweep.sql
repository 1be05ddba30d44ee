-- Hours per account under gap caps of 60, 120, 300 and 900 s (first heartbeat earns the cap).
WITH r AS (SELECT h.* FROM heartbeats h WHERE h.time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00' AND h.user_id IN (SELECT id FROM accounts)),
g AS (SELECT user_id, date_diff('microsecond', lag(time) OVER (PARTITION BY user_id ORDER BY time), time) AS gap_us FROM r),
caps AS (SELECT * FROM (VALUES (60), (120), (300), (900)) v(cap_seconds)),
u AS (SELECT g.user_id, caps.cap_seconds,
             sum(CASE WHEN gap_us IS NULL THEN caps.cap_seconds * 1000000
                      ELSE greatest(1000000, least(gap_us, caps.cap_seconds * 1000000)) END) AS us
      FROM g CROSS JOIN caps GROUP BY g.user_id, caps.cap_seconds)
SELECT a.id, CAST(caps.cap_seconds AS BIGINT) AS cap_seconds,
       CAST(floor((coalesce(u.us, 0) + 18000000) / 36000000) / 100.0 AS DOUBLE) AS hours
FROM accounts a CROSS JOIN caps LEFT JOIN u ON u.user_id = a.id AND u.cap_seconds = caps.cap_seconds
