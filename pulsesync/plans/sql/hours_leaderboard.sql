-- Accounts ranked by hours (rank = 1 + accounts with strictly more), rank <= 10, hours > 0.
WITH r AS (SELECT h.* FROM heartbeats h WHERE h.time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00' AND h.user_id IN (SELECT id FROM accounts)),
g AS (SELECT user_id, time, time >= TIMESTAMP '2025-01-01 10:00:00' AS recent,
             date_diff('microsecond', lag(time) OVER (PARTITION BY user_id ORDER BY time), time) AS gap_us FROM r),
c AS (SELECT user_id, recent, CASE WHEN gap_us IS NULL THEN 120000000 ELSE greatest(1000000, least(gap_us, 120000000)) END AS credit_us FROM g),
u AS (SELECT user_id, sum(credit_us) AS total_us, sum(credit_us) FILTER (WHERE recent) AS recent_us FROM c GROUP BY user_id),
h AS (SELECT a.id, a.name, CAST(floor((coalesce(u.total_us, 0) + 18000000) / 36000000) / 100.0 AS DOUBLE) AS total_hours_logged
      FROM accounts a LEFT JOIN u ON u.user_id = a.id),
k AS (SELECT id, name, total_hours_logged, rank() OVER (ORDER BY total_hours_logged DESC) AS rank FROM h WHERE total_hours_logged > 0)
SELECT id, name, total_hours_logged, CAST(rank AS BIGINT) AS rank FROM k WHERE rank <= 10
