-- Accounts whose machine sessions overlap: every stretch between two session borders, with the sessions that cover it.
WITH r AS (SELECT DISTINCT h.user_id, h.machine, h.time FROM heartbeats h WHERE h.time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00' AND h.machine IS NOT NULL AND h.user_id IN (SELECT id FROM accounts)),
g AS (SELECT *, date_diff('microsecond', lag(time) OVER (PARTITION BY user_id, machine ORDER BY time), time) AS gap FROM r),
n AS (SELECT *, sum(CASE WHEN gap <= 120000000 THEN 0 ELSE 1 END) OVER (PARTITION BY user_id, machine ORDER BY time) AS session FROM g),
s AS (SELECT user_id, min(time) AS a, max(time) AS b FROM n GROUP BY user_id, machine, session HAVING min(time) < max(time)),
e AS (SELECT user_id, a AS t FROM s UNION SELECT user_id, b FROM s),
p AS (SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS u FROM e),
c AS (SELECT p.user_id, p.t, date_diff('microsecond', p.t, p.u) AS us, count(*) AS machines FROM p JOIN s ON s.user_id = p.user_id AND s.a <= p.t AND s.b >= p.u GROUP BY ALL)
SELECT user_id AS id, CAST(sum(us) FILTER (WHERE machines >= 2) AS BIGINT) AS overlap_us, CAST(sum(us) AS BIGINT) AS active_us, max(machines) AS peak_machines
FROM c GROUP BY user_id HAVING max(machines) >= 2
