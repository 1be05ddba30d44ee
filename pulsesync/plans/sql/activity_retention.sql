-- Active accounts per week of their first heartbeat and week after it, weeks without any included.
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', time) AS DATE) AS week FROM heartbeats WHERE user_id IN (SELECT id FROM accounts)),
f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
c AS (SELECT cohort_week, count(*) AS cohort_accounts FROM f GROUP BY cohort_week),
g AS (SELECT cohort_week, cohort_accounts, unnest(range(0, 1 + date_diff('day', cohort_week, (SELECT max(week) FROM w)) // 7)) AS week_number FROM c),
a AS (SELECT cohort_week, date_diff('day', cohort_week, week) // 7 AS week_number, count(*) AS n FROM w JOIN f USING (user_id) GROUP BY ALL)
SELECT cohort_week, week_number, cohort_accounts, coalesce(n, 0) AS active_accounts, coalesce(n, 0) / cohort_accounts AS retention FROM g LEFT JOIN a USING (cohort_week, week_number)
