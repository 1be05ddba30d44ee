-- Sessions over every row with a user id: a new session starts at a user's
-- first row or after a gap above 120 s.
WITH ordered AS (
    SELECT user_id, time,
           lag(time) OVER (PARTITION BY user_id ORDER BY time) AS prev
    FROM heartbeats
    WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT user_id, time,
           sum(CASE WHEN prev IS NULL OR date_diff('microsecond', prev, time) > 120000000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY time ROWS UNBOUNDED PRECEDING) AS session
    FROM ordered
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) AS heartbeats
FROM numbered
GROUP BY user_id, session
