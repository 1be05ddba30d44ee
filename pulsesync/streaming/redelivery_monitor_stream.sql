-- Surplus copies and redelivered ids per arrival day.
WITH per_id AS (
    SELECT CAST(created_at AS DATE) AS day, id, count(*) AS n
    FROM heartbeats
    GROUP BY 1, 2
)
SELECT day,
       CAST(sum(n) - count(*) AS BIGINT) AS copies,
       count(*) FILTER (WHERE n > 1) AS ids
FROM per_id
GROUP BY day
HAVING count(*) FILTER (WHERE n > 1) > 0
