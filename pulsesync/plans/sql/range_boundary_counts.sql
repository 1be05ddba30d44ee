-- Rows before, on the start, inside, on the end and after the range.
WITH k AS (SELECT CASE WHEN time < TIMESTAMP '2024-10-29 10:00:00' THEN 'before' WHEN time = TIMESTAMP '2024-10-29 10:00:00' THEN 'on_start' WHEN time < TIMESTAMP '2025-02-01 12:00:00' THEN 'inside'
                       WHEN time = TIMESTAMP '2025-02-01 12:00:00' THEN 'on_end' ELSE 'after' END AS position FROM heartbeats),
p AS (SELECT * FROM (VALUES ('before'), ('on_start'), ('inside'), ('on_end'), ('after')) v(position))
SELECT p.position, count(k.position) AS rows FROM p LEFT JOIN k ON k.position = p.position GROUP BY p.position
