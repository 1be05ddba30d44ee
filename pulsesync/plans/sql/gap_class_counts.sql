-- In-range rows of accounts per gap class.
WITH r AS (SELECT h.* FROM heartbeats h WHERE h.time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00' AND h.user_id IN (SELECT id FROM accounts)),
g AS (SELECT date_diff('microsecond', lag(time) OVER (PARTITION BY user_id ORDER BY time), time) AS gap_us FROM r),
k AS (SELECT CASE WHEN gap_us IS NULL THEN 'first' WHEN gap_us = 0 THEN 'zero' WHEN gap_us < 1000000 THEN 'under_floor'
                  WHEN gap_us <= 120000000 THEN 'credited' ELSE 'capped' END AS class FROM g),
classes AS (SELECT * FROM (VALUES ('first'), ('zero'), ('under_floor'), ('credited'), ('capped')) v(class))
SELECT classes.class, CAST(count(k.class) AS BIGINT) AS rows
FROM classes LEFT JOIN k ON k.class = classes.class GROUP BY classes.class
