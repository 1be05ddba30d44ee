-- Rows and largest lag per class of (created_at - time).
WITH l AS (SELECT date_diff('microsecond', time, created_at) AS lag FROM heartbeats),
k AS (SELECT lag, CASE WHEN lag < 0 THEN 'ahead' WHEN lag < 60000000 THEN 'under_1m' WHEN lag < 3600000000 THEN '1m_1h'
                       WHEN lag < 86400000000 THEN '1h_1d' WHEN lag < 604800000000 THEN '1d_7d' ELSE 'over_7d' END AS class FROM l),
classes AS (SELECT * FROM (VALUES ('ahead'), ('under_1m'), ('1m_1h'), ('1h_1d'), ('1d_7d'), ('over_7d')) v(class))
SELECT classes.class, count(k.lag) AS rows, max(k.lag) AS max_lag_us
FROM classes LEFT JOIN k ON k.class = classes.class GROUP BY classes.class
