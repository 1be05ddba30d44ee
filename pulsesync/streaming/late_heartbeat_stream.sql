-- Rows arriving more than an hour after they were sent, per arrival day.
SELECT CAST(created_at AS DATE) AS day,
       count(*) AS late_rows,
       count(DISTINCT user_id) AS late_accounts,
       max(date_diff('microsecond', time, created_at)) AS max_lag_us
FROM heartbeats
WHERE date_diff('microsecond', time, created_at) > 3600000000
GROUP BY 1
