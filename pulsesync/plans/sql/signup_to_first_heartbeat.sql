-- Microseconds from sign-up to the first heartbeat ever.
SELECT a.id, a.created_at, f.first_time, date_diff('microsecond', a.created_at, f.first_time) AS delay_us
FROM accounts a JOIN (SELECT user_id, min(time) AS first_time FROM heartbeats GROUP BY user_id) f ON f.user_id = a.id
