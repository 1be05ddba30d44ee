-- Heartbeats and distinct senders per hour of arrival.
SELECT date_trunc('hour', created_at) AS window_start,
       count(*) AS heartbeats,
       count(DISTINCT user_id) AS accounts
FROM heartbeats
GROUP BY 1
