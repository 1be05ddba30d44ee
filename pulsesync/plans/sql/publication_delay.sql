-- Time from each heartbeat to the first run that picked it up, per UTC day.
WITH beats AS (
    SELECT DISTINCT id, time, created_at FROM heartbeats
    WHERE time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00'
      AND user_id IN (SELECT id FROM accounts)
), picked AS (
    SELECT b.*, (SELECT min(started_at) FROM sync_runs r WHERE r.status IS DISTINCT FROM 'failed' AND r.started_at >= b.created_at) AS pick
    FROM beats b
), marked AS (
    SELECT *, date_diff('microsecond', time, pick) AS delay,
           EXISTS (SELECT 1 FROM sync_runs r WHERE r.status = 'failed' AND r.started_at >= p.created_at AND r.started_at < p.pick) AS late
    FROM picked p
)
SELECT time::DATE AS day, count(*) AS heartbeats, count(*) FILTER (pick IS NULL) AS not_picked_up, count(*) FILTER (late) AS postponed,
       quantile_disc(delay, 0.5) AS median_delay_us, quantile_disc(delay, 0.99) AS p99_delay_us, max(delay) AS max_delay_us
FROM marked GROUP BY 1
