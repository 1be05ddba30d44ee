-- Per-account activity summary over 2024-10-29 10:00 .. 2025-02-01 12:00
-- (inclusive) with the trailing 30-day window ending 2025-01-31 10:00,
-- gaps clamped to [1 s, 120 s] and a user's first heartbeat earning 120 s.
WITH rows_in_range AS (
    SELECT h.user_id, h.time, h.editor, h.operating_system, h.machine,
           coalesce(h.editor, '') || '|' || coalesce(h.operating_system, '') || '|' || coalesce(h.machine, '') AS installation,
           h.time >= TIMESTAMP '2025-01-01 10:00:00' AS recent
    FROM heartbeats h
    WHERE h.time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00'
      AND h.user_id IN (SELECT id FROM accounts)
),
gaps AS (
    SELECT user_id, recent,
           date_diff('microsecond', lag(time) OVER (PARTITION BY user_id ORDER BY time), time) AS gap_us
    FROM rows_in_range
),
credits AS (
    SELECT user_id, recent,
           CASE WHEN gap_us IS NULL THEN 120000000 ELSE greatest(1000000, least(gap_us, 120000000)) END AS credit_us
    FROM gaps
),
totals AS (
    SELECT user_id,
           CAST(sum(credit_us) AS BIGINT) AS total_us,
           CAST(coalesce(sum(credit_us) FILTER (WHERE recent), 0) AS BIGINT) AS recent_us
    FROM credits
    GROUP BY user_id
),
sets AS (
    SELECT user_id,
           min(time) AS first_heartbeat,
           max(time) AS last_heartbeat,
           count(DISTINCT machine) AS known_machine_count,
           coalesce(list_sort(list(DISTINCT machine) FILTER (WHERE machine IS NOT NULL)), []::VARCHAR[]) AS known_machines,
           count(DISTINCT machine) FILTER (WHERE recent) AS thirty_day_active_machine_count,
           CASE WHEN bool_or(recent) THEN coalesce(list_sort(list(DISTINCT machine) FILTER (WHERE recent AND machine IS NOT NULL)), []::VARCHAR[]) END AS thirty_day_active_machines,
           count(DISTINCT installation) AS known_installation_count,
           list_sort(list(DISTINCT installation)) AS known_installations,
           count(DISTINCT installation) FILTER (WHERE recent) AS thirty_day_active_installation_count,
           CASE WHEN bool_or(recent) THEN list_sort(list(DISTINCT installation) FILTER (WHERE recent)) END AS thirty_day_active_installations
    FROM rows_in_range
    GROUP BY user_id
)
SELECT a.created_at, a.id, a.name, a.email,
       s.first_heartbeat, s.last_heartbeat,
       s.known_machine_count, s.known_machines,
       s.thirty_day_active_machine_count, s.thirty_day_active_machines,
       s.known_installation_count, s.known_installations,
       s.thirty_day_active_installation_count, s.thirty_day_active_installations,
       CAST(floor((coalesce(t.total_us, 0) + 18000000) / 36000000) / 100.0 AS DOUBLE) AS total_hours_logged,
       CAST(floor((coalesce(t.recent_us, 0) + 18000000) / 36000000) / 100.0 AS DOUBLE) AS thirty_day_hours_logged
FROM accounts a
LEFT JOIN sets s ON s.user_id = a.id
LEFT JOIN totals t ON t.user_id = a.id
