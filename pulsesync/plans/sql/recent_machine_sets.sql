-- Distinct machines per active account in the trailing window (NULL list when nothing recent).
WITH r AS (SELECT *, coalesce(editor, '') || '|' || coalesce(operating_system, '') || '|' || coalesce(machine, '') AS installation,
                 time >= TIMESTAMP '2025-01-01 10:00:00' AS recent FROM (SELECT h.* FROM heartbeats h WHERE h.time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00' AND h.user_id IN (SELECT id FROM accounts)))
SELECT user_id AS id, count(DISTINCT machine) FILTER (WHERE recent) AS thirty_day_active_machine_count,
       CASE WHEN bool_or(recent) THEN coalesce(list_sort(list(DISTINCT machine) FILTER (WHERE recent AND machine IS NOT NULL)), []::VARCHAR[]) END AS thirty_day_active_machines
FROM r GROUP BY user_id
