-- Accounts whose summary count differs from the items in the published list.
WITH summary AS (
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
),
payload AS (
SELECT id,
       '2025-01-31T10:00:00.000Z' AS last_synced_from_db,
       first_heartbeat,
       last_heartbeat,
       CASE WHEN known_machine_count = 0 THEN NULL ELSE known_machine_count END AS known_machine_count,
       CASE WHEN known_machines IS NULL OR len(list_filter(known_machines, lambda x: x IS NOT NULL AND NOT regexp_full_match(x, '[|\t-\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]*'))) = 0 THEN NULL ELSE '[' || chr(10) || array_to_string(list_transform(list_filter(known_machines, lambda x: x IS NOT NULL AND NOT regexp_full_match(x, '[|\t-\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]*')), lambda x: '  ' || CAST(to_json(x) AS VARCHAR)), ',' || chr(10)) || chr(10) || ']' END AS known_machines,
       CASE WHEN thirty_day_active_machine_count = 0 THEN NULL ELSE thirty_day_active_machine_count END AS thirty_day_active_machine_count,
       CASE WHEN thirty_day_active_machines IS NULL OR len(list_filter(thirty_day_active_machines, lambda x: x IS NOT NULL AND NOT regexp_full_match(x, '[|\t-\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]*'))) = 0 THEN NULL ELSE '[' || chr(10) || array_to_string(list_transform(list_filter(thirty_day_active_machines, lambda x: x IS NOT NULL AND NOT regexp_full_match(x, '[|\t-\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]*')), lambda x: '  ' || CAST(to_json(x) AS VARCHAR)), ',' || chr(10)) || chr(10) || ']' END AS thirty_day_active_machines,
       CASE WHEN known_installation_count = 0 THEN NULL ELSE known_installation_count END AS known_installation_count,
       CASE WHEN known_installations IS NULL OR len(list_filter(known_installations, lambda x: x IS NOT NULL AND NOT regexp_full_match(x, '[|\t-\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]*'))) = 0 THEN NULL ELSE '[' || chr(10) || array_to_string(list_transform(list_filter(known_installations, lambda x: x IS NOT NULL AND NOT regexp_full_match(x, '[|\t-\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]*')), lambda x: '  ' || CAST(to_json(x) AS VARCHAR)), ',' || chr(10)) || chr(10) || ']' END AS known_installations,
       CASE WHEN thirty_day_active_installation_count = 0 THEN NULL ELSE thirty_day_active_installation_count END AS thirty_day_active_installation_count,
       CASE WHEN thirty_day_active_installations IS NULL OR len(list_filter(thirty_day_active_installations, lambda x: x IS NOT NULL AND NOT regexp_full_match(x, '[|\t-\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]*'))) = 0 THEN NULL ELSE '[' || chr(10) || array_to_string(list_transform(list_filter(thirty_day_active_installations, lambda x: x IS NOT NULL AND NOT regexp_full_match(x, '[|\t-\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]*')), lambda x: '  ' || CAST(to_json(x) AS VARCHAR)), ',' || chr(10)) || chr(10) || ']' END AS thirty_day_active_installations,
       CASE WHEN total_hours_logged = 0 THEN NULL ELSE total_hours_logged END AS total_hours_logged,
       CASE WHEN thirty_day_hours_logged = 0 THEN NULL ELSE thirty_day_hours_logged END AS thirty_day_hours_logged
FROM (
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
) summary
),
pairs AS (
    SELECT s.id, 'known_machines' AS field, s.known_machine_count AS count, CAST(coalesce(json_array_length(p.known_machines), 0) AS BIGINT) AS listed FROM summary s JOIN payload p ON p.id = s.id
    UNION ALL SELECT s.id, 'thirty_day_active_machines' AS field, s.thirty_day_active_machine_count AS count, CAST(coalesce(json_array_length(p.thirty_day_active_machines), 0) AS BIGINT) AS listed FROM summary s JOIN payload p ON p.id = s.id
    UNION ALL SELECT s.id, 'known_installations' AS field, s.known_installation_count AS count, CAST(coalesce(json_array_length(p.known_installations), 0) AS BIGINT) AS listed FROM summary s JOIN payload p ON p.id = s.id
    UNION ALL SELECT s.id, 'thirty_day_active_installations' AS field, s.thirty_day_active_installation_count AS count, CAST(coalesce(json_array_length(p.thirty_day_active_installations), 0) AS BIGINT) AS listed FROM summary s JOIN payload p ON p.id = s.id
)
SELECT id, field, count, listed FROM pairs WHERE count IS NOT NULL AND count <> listed
