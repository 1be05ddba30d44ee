-- The target snapshot after the update-only merge of the plan.
WITH lh AS (SELECT user_id, max(time) AS last_heartbeat FROM heartbeats WHERE time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00' GROUP BY user_id),
c AS (SELECT a.id, a.email, a.created_at, lh.last_heartbeat FROM accounts a LEFT JOIN lh ON lh.user_id = a.id),
o AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY last_heartbeat DESC NULLS LAST, created_at, id) AS rn,
             first_value(id) OVER (PARTITION BY email ORDER BY last_heartbeat DESC NULLS LAST, created_at, id) AS winner_id,
             count(*) OVER (PARTITION BY email) AS accounts
      FROM c WHERE email IS NOT NULL AND email <> ''),
k AS (SELECT 'id' AS key_kind, slack_id AS key, record_id FROM sync_records WHERE slack_id IS NOT NULL AND slack_id <> ''
      UNION ALL SELECT 'email', email, record_id FROM sync_records WHERE email IS NOT NULL AND email <> ''),
idx AS (SELECT key_kind, key, max(record_id) AS record_id, count(*) AS records FROM k GROUP BY key_kind, key),
kept AS (SELECT * FROM c WHERE email IS NULL OR email = '' OR id IN (SELECT id FROM o WHERE rn = 1)),
m AS (SELECT kept.id, kept.email, kept.created_at, kept.last_heartbeat,
             coalesce(i.record_id, e.record_id) AS record_id,
             CASE WHEN i.record_id IS NOT NULL THEN 'id' WHEN e.record_id IS NOT NULL THEN 'email' END AS matched_on
      FROM kept LEFT JOIN idx i ON i.key_kind = 'id' AND i.key = kept.id
                LEFT JOIN idx e ON e.key_kind = 'email' AND e.key = kept.email),
w AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY last_heartbeat DESC NULLS LAST, created_at, id) AS rn,
             first_value(id) OVER (PARTITION BY record_id ORDER BY last_heartbeat DESC NULLS LAST, created_at, id) AS winner_id,
             count(*) OVER (PARTITION BY record_id) AS candidates
      FROM m WHERE record_id IS NOT NULL),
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
plan AS (
    SELECT w.record_id, w.id AS account_id, w.matched_on, p.last_synced_from_db, p.first_heartbeat, p.last_heartbeat, p.known_machine_count, p.known_machines, p.thirty_day_active_machine_count, p.thirty_day_active_machines, p.known_installation_count, p.known_installations, p.thirty_day_active_installation_count, p.thirty_day_active_installations, p.total_hours_logged, p.thirty_day_hours_logged
    FROM w JOIN payload p ON p.id = w.id
    WHERE w.rn = 1
)
SELECT r.record_id, r.created_time, r.slack_id, r.email, r.full_name, r.status,
       CASE WHEN p.record_id IS NOT NULL THEN p.last_synced_from_db ELSE r.last_synced_from_db END AS last_synced_from_db,
       CASE WHEN p.record_id IS NOT NULL THEN p.first_heartbeat ELSE r.first_heartbeat END AS first_heartbeat,
       CASE WHEN p.record_id IS NOT NULL THEN p.last_heartbeat ELSE r.last_heartbeat END AS last_heartbeat,
       CASE WHEN p.record_id IS NOT NULL THEN CAST(p.known_machine_count AS DOUBLE) ELSE CAST(r.known_machine_count AS DOUBLE) END AS known_machine_count,
       CASE WHEN p.record_id IS NOT NULL THEN p.known_machines ELSE r.known_machines END AS known_machines,
       CASE WHEN p.record_id IS NOT NULL THEN CAST(p.thirty_day_active_machine_count AS DOUBLE) ELSE CAST(r.thirty_day_active_machine_count AS DOUBLE) END AS thirty_day_active_machine_count,
       CASE WHEN p.record_id IS NOT NULL THEN p.thirty_day_active_machines ELSE r.thirty_day_active_machines END AS thirty_day_active_machines,
       CASE WHEN p.record_id IS NOT NULL THEN CAST(p.known_installation_count AS DOUBLE) ELSE CAST(r.known_installation_count AS DOUBLE) END AS known_installation_count,
       CASE WHEN p.record_id IS NOT NULL THEN p.known_installations ELSE r.known_installations END AS known_installations,
       CASE WHEN p.record_id IS NOT NULL THEN CAST(p.thirty_day_active_installation_count AS DOUBLE) ELSE CAST(r.thirty_day_active_installation_count AS DOUBLE) END AS thirty_day_active_installation_count,
       CASE WHEN p.record_id IS NOT NULL THEN p.thirty_day_active_installations ELSE r.thirty_day_active_installations END AS thirty_day_active_installations,
       CASE WHEN p.record_id IS NOT NULL THEN p.total_hours_logged ELSE r.total_hours_logged END AS total_hours_logged,
       CASE WHEN p.record_id IS NOT NULL THEN p.thirty_day_hours_logged ELSE r.thirty_day_hours_logged END AS thirty_day_hours_logged
FROM sync_records r LEFT JOIN plan p ON p.record_id = r.record_id
