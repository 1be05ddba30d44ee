-- Distinct installation keys (editor|operating_system|machine, NULL parts empty) per active account.
WITH r AS (SELECT *, coalesce(editor, '') || '|' || coalesce(operating_system, '') || '|' || coalesce(machine, '') AS installation,
                 time >= TIMESTAMP '2025-01-01 10:00:00' AS recent FROM (SELECT h.* FROM heartbeats h WHERE h.time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00' AND h.user_id IN (SELECT id FROM accounts)))
SELECT user_id AS id, count(DISTINCT installation) AS known_installation_count,
       list_sort(list(DISTINCT installation)) AS known_installations
FROM r GROUP BY user_id
