-- Installation keys produced by two or more distinct triples.
WITH r AS (SELECT *, coalesce(editor, '') || '|' || coalesce(operating_system, '') || '|' || coalesce(machine, '') AS installation,
                 time >= TIMESTAMP '2025-01-01 10:00:00' AS recent FROM (SELECT h.* FROM heartbeats h WHERE h.time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00' AND h.user_id IN (SELECT id FROM accounts))),
t AS (SELECT DISTINCT user_id, editor, operating_system, machine, installation FROM r)
SELECT installation, count(DISTINCT (editor, operating_system, machine)) AS triples, count(DISTINCT user_id) AS accounts
FROM t GROUP BY installation HAVING count(DISTINCT (editor, operating_system, machine)) >= 2
