-- One row per person, an account or all that share an email in normal form, with one series of heartbeats.
WITH k AS (SELECT id, created_at, translate(trim(email, ' ' || chr(9)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS e FROM accounts),
o AS (SELECT id, created_at, CASE WHEN e <> '' THEN 'e' || e ELSE 'i' || id END AS person FROM k),
r AS (SELECT o.person, h.user_id, h.time, h.machine FROM heartbeats h JOIN o ON o.id = h.user_id WHERE h.time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00'),
c AS (SELECT *, coalesce(greatest(1000000, least(date_diff('microsecond', lag(time) OVER (PARTITION BY person ORDER BY time), time), 120000000)), 120000000) AS us,
      coalesce(greatest(1000000, least(date_diff('microsecond', lag(time) OVER (PARTITION BY user_id ORDER BY time), time), 120000000)), 120000000) AS own_us FROM r),
p AS (SELECT person, min(time) AS first_heartbeat, max(time) AS last_heartbeat, count(DISTINCT machine) AS known_machine_count, sum(us) AS us FROM c GROUP BY person),
a AS (SELECT user_id, max(time) AS last, sum(own_us) AS us FROM c GROUP BY user_id),
l AS (SELECT o.*, a.last, a.us, row_number() OVER (PARTITION BY person ORDER BY last DESC NULLS LAST, created_at, id) AS place FROM o LEFT JOIN a ON a.user_id = o.id),
g AS (SELECT person, min(id) AS person_id, list_sort(list(id)) AS account_ids FROM o GROUP BY person)
SELECT g.person_id, g.account_ids, p.first_heartbeat, p.last_heartbeat, p.known_machine_count,
       CAST(floor((coalesce(p.us, 0) + 18000000) / 36000000) / 100.0 AS DOUBLE) AS total_hours_logged,
       l.id AS latest_account_id, CAST(floor((coalesce(l.us, 0) + 18000000) / 36000000) / 100.0 AS DOUBLE) AS latest_account_hours
FROM g JOIN l ON l.person = g.person AND l.place = 1 LEFT JOIN p ON p.person = g.person
