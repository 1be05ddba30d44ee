-- Machines an account first used on or after the window cutoff.
WITH r AS (SELECT h.* FROM heartbeats h WHERE h.time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00' AND h.user_id IN (SELECT id FROM accounts))
SELECT user_id AS id, machine, min(time) AS first_seen FROM r WHERE machine IS NOT NULL
GROUP BY user_id, machine HAVING min(time) >= TIMESTAMP '2025-01-01 10:00:00'
