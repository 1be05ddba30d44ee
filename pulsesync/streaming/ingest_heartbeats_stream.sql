-- One row per heartbeat id with a user id, plus its UTC day (copies are exact).
SELECT DISTINCT ON (id) *, CAST(time AS DATE) AS day
FROM heartbeats
WHERE user_id IS NOT NULL
