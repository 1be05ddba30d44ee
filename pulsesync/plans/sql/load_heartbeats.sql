-- One row per distinct heartbeat id with a user id, all columns, plus the UTC day of time.
SELECT DISTINCT id, user_id, time, entity, type, category, project, branch, language, is_write,
       editor, operating_system, machine, created_at, CAST(time AS DATE) AS day
FROM heartbeats WHERE user_id IS NOT NULL
