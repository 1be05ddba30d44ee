-- Heartbeat rows with 2024-10-29 10:00 <= time <= 2025-02-01 12:00, repeats kept.
SELECT id, user_id, time, entity, type, category, project, branch, language, is_write,
       editor, operating_system, machine, created_at
FROM heartbeats WHERE time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00'
