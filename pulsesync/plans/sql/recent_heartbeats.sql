-- In-range rows flagged recent when time >= 2025-01-01 10:00 (as_of 2025-01-31 10:00 minus 30 days).
SELECT id, user_id, time, time >= TIMESTAMP '2025-01-01 10:00:00' AS recent
FROM heartbeats WHERE time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00'
