-- In-range heartbeats of the first 500 accounts by (created_at, id), repeats kept.
WITH cohort AS (
    SELECT id FROM (
        SELECT id, row_number() OVER (ORDER BY created_at, id) AS position FROM accounts
    ) ranked
    WHERE position BETWEEN 1 AND 500
)
SELECT h.* FROM heartbeats h
WHERE h.time BETWEEN TIMESTAMP '2024-10-29 10:00:00' AND TIMESTAMP '2025-02-01 12:00:00'
  AND h.user_id IN (SELECT id FROM cohort)
