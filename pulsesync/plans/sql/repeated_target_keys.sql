-- Target keys held by two or more records.
WITH k AS (SELECT 'id' AS key_kind, slack_id AS key, record_id FROM sync_records WHERE slack_id IS NOT NULL AND slack_id <> ''
      UNION ALL SELECT 'email', email, record_id FROM sync_records WHERE email IS NOT NULL AND email <> ''),
idx AS (SELECT key_kind, key, max(record_id) AS record_id, count(*) AS records FROM k GROUP BY key_kind, key)
SELECT key_kind, key, count(*) AS records, list_sort(list(record_id)) AS record_ids, max(record_id) AS winner
FROM k GROUP BY key_kind, key HAVING count(*) >= 2
