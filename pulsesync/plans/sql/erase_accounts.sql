-- What erasing the accounts of former members removes, per requested id.
WITH requested AS (
    SELECT DISTINCT slack_id AS id FROM sync_records WHERE status = 'Alumni' AND slack_id <> ''
), remaining AS (
    SELECT * FROM accounts WHERE id NOT IN (SELECT id FROM requested)
), removed AS (
    SELECT * FROM accounts WHERE id IN (SELECT id FROM requested)
), cleared AS (
    SELECT * FROM sync_records r
    WHERE EXISTS (SELECT 1 FROM requested q WHERE q.id = r.slack_id)
       OR (r.email <> '' AND EXISTS (SELECT 1 FROM removed a WHERE a.email = r.email)
           AND NOT EXISTS (SELECT 1 FROM remaining a WHERE a.email = r.email)
           AND NOT EXISTS (SELECT 1 FROM remaining a WHERE a.id = r.slack_id))
)
SELECT q.id, EXISTS (SELECT 1 FROM accounts a WHERE a.id = q.id) AS account_removed,
       (SELECT count(*) FROM heartbeats h WHERE h.user_id = q.id) AS heartbeats_removed,
       (SELECT count(*) FROM cleared c WHERE c.slack_id = q.id
           OR (c.email <> '' AND EXISTS (SELECT 1 FROM removed a WHERE a.id = q.id AND a.email = c.email))) AS records_cleared
FROM requested q
