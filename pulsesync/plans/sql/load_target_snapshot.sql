-- Every target record unchanged, with flags for usable match keys.
SELECT *, (slack_id IS NOT NULL AND slack_id <> '') AS has_id_key, (email IS NOT NULL AND email <> '') AS has_email_key
FROM sync_records
