-- The sync stamp text of every run clock: ISO-8601 with milliseconds and Z.
SELECT run_id, as_of, strftime(as_of, '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS stamp FROM sync_runs
