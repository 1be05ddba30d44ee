-- Every account row unchanged.
SELECT id, created_at, name, email, last_logged_in_at, location FROM accounts
