-- The revisions of one window and of the week before it.
SELECT aid_id, revision, beneficiary_id, amount, granted_on, updated_at, arrived_at,
       coalesce(updated_at <= reached, false) AS in_lookback
FROM revisions, progress
WHERE updated_at <= TIMESTAMP '2024-10-01'
  AND (reached IS NULL OR updated_at > reached - INTERVAL 7 DAY)
