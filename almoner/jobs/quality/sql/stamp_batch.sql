-- Each revision with the first run that covers it.
SELECT aid_id, revision, updated_at, coalesce(batch_id, 'pending') AS batch_id
FROM revisions LEFT JOIN successes s
  ON updated_at > coalesce(cursor_lo, TIMESTAMP '-infinity') AND updated_at <= cursor_hi
QUALIFY row_number() OVER (PARTITION BY aid_id, revision ORDER BY started_at, s.batch_id) = 1
