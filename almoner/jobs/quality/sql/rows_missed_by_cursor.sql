-- The revisions behind the cursor that no run saw.
SELECT aid_id, revision,
       CASE WHEN updated_at IS NULL THEN 'no_cursor'
            WHEN count(batch_id) > 0 THEN 'late_commit' ELSE 'window_gap' END AS cause,
       updated_at, arrived_at
FROM revisions LEFT JOIN successes
  ON updated_at > coalesce(cursor_lo, TIMESTAMP '-infinity') AND updated_at <= cursor_hi
WHERE updated_at IS NULL OR updated_at <= (SELECT reached FROM progress)
GROUP BY aid_id, revision, updated_at, arrived_at
HAVING count(*) FILTER (arrived_at <= started_at) = 0
