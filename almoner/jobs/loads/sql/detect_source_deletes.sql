-- Each fact against the source's records and its last entry in the deletion log.
WITH deciding AS (
    SELECT * FROM aid_deletions QUALIFY row_number() OVER (PARTITION BY aid_id ORDER BY log_id DESC) = 1
),
compared AS (
    SELECT *, coalesce(action = 'DELETE', false) AS is_logged,
           aid_id NOT IN (SELECT aid_id FROM aid_records) AS is_absent
    FROM mart_aid LEFT JOIN deciding USING (aid_id)
)
SELECT aid_id,
       CASE WHEN is_logged AND is_absent THEN 'deleted'
            WHEN is_absent THEN 'archived' ELSE 'still_in_source' END AS finding,
       log_id, logged_at, revision, granted_on, amount, finding <> 'deleted' AS in_mart
FROM compared WHERE is_logged OR is_absent
