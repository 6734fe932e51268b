-- The facts after the merge.
WITH changed AS (
    SELECT r.aid_id, r.revision, r.granted_on, money AS amount, 'merge-1' AS batch_id,
           if(f.aid_id IS NULL, 'inserted', 'updated') AS action
    FROM records r LEFT JOIN mart_aid f ON f.aid_id = r.aid_id
    WHERE coalesce(f.revision <= r.revision, true)
      AND (money IS NULL OR r.revision IS DISTINCT FROM f.revision
           OR r.granted_on IS DISTINCT FROM f.granted_on OR money IS DISTINCT FROM f.amount)
)
SELECT * FROM changed WHERE amount IS NOT NULL
UNION ALL
SELECT aid_id, revision, granted_on, amount, batch_id, 'unchanged'
FROM mart_aid WHERE aid_id NOT IN (SELECT aid_id FROM changed)
