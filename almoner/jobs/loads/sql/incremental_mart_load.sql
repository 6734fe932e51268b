-- The facts after the records that changed since the last success have been applied.
WITH newest AS (
    SELECT * FROM routed_revisions, progress
    WHERE reached IS NULL OR updated_at > reached
    QUALIFY revision = max(revision) OVER (PARTITION BY aid_id)
),
applied AS (
    SELECT * FROM newest n
    WHERE NOT EXISTS (SELECT 1 FROM mart_aid f WHERE f.aid_id = n.aid_id AND f.revision > n.revision)
)
SELECT aid_id, revision, beneficiary_id, locality_id, granted_on, aid_type, money AS amount,
       vulnerability, true AS loaded
FROM applied WHERE outcome = 'accepted'
UNION ALL
SELECT aid_id, revision, beneficiary_id, locality_id, granted_on, aid_type, amount,
       vulnerability, false
FROM star WHERE aid_id NOT IN (SELECT aid_id FROM applied)
