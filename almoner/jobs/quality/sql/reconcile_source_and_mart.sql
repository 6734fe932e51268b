-- The discrepancies as of the last successful load.
WITH due AS (
    SELECT * FROM routed_revisions, progress WHERE updated_at IS NULL OR updated_at <= reached
    QUALIFY revision = max(revision) OVER (PARTITION BY aid_id)
)
SELECT r.aid_id,
       CASE WHEN outcome <> 'accepted' THEN if(f.aid_id IS NULL, NULL, 'unexpected')
            WHEN f.aid_id IS NULL THEN 'missing'
            WHEN f.revision <> r.revision THEN 'revision_differs'
            WHEN f.amount IS DISTINCT FROM money THEN 'amount_differs' END AS finding,
       r.revision AS source_revision, f.revision AS mart_revision,
       money AS source_amount, f.amount AS mart_amount
FROM due r LEFT JOIN mart_aid f ON f.aid_id = r.aid_id
WHERE finding IS NOT NULL
