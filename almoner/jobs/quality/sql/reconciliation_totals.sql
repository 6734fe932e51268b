-- Both sides' totals per finding, as of the last successful load.
WITH due AS (
    SELECT * FROM routed_revisions, progress WHERE updated_at IS NULL OR updated_at <= reached
    QUALIFY revision = max(revision) OVER (PARTITION BY aid_id)
)
SELECT CASE WHEN outcome <> 'accepted' THEN if(f.aid_id IS NULL, 'agrees', 'unexpected')
            WHEN f.aid_id IS NULL THEN 'missing'
            WHEN f.revision <> r.revision THEN 'revision_differs'
            WHEN f.amount IS DISTINCT FROM money THEN 'amount_differs'
            ELSE 'agrees' END AS finding,
       count(*) FILTER (outcome = 'accepted') AS source_records,
       coalesce(sum(money) FILTER (outcome = 'accepted'), 0) AS source_total,
       count(f.aid_id) AS mart_facts, coalesce(sum(f.amount), 0) AS mart_total
FROM due r LEFT JOIN mart_aid f ON f.aid_id = r.aid_id
GROUP BY 1
