-- The audit row of the next increment, without its batch id.
WITH taken AS (
    SELECT r.*, f.aid_id IS NOT NULL AS had_fact,
           r.revision = max(r.revision) OVER (PARTITION BY r.aid_id)
               AND coalesce(f.revision <= r.revision, true) AS applies
    FROM routed_revisions r LEFT JOIN mart_aid f ON f.aid_id = r.aid_id, progress
    WHERE reached IS NULL OR updated_at > reached
)
SELECT 'SUCCESS' AS status,
       (SELECT reached FROM progress) AS cursor_lo,
       coalesce(max(updated_at), (SELECT reached FROM progress)) AS cursor_hi,
       CAST(coalesce(sum(deliveries), 0) AS BIGINT) AS extracted,
       extracted - count(*) FILTER (applies) AS superseded,
       count(*) FILTER (applies AND flow = 'accepted') AS accepted,
       count(*) FILTER (applies AND flow = 'curated') AS curated,
       count(*) FILTER (applies AND flow = 'out_of_scope') AS out_of_scope,
       coalesce(sum(money) FILTER (applies AND flow = 'accepted'), 0) AS accepted_amount,
       (SELECT count(*) FROM mart_aid) + accepted - count(*) FILTER (applies AND had_fact)
           AS facts_after
FROM taken
