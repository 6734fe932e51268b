-- The new audit row of the failed batch whose window ends last.
WITH failed AS (
    SELECT * FROM run_log WHERE batch_id NOT IN (SELECT batch_id FROM successes)
    QUALIFY attempt = max(attempt) OVER (PARTITION BY batch_id)
    ORDER BY cursor_hi DESC, batch_id DESC LIMIT 1
),
taken AS (
    SELECT batch_id, attempt, deliveries, flow, money,
           revision = max(revision) OVER (PARTITION BY aid_id) AS applies
    FROM failed LEFT JOIN routed_revisions
      ON updated_at > coalesce(cursor_lo, TIMESTAMP '-infinity') AND updated_at <= cursor_hi
)
SELECT batch_id, max(attempt) + 1 AS attempt, 'SUCCESS' AS status,
       CAST(coalesce(sum(deliveries), 0) AS BIGINT) AS extracted,
       extracted - count(*) FILTER (applies) AS superseded,
       count(*) FILTER (applies AND flow = 'accepted') AS accepted,
       count(*) FILTER (applies AND flow = 'curated') AS curated,
       count(*) FILTER (applies AND flow = 'out_of_scope') AS out_of_scope,
       coalesce(sum(money) FILTER (applies AND flow = 'accepted'), 0) AS accepted_amount
FROM taken GROUP BY batch_id
