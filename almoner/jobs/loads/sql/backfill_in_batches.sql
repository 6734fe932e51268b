-- The audit row of each quarter's batch, without its batch id.
WITH dated AS (
    SELECT *, CAST(date_trunc('quarter', updated_at) AS DATE) AS quarter_start
    FROM routed_revisions WHERE updated_at IS NOT NULL
),
marked AS (
    SELECT *, revision = max(revision) OVER (PARTITION BY aid_id ORDER BY quarter_start) AS applies
    FROM dated
),
states AS (
    SELECT q.quarter_start, arg_max(flow, revision) AS flow
    FROM (SELECT DISTINCT quarter_start FROM dated) q
    JOIN dated d ON d.quarter_start <= q.quarter_start
    GROUP BY q.quarter_start, aid_id
)
SELECT quarter_start,
       CAST(sum(deliveries) AS BIGINT) AS extracted,
       extracted - count(*) FILTER (applies) AS superseded,
       count(*) FILTER (applies AND flow = 'accepted') AS accepted,
       count(*) FILTER (applies AND flow = 'curated') AS curated,
       count(*) FILTER (applies AND flow = 'out_of_scope') AS out_of_scope,
       coalesce(sum(money) FILTER (applies AND flow = 'accepted'), 0) AS accepted_amount,
       (SELECT count(*) FROM states s
        WHERE s.quarter_start = marked.quarter_start AND s.flow = 'accepted') AS facts_after
FROM marked GROUP BY quarter_start
