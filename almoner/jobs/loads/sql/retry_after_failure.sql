-- What a reader sees after each attempt, without batch ids and pauses.
WITH first_batch AS (
    SELECT * FROM routed_revisions
    WHERE updated_at IS NULL OR updated_at <= TIMESTAMP '2025-01-01'
    QUALIFY revision = max(revision) OVER (PARTITION BY aid_id)
),
views AS (
    SELECT 1 AS published, count(*) AS facts, coalesce(sum(money), 0) AS total_amount
    FROM first_batch WHERE outcome = 'accepted'
    UNION ALL
    SELECT 2, count(*), coalesce(sum(money), 0) FROM accepted_records
)
SELECT batch_no, attempt, status, facts, total_amount
FROM (VALUES (1, 1, 'SUCCESS', 1), (2, 1, 'FAILED', 1), (2, 2, 'FAILED', 1), (2, 3, 'SUCCESS', 2))
     attempts(batch_no, attempt, status, published)
JOIN views USING (published)
