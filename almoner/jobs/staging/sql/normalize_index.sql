-- Both indices. Hundredths are worked out in integers, because DuckDB divides decimals as doubles.
WITH cents AS (
    SELECT *, CAST((raw_score - min(raw_score) OVER ()) * 100 AS BIGINT) AS above,
           CAST((max(raw_score) OVER () - min(raw_score) OVER ()) * 100 AS BIGINT) AS span
    FROM people
)
SELECT beneficiary_id, raw_score, vulnerability,
       CAST((200 * above + span) // greatest(2 * span, 1) * 0.01 AS DECIMAL(3, 2))
           AS relative_vulnerability
FROM cents
