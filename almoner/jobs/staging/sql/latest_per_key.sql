-- Each record's current row.
SELECT aid_id, revision, beneficiary_id, aid_label, amount, granted_on, updated_at,
       count(*) OVER record AS revisions,
       CAST(sum(deliveries) OVER record - 1 AS BIGINT) AS superseded
FROM revisions
WINDOW record AS (PARTITION BY aid_id)
QUALIFY is_latest
